"""Point-in-box and overlap joins: the grid form against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sightline.operators import spatial
from sightline.plans import marts

BOX = "id string, es_lic boolean, es_zepa boolean, es_parque_nacional boolean, " \
      "lat_min double, lat_max double, lon_min double, lon_max double"


def test_priority_example(spark):
    areas = spark.createDataFrame([
        ("A", True, True, False, 36.0, 38.0, -7.0, -5.0),
        ("B", False, False, True, 37.0, 38.0, -7.0, -6.0)], BOX).withColumnRenamed("id", "id_area_protegida")
    locs = spark.createDataFrame([(1, 37.5, -6.5), (2, 36.0, -5.0), (3, 40.0, -3.0)],
                                 "id_avistamiento long, latitud double, longitud double")
    got = {r["id_avistamiento"]: r["id_area_protegida"] for r in marts.chosen_area(locs, areas).collect()}
    assert got == {1: "B", 2: "A"}


def _random_boxes(rng, n):
    rows = []
    for i in range(n):
        la, lo = rng.uniform(35, 44), rng.uniform(-10, 4)
        h, w = rng.choice([0.0, 0.05, 0.3, 1.5, 8.0]), rng.choice([0.0, 0.07, 0.4, 2.0, 12.0])
        rows.append((f"b{i:03d}", rng.random() < .5, None if rng.random() < .2 else rng.random() < .5,
                     rng.random() < .2, la, la + h, lo, lo + w))
    rows += [("inv", True, True, True, 40.0, 39.0, -3.0, -2.0),
             ("nul", True, True, True, None, 41.0, -3.0, -2.0),
             ("huge", False, False, False, -1000.0, 1000.0, -2000.0, 2000.0),
             ("dup", True, False, False, 38.0, 38.5, -4.0, -3.5),
             ("dup", True, False, False, 38.0, 38.5, -4.0, -3.5)]
    return rows


def test_grid_equals_nested_loop(spark):
    rng = random.Random(7)
    boxes = spark.createDataFrame(_random_boxes(rng, 120), BOX)
    pts = [(i, round(rng.uniform(34, 45), 2), round(rng.uniform(-11, 5), 2)) for i in range(3000)]
    pts += [(9001, 38.0, -4.0), (9002, 38.5, -3.5), (9003, float("nan"), 1.0), (9004, None, 1.0)]
    points = spark.createDataFrame(pts, "pid long, lat double, lon double")
    grid = spatial.bbox_pairs(points, boxes, "lat", "lon").select("pid", "id")
    loop = spatial.bbox_pairs_nested(points, boxes, "lat", "lon").select("pid", "id")
    assert grid.count() == loop.count() > 0
    assert grid.exceptAll(loop).count() == 0 and loop.exceptAll(grid).count() == 0
    # Corner points sit on both duplicated box rows.
    assert grid.where("pid = 9001 and id = 'dup'").count() == 2


def test_grid_plan_has_no_nested_loop(spark):
    boxes = spark.createDataFrame([("a", True, True, True, 36.0, 37.0, -5.0, -4.0), ("world", True, True, True, -90.0, 90.0, -180.0, 180.0),
                                   ("beyond", True, True, True, -1e9, 1e9, -1e9, 1e9)], BOX)
    points = spark.createDataFrame([(1, 36.5, -4.5)], "pid long, lat double, lon double")
    plan = spatial.bbox_pairs(points, boxes, "lat", "lon")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BroadcastHashJoin" in plan


def test_overlap_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    rows = _random_boxes(rng, 80)
    boxes = spark.createDataFrame(rows, BOX).distinct()
    got = spatial.box_overlap_pairs(boxes, "id")
    v = spatial.valid_boxes(boxes, ("lat_min", "lat_max", "lon_min", "lon_max"))
    a = v.select(*[F.col(c).alias("a_" + c) for c in v.columns])
    b = v.select(*[F.col(c).alias("b_" + c) for c in v.columns])
    j = a.join(b, (F.col("a_id") < F.col("b_id"))
               & (F.greatest("a_lat_min", "b_lat_min") <= F.least("a_lat_max", "b_lat_max"))
               & (F.greatest("a_lon_min", "b_lon_min") <= F.least("a_lon_max", "b_lon_max")))
    want = j.select(F.col("a_id").alias("id_a"), F.col("b_id").alias("id_b"),
                    (F.least("a_lat_max", "b_lat_max") - F.greatest("a_lat_min", "b_lat_min")).alias("solape_lat"),
                    (F.least("a_lon_max", "b_lon_max") - F.greatest("a_lon_min", "b_lon_min")).alias("solape_lon"))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where("solape_lat < 0 or solape_lon < 0").count() == 0


def test_huge_finite_bounds_hold_their_points(spark):
    points = spark.createDataFrame([(1, 40.0, 3.0), (2, -5.0, 3.0)], "pid int, lat double, lon double")
    boxes = spark.createDataFrame([("wide", -1.0, 1e30, -1.0, 1e30)],
                                  "id string, lat_min double, lat_max double, lon_min double, lon_max double")
    pairs = spatial.bbox_pairs(points, boxes, "lat", "lon").select("pid", "id").collect()
    assert [tuple(p) for p in pairs] == [(1, "wide")]


def test_single_rows_find_their_best_box_where_they_are(spark):
    rng = random.Random(5)
    boxes = spark.createDataFrame(_random_boxes(rng, 150), BOX)
    flags = [c for c in boxes.columns if c not in ("id", "lat_min", "lat_max", "lon_min", "lon_max")]
    pts = [(i, round(rng.uniform(34, 45), 2), round(rng.uniform(-11, 5), 2)) for i in range(1500)] + [(9003, float("nan"), 1.0), (9004, None, 1.0)]
    points = spark.createDataFrame(pts, "pid long, lat double, lon double")
    alone, grouped = (spatial.best_box_per_row(points, boxes, "lat", "lon", "id", flags, ["pid"], [], single=s) for s in (True, False))
    pairs = spatial.bbox_pairs_nested(points, boxes, "lat", "lon")
    want = {r["pid"]: r["id"] for r in spatial.pick_by_priority(pairs, "pid", flags, "id", ["id"]).collect()}
    for found in (alone, grouped):
        got = {r["pid"]: r["id"] for r in found.collect()}
        assert len(got) == len(pts) and {k: v for k, v in got.items() if v is not None} == want
    # Only the grid is moved: the points are neither dealt by their id nor grouped.
    assert "hashpartitioning(pid" not in alone._jdf.queryExecution().executedPlan().toString()
