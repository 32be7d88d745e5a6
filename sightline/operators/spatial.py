"""Point-in-box joins and box overlaps on plain latitude/longitude columns.

A nested-loop range join costs points x boxes. The grid join gives every box
the grid cells it covers and every point its single cell, so the join becomes
an equi-join on the cell followed by the exact inclusive ``BETWEEN`` test. A
point has one cell per grid level, so no pair is produced twice.

Boxes choose the finest of a few grid levels at which they cover at most
``max_cells`` cells, so many small boxes in one place share few cells with the
large ones around them. The last level has one cell for everything and holds
boxes of any size. Boxes with a NULL or non-finite bound, or with min above max,
never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.operators.joins import BROADCAST_MAX_ROWS
from sightline.session import materialize

# Grid cell sizes in degrees, finest first. Eight cells of 100 degrees hold the whole earth; what reaches far
# beyond it is junk, and shares the single cell of the last level.
GRID_LEVELS = (0.1, 1.0, 10.0, 100.0, float("inf"))
# A box is replicated into at most this many cells at its level.
MAX_CELLS_PER_BOX = 64
# Rows look up the boxes of their cell one after another if no cell has more than this.
MAX_BOXES_LOOKED_UP = 10_000


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def valid_boxes(boxes: DataFrame, bounds: tuple[str, str, str, str]) -> DataFrame:
    """Boxes with four finite bounds and min <= max on both axes."""
    la0, la1, lo0, lo1 = (F.col(b) for b in bounds)
    cond = _finite(la0) & _finite(la1) & _finite(lo0) & _finite(lo1) & (la0 <= la1) & (lo0 <= lo1)
    return boxes.where(cond)


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def _contains(lat: Column, lon: Column, bounds) -> Column:
    la0, la1, lo0, lo1 = (F.col(b) for b in bounds)
    return lat.between(la0, la1) & lon.between(lo0, lo1)


def _cells_along(low: Column, high: Column, size) -> Column:
    """Grid cells between two bounds, as a double: bounds may be any finite number."""
    return F.floor(high / size).cast("double") - F.floor(low / size).cast("double") + 1


def _box_level(bounds, levels, max_cells) -> Column:
    la0, la1, lo0, lo1 = (F.col(b) for b in bounds)

    def ncells(size: float) -> Column:
        return _cells_along(la0, la1, size) * _cells_along(lo0, lo1, size)

    return F.coalesce(*[F.when(ncells(size) <= max_cells, F.lit(i)) for i, size in enumerate(levels[:-1])], F.lit(len(levels) - 1))


def _explode_cells(boxes: DataFrame, bounds, size: Column) -> DataFrame:
    la0, la1, lo0, lo1 = (F.col(b) for b in bounds)
    return (boxes
            .withColumn("__cy", F.explode(F.sequence(F.floor(la0 / size).cast("long"),
                                                     F.floor(la1 / size).cast("long"))))
            .withColumn("__cx", F.explode(F.sequence(F.floor(lo0 / size).cast("long"),
                                                     F.floor(lo1 / size).cast("long")))))


def bbox_pairs(points: DataFrame, boxes: DataFrame, lat: str, lon: str,
               bounds: tuple[str, str, str, str] = ("lat_min", "lat_max", "lon_min", "lon_max"),
               levels: tuple[float, ...] = GRID_LEVELS,
               max_cells: int = MAX_CELLS_PER_BOX) -> DataFrame:
    """Every (point row, box row) pair with the point inside the box, edges inclusive.

    Output columns are the point columns followed by the box columns; the
    names must not collide. Repeated box rows give repeated pairs.
    """
    box_cols = list(boxes.columns)
    point_cols = list(points.columns)
    boxes = valid_boxes(boxes, bounds).withColumn("__lvl", _box_level(bounds, levels, max_cells))
    size_of = F.element_at(F.array(*[F.lit(s) for s in levels]), F.col("__lvl") + 1)
    # One small job over the boxes decides the plan: which grid levels occur, and how many cell rows the grid side has.
    stats = boxes.agg(F.array_sort(F.collect_set("__lvl")).alias("levels"), F.sum(_cell_count(bounds, size_of)).alias("cells")).first()
    plat, plon = F.col(lat), F.col(lon)
    keyed = points.where(_finite(plat) & _finite(plon)).withColumn("__pc", F.explode(_point_cells(plat, plon, levels, stats["levels"])))
    keyed = keyed.select(*point_cols, F.col("__pc.l").alias("__lvl"), F.col("__pc.y").alias("__cy"), F.col("__pc.x").alias("__cx"))
    cells = _explode_cells(boxes, bounds, size_of).select(*box_cols, "__lvl", "__cy", "__cx")
    if (stats["cells"] or 0) <= BROADCAST_MAX_ROWS:
        cells = F.broadcast(cells)
    joined = keyed.join(cells, ["__lvl", "__cy", "__cx"], "inner")
    return joined.where(_contains(plat, plon, bounds)).select(*point_cols, *box_cols)


def _point_cells(lat: Column, lon: Column, levels, present: list[int]) -> Column:
    """The cell of a point in each of the levels that boxes use."""
    cells = [F.struct(F.lit(i).alias("l"), _cell(lat, levels[i]).alias("y"), _cell(lon, levels[i]).alias("x")) for i in present]
    return F.array(*cells).cast("array<struct<l:int,y:bigint,x:bigint>>")


def _cell_count(bounds, size: Column) -> Column:
    la0, la1, lo0, lo1 = (F.col(b) for b in bounds)
    return _cells_along(la0, la1, size) * _cells_along(lo0, lo1, size)


def bbox_pairs_nested(points: DataFrame, boxes: DataFrame, lat: str, lon: str,
                      bounds: tuple[str, str, str, str] = ("lat_min", "lat_max", "lon_min", "lon_max")
                      ) -> DataFrame:
    """The same pairs by a plain range join: the baseline the grid form is checked against."""
    boxes = valid_boxes(boxes, bounds)
    return points.join(boxes, _contains(F.col(lat), F.col(lon), bounds), "inner")


def pick_by_priority(pairs: DataFrame, key: str, flags: list[str], tie: str,
                     carry: list[str]) -> DataFrame:
    """One pair per ``key``: flags true first in the given order, NULL after false,
    then the smallest ``tie``. ``carry`` columns come along from the chosen row.

    Written as a ``min`` over a struct so it runs as a partial (map-side)
    aggregate instead of a sort-based window.
    """
    def rank(c: str) -> Column:
        return F.when(F.col(c), F.lit(0)).when(~F.col(c), F.lit(1)).otherwise(F.lit(2))

    best = F.min(F.struct(*[rank(f).alias(f"__r{i}") for i, f in enumerate(flags)],
                          F.col(tie).alias("__tie"),
                          *[F.col(c).alias(c) for c in carry]))
    out = pairs.groupBy(key).agg(best.alias("__b"))
    return out.select(key, *[F.col(f"__b.{c}").alias(c) for c in carry])


def box_overlap_pairs(boxes: DataFrame, id_col: str,
                      bounds: tuple[str, str, str, str] = ("lat_min", "lat_max", "lon_min", "lon_max"),
                      levels: tuple[float, ...] = GRID_LEVELS,
                      max_cells: int = MAX_CELLS_PER_BOX) -> DataFrame:
    """Pairs of box rows with different ids (id_a < id_b as text) whose boxes
    intersect, touching edges included, with the overlap extent on each axis.

    Each box has the finest grid level at which it covers few cells, and is also
    placed in the coarser levels in use. Two boxes meet at the level of the larger
    one, so a few large boxes do not coarsen the grid for all others. A pair is kept
    only in the cell holding the lower-left corner of the overlap, so it appears
    once without a global distinct.
    """
    la0, la1, lo0, lo1 = bounds
    b = valid_boxes(boxes, bounds).select(F.col(id_col).cast("string").alias("id"), *bounds)
    b = b.withColumn("own", _box_level(bounds, levels, max_cells))
    in_use = F.array(*[F.lit(r["own"]) for r in b.select("own").distinct().sort("own").collect()]).cast("array<int>")

    def prefixed(df: DataFrame, p: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{p}_{c}") for c in df.columns])

    low = [F.greatest(f"a_{c}", f"b_{c}") for c in (la0, lo0)]
    high = [F.least(f"a_{c}", f"b_{c}") for c in (la1, lo1)]
    overlap = (low[0] <= high[0]) & (low[1] <= high[1])
    result = [F.least("a_id", "b_id").alias("id_a"), F.greatest("a_id", "b_id").alias("id_b"),
              (high[0] - low[0]).alias("solape_lat"), (high[1] - low[1]).alias("solape_lon")]
    once = F.when(F.col("a_own") == F.col("b_own"), F.col("a_id") < F.col("b_id")).otherwise(F.col("a_id") != F.col("b_id"))
    size = F.element_at(F.array(*[F.lit(x) for x in levels]), F.col("level") + 1)
    placed = b.withColumn("level", F.explode(F.filter(in_use, lambda x: x >= F.col("own"))))
    cells = _explode_cells(placed.withColumn("size", size), bounds, F.col("size"))
    j = prefixed(cells.where("level = own"), "a").join(
        prefixed(cells, "b"), (F.col("a_level") == F.col("b_level")) & (F.col("a___cy") == F.col("b___cy"))
        & (F.col("a___cx") == F.col("b___cx")) & once)
    corner = (F.col("a___cy") == F.floor(low[0] / F.col("a_size"))) & (F.col("a___cx") == F.floor(low[1] / F.col("a_size")))
    return j.where(overlap & corner).select(*result)


def _rank(flag: Column) -> Column:
    return F.when(flag, F.lit(0)).when(~flag, F.lit(1)).otherwise(F.lit(2))


def _useful_cells(boxes: DataFrame, box_id: str, flags: list[str], bounds, levels, max_cells: int) -> DataFrame:
    """Rows ``(lvl, cy, cx, box)``: the boxes that can be the best one for some point of a grid cell.

    A box that holds the whole cell beats every box of lower priority there, so the boxes left in
    a cell stay few however many overlap. ``box`` sorts by priority and holds the bounds.
    """
    la0, la1, lo0, lo1 = (F.col(b) for b in bounds)
    boxes = valid_boxes(boxes, bounds).where(F.col(box_id).isNotNull()).withColumn("__lvl", _box_level(bounds, levels, max_cells))
    size = F.element_at(F.array(*[F.lit(s) for s in levels]), F.col("__lvl") + 1)
    cy, cx = F.col("__cy"), F.col("__cx")
    # A little more than the cell, as divisions round. The last level has no edges, and far from 0 rounding is too coarse.
    whole = ((F.col("__lvl") < len(levels) - 1) & (F.abs(cy) < 1_000_000) & (F.abs(cx) < 1_000_000)
             & (la0 <= (cy - 1e-6) * size) & (la1 >= (cy + 1 + 1e-6) * size)
             & (lo0 <= (cx - 1e-6) * size) & (lo1 >= (cx + 1 + 1e-6) * size))
    box = F.struct(*[_rank(F.col(f)).alias(f"r{i}") for i, f in enumerate(flags)], box_id, *flags, *bounds)
    cell = ["lvl", "cy", "cx"]
    cells = _explode_cells(boxes, bounds, size).select(
        F.col("__lvl").alias("lvl"), cy.alias("cy"), cx.alias("cx"), box.alias("box"), whole.alias("whole"))
    beaten = cells.where("whole").groupBy(*cell).agg(F.min("box").alias("best"))
    return cells.join(beaten, cell, "left").where("best is null or box <= best").select(*cell, "box")


def best_box_per_row(rows: DataFrame, boxes: DataFrame, lat: str, lon: str, box_id: str,
                     flags: list[str], group: list[str], carry: list[str],
                     bounds: tuple[str, str, str, str] = ("lat_min", "lat_max", "lon_min", "lon_max"),
                     levels: tuple[float, ...] = GRID_LEVELS,
                     max_cells: int = MAX_CELLS_PER_BOX, single: bool = False) -> DataFrame:
    """For each row, the best box containing its point, without a join back.

    The best is the first under: flags true first in the given order (NULL after
    false), then the smallest box id. With ``single``, which says that no ``group`` has
    two rows, each row looks up the few boxes of its cells in a broadcast grid and stays
    where it is. Otherwise, or if the grid is too large for that, rows are joined with
    the boxes of their cells and reduced with one aggregate per ``group``.

    Output: ``group`` + ``carry`` (taken from the row, constant per group) +
    ``box_id`` and ``flags`` of the chosen box (NULL without one).
    """
    cells = materialize(_useful_cells(boxes, box_id, flags, bounds, levels, max_cells))
    cell = ["lvl", "cy", "cx"]
    stats = cells.groupBy(*cell).count().groupBy("lvl").agg(F.sum("count").alias("boxes"), F.max("count").alias("most")).collect()
    present = sorted(r["lvl"] for r in stats)
    fits = sum(r["boxes"] for r in stats) <= BROADCAST_MAX_ROWS
    plat, plon = F.col(lat), F.col(lon)
    on_earth = _finite(plat) & _finite(plon)

    def inside(box: Column) -> Column:
        return plat.between(box[bounds[0]], box[bounds[1]]) & plon.between(box[bounds[2]], box[bounds[3]])

    if single and fits and all(r["most"] <= MAX_BOXES_LOOKED_UP for r in stats):
        df, found = rows.select(*dict.fromkeys([*group, *carry, lat, lon])), [F.array().cast(T.ArrayType(cells.schema["box"].dataType))]
        for i in present:
            y, x, near = f"__y{i}", f"__x{i}", f"__near{i}"
            side = cells.where(F.col("lvl") == i).groupBy("cy", "cx").agg(F.collect_list("box").alias(near))
            df = (df.withColumn(y, F.when(on_earth, _cell(plat, levels[i]))).withColumn(x, F.when(on_earth, _cell(plon, levels[i])))
                  .join(F.broadcast(side.withColumnsRenamed({"cy": y, "cx": x})), [y, x], "left"))
            found.append(F.coalesce(F.filter(near, inside), found[0]))
        out = df.withColumn("__best", F.array_min(F.concat(*found)))
    else:
        probe = F.when(on_earth, _point_cells(plat, plon, levels, present))
        side = cells.select(*[F.col(c).alias(f"__g_{c}") for c in cells.columns])
        df = rows.withColumn("__pc", F.explode_outer(probe)).join(
            F.broadcast(side) if fits else side, (F.col("__pc.l") == F.col("__g_lvl")) & (F.col("__pc.y") == F.col("__g_cy"))
            & (F.col("__pc.x") == F.col("__g_cx")) & inside(F.col("__g_box")), "left")
        out = df.groupBy(*group).agg(*[F.first(c).alias(c) for c in carry], F.min("__g_box").alias("__best"))
    return out.select(*group, *carry, *[F.col(f"__best.{c}").alias(c) for c in [box_id] + flags])
