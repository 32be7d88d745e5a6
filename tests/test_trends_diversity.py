"""Census change, linear trends and diversity indices."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from sightline.operators import diversity, trends


def test_trend_example(spark):
    rows = [(2018, 100.0), (2019, 120.0), (2021, 80.0), (2022, 80.0), (2023, None), (2024, 90.0)]
    df = spark.createDataFrame([("s", 1, y, f"k{y}", v) for y, v in rows],
                               "sp string, pr int, anio int, id string, n double")
    out = trends.previous_value(df, ["sp", "pr"], ["anio", "id"], "n")
    out = out.select("anio", trends.period_change("n", "prev").alias("d"),
                     trends.period_change_pct("n", "prev").alias("p"),
                     trends.trend_label("n", "prev").alias("t")).orderBy("anio").collect()
    assert [tuple(r) for r in out] == [
        (2018, None, None, "sin_referencia"), (2019, 20.0, 20.0, "alza"), (2021, -40.0, -33.33, "baja"),
        (2022, 0.0, 0.0, "estable"), (2023, None, None, "estable"), (2024, None, None, "sin_referencia")]


def test_block_lag_equals_plain_lag(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["a", "b", None]), rng.choice([1, 2, None]), rng.randint(2018, 2026),
             f"{rng.randint(0, 300)}", rng.choice([None, float(rng.randint(0, 50))])) for _ in range(600)]
    df = spark.createDataFrame(rows, "sp string, pr int, anio int, id string, n double")
    w = Window.partitionBy("sp", "pr").orderBy("anio", "id", F.col("n").asc_nulls_first())
    want = df.withColumn("prev", F.lag("n").over(w))
    for cut in (0, 1, 2):
        got = trends.previous_value(df, ["sp", "pr"], ["anio", "id"], "n", cut=cut)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_half_away_from_zero_on_the_decimal(spark):
    df = spark.createDataFrame([(1.01005, 1.0)], "c double, p double")
    assert df.select(trends.period_change_pct("c", "p")).first()[0] == 1.01


def test_linear_trend_matches_numpy(spark):
    pts = [(2018, 10.0), (2019, 12.0), (2019, 12.0), (2021, 15.0), (2024, 30.0)]
    df = spark.createDataFrame([("s", 1, x, y) for x, y in pts] + [("t", 1, 2020, 5.0), ("t", 1, 2021, 5.0),
                                                                  ("t", 1, 2022, 5.0), ("u", 1, 2020, 1.0)],
                               "sp string, pr int, anio int, n double")
    out = {r["sp"]: r for r in trends.linear_trend(df, ["sp", "pr"], "anio", "n", 2027).collect()}
    assert set(out) == {"s", "t"}
    x, y = np.array([p[0] for p in pts], float), np.array([p[1] for p in pts])
    b, a = np.polyfit(x, y, 1)
    r2 = 1 - ((y - (a + b * x)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    s = out["s"]
    assert (s["n_anios"], s["n_puntos"]) == (4, 5)
    assert math.isclose(s["pendiente"], b) and math.isclose(s["prevision"], a + b * 2027)
    assert math.isclose(s["r2"], r2)
    assert out["t"]["r2"] is None and out["t"]["pendiente"] == 0.0


def test_abundance_example(spark):
    df = spark.createDataFrame([("r", 2024, s) for s in "aaab"], "g string, y int, sp string")
    r = diversity.abundance_diversity(df, ["g", "y"], "sp").first()
    assert (r["n_especies"], r["n_avistamientos_total"]) == (2, 4)
    assert round(r["shannon_h"], 6) == 0.562335 and round(r["simpson_d"], 6) == 0.375


def test_presence_indices_are_log_s(spark):
    df = spark.createDataFrame([(s,) for s in [1, 2, 5, 40]], "s long")
    for r in df.select("s", *diversity.presence_indices(F.col("s"))).collect():
        assert math.isclose(r[1], math.log(r[0]), abs_tol=1e-12)
        assert math.isclose(r[2], 1 - 1 / r[0], abs_tol=1e-12)
    one = df.where("s = 1").select(*diversity.presence_indices(F.col("s"))).first()
    assert str(one[0]) == "0.0" and one[1] == 0.0
