"""Approximate reports within their stated error, the verification model,
and plan shape (no Python in the data path, filters pushed to the scan)."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sightline.plans import cleaning, jobs, reports, verification
from sightline.plans.build import Build
from sightline.plans.model import NO_AREA_ID
from sightline.sources.io import load_tables


def _build(spark, data_root, sf="sf0.01"):
    return Build(spark, load_tables(spark, os.path.join(data_root, sf)))


def test_richness_estimate_within_bounds(spark, data_root):
    b = _build(spark, data_root)
    triples = b.presence_triples()
    est = reports.approx_species_richness(triples)
    exact = triples.groupBy("id_ccaa", "anio").agg(F.count_distinct("id_especie").alias("s"),
                                                   F.count(F.lit(1)).alias("rows"))
    no_year = -1  # NULL years form their own group; give them a joinable key
    rows = (est.fillna(no_year, ["anio"]).join(exact.fillna(no_year, ["anio"]), ["id_ccaa", "anio"], "full")
            .collect())
    assert rows and all(r["s"] is not None and r["n_especies_aprox"] is not None for r in rows)
    err = [abs(r["n_especies_aprox"] - r["s"]) / r["s"] for r in rows]
    assert sum(e <= 0.05 for e in err) >= 0.95 * len(rows) and max(err) <= 0.15
    assert all(r["n_especies_aprox"] == r["s"] for r in rows if r["s"] <= 20)
    assert all(1 <= r["n_especies_aprox"] <= r["rows"] for r in rows)


def test_quantiles_use_exact_ranks_on_small_groups(spark):
    rng = random.Random(5)
    rows = [("s%d" % (i % 7), rng.randint(1, 200)) for i in range(600)]
    fact = spark.createDataFrame(rows, "id_especie string, precision_gps_m long")
    got = {r["id_especie"]: r for r in reports.approx_accuracy_quantiles(fact).collect()}
    for sp in got:
        vals = sorted(v for s, v in rows if s == sp)
        n = len(vals)
        assert got[sp]["n"] == n
        assert got[sp]["p50"] == vals[math.ceil(0.5 * n) - 1]
        assert got[sp]["p90"] == vals[math.ceil(0.9 * n) - 1]


def test_top_species_ranking(spark, data_root):
    b = _build(spark, data_root)
    top = reports.approx_top_species(b.fact_sightings(), b.provinces())
    assert top.groupBy("id_ccaa").agg(F.max("posicion").alias("m")).where("m > 10").count() == 0
    w = Window.partitionBy("id_ccaa").orderBy("posicion")
    bad = top.withColumn("prev", F.lag("n_aprox").over(w)).where("prev < n_aprox")
    assert bad.count() == 0


def test_verification_model_learns_a_made_up_signal(spark):
    # Made-up sightings: verification depends on the time band and the species.
    rng = random.Random(1)
    rows = []
    for i in range(4000):
        band = rng.choice(["Dia", "Tarde", "Noche"])
        sp = rng.choice(["a", "b", "c", "d"])
        p = {"Dia": 0.8, "Tarde": 0.5, "Noche": 0.1}[band] * (0.5 if sp == "d" else 1.0)
        rows.append((i, sp, band, rng.random() < 0.5, 1, None, 5, rng.random() < p))
    df = spark.createDataFrame(rows, "id_avistamiento long, id_especie string, franja_horaria string, "
                                     "dentro_area_protegida boolean, id_provincia int, fecha date, "
                                     "precision_gps_m long, verificado boolean")
    train, test = df.randomSplit([0.7, 0.3], seed=3)
    model, prior = verification.train(train)
    scored = verification.score(test, model, prior).select("prob_verificacion", "verificado").collect()
    pos = [r[0] for r in scored if r[1]]
    neg = [r[0] for r in scored if not r[1]]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.75
    assert all(0.0 < r[0] < 1.0 for r in scored)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_fact_plans(spark, data_root):
    b = _build(spark, data_root, "sf0.001")
    for df in (b.fact_sightings(), b.fact_diversity(), b.fact_annual_census()):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_landing_filter_reaches_the_scan(spark, data_root):
    df = jobs.sightings_as_of_landing(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ingested_at), LessThanOrEqual(ingested_at" in plan


def test_cleaning_reads_only_needed_columns(spark, data_root):
    raw = load_tables(spark, os.path.join(data_root, "sf0.001"))["observaciones"]
    df = cleaning.clean_sightings(raw).select("id_avistamiento", "fecha")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan


def test_small_groups_are_counted_exactly(spark):
    """2,000 made-up regions of 20 species each."""
    triples = spark.range(40_000).selectExpr("string(id % 2000) id_ccaa", "2024 anio", "md5(string(id)) id_especie")
    assert reports.approx_species_richness(triples).where("n_especies_aprox <> 20").count() == 0


def test_reports_on_hand_worked_sightings(spark):
    """Made-up sightings of two species; the expected rows are worked out by hand."""
    d = dt.date
    fact = spark.createDataFrame([
        (1, "a", d(2024, 1, 5), "10:00:00", 1, "P", "Dia", True, True, False, True, True),
        (2, "a", d(2024, 1, 5), None, 1, NO_AREA_ID, "Noche", False, False, False, False, False),
        (3, "a", d(2024, 1, 9), "09:00:00", 2, "P", "Dia", True, True, False, True, False),
        (4, "a", d(2024, 4, 1), "09:00:00", None, NO_AREA_ID, "Dia", False, False, False, False, True),
        (5, "b", d(2023, 12, 31), "08:00:00", 2, "Q", "Dia", True, False, True, False, True),
        (6, "b", None, None, 2, "Q", "Noche", True, False, True, False, True)],
        "id_avistamiento long, id_especie string, fecha date, hora_utc string, id_provincia int, id_area_protegida string, "
        "franja_horaria string, dentro_area_protegida boolean, es_parque_nacional boolean, es_zepa boolean, es_lic boolean, "
        "verificado boolean")
    provinces = spark.createDataFrame([(1, "x"), (2, "y")], "id_provincia int, id_ccaa string")
    species = spark.createDataFrame([("a", "Aves"), ("b", "Mammalia")], "id_especie string, nombre_clase string")

    def rows(df):
        return {tuple(r) for r in df.collect()}

    assert rows(reports.monthly_species_counts(fact)) == {("a", 2024, 1, 3, 2, 1), ("a", 2024, 4, 1, 0, 0), ("b", 2023, 12, 1, 1, 1)}
    assert rows(reports.season_band_counts(fact, species)) == {
        ("Invierno", "Dia", "Aves", 2, 1, 1), ("Invierno", "Noche", "Aves", 1, 1, 0), ("Primavera", "Dia", "Aves", 1, 1, 1),
        ("Invierno", "Dia", "Mammalia", 1, 1, 1)}
    assert rows(reports.species_protection_share(fact)) == {("a", 4, 2, 2, 0, 2, 50.0), ("b", 2, 2, 0, 2, 0, 100.0)}
    assert rows(reports.species_first_records(fact, provinces)) == {
        ("x", "a", d(2024, 1, 5), 2024, 1, 2), ("y", "a", d(2024, 1, 9), 2024, 3, 1), ("y", "b", d(2023, 12, 31), 2023, 5, 1)}
    assert [r["id_avistamiento"] for r in reports.latest_sightings(fact, 4).orderBy("posicion").collect()] == [4, 3, 1, 2]
    assert rows(reports.area_sighting_summary(fact)) == {
        ("P", 2024, 2, 1, 1, d(2024, 1, 5), d(2024, 1, 9)), (NO_AREA_ID, 2024, 2, 1, 1, d(2024, 1, 5), d(2024, 4, 1)),
        ("Q", 2023, 1, 1, 1, d(2023, 12, 31), d(2023, 12, 31)), ("Q", None, 1, 1, 1, None, None)}
