"""Incremental loads, their replay, and the type-2 species history."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sightline.operators import history as hist
from sightline.operators.incremental import DuplicateKeyError, SchemaDriftError, merge_upsert, schema_guard
from sightline.operators.table_store import TableStore
from sightline.plans import loads, model
from sightline.plans.build import Build
from sightline.sources.io import load_tables
from tests.rows import STATUSES, raw, sighting, species_row


def _species(spark):
    b = Build(spark, {"catalogo": raw(spark, "catalogo", [species_row()]),
                      "estado_conservacion": raw(spark, "estado_conservacion", STATUSES)})
    return b.species()


def test_incremental_example(spark):
    sp = _species(spark)
    loader = loads.SightingsLoader(TableStore(spark, tempfile.mkdtemp(prefix="inc-")))
    first = [sighting(1, day="2024-03-09", time=None), sighting(2, day="2024-03-10", time=None)]
    loader.run(raw(spark, "observaciones", first), sp)
    later = first + [
        sighting(1, day="2024-03-09", time="2024-03-09 10:00:00 UTC", verificado="false"),
        sighting(2, day="2024-03-10", time="2024-03-10 10:00:00 UTC", verificado="false"),
        sighting(3, day="2024-03-09", time=None), sighting(4, day="2024-03-11", time=None)]
    out = {r["id_avistamiento"]: r for r in loader.run(raw(spark, "observaciones", later), sp).collect()}
    assert sorted(out) == [1, 2, 4]
    assert out[1]["verificado"] is True and out[2]["verificado"] is False
    # Re-running the same load changes nothing.
    again = loader.run(raw(spark, "observaciones", later), sp)
    assert again.exceptAll(loader.store.snapshot(2).read("sightings")).count() == 0


def test_schema_guard_and_duplicates(spark):
    t = spark.createDataFrame([(1, "a")], "id long, v string")
    with pytest.raises(SchemaDriftError):
        schema_guard(t, spark.createDataFrame([(1, 2)], "id long, v int"))
    with pytest.raises(SchemaDriftError):
        schema_guard(t, spark.createDataFrame([(1, "a", 1)], "id long, v string, w int"))
    schema_guard(t, spark.createDataFrame([(2, "b")], "id long, v string"))
    up = merge_upsert(t, spark.createDataFrame([(1, "x"), (3, "y")], "id long, v string"), ["id"])
    assert sorted(tuple(r) for r in up.collect()) == [(1, "x"), (3, "y")]
    sp = _species(spark)
    loader = loads.SightingsLoader(TableStore(spark, tempfile.mkdtemp(prefix="dup-")))
    # One family name under two classes makes each species match two family rows.
    two = [species_row(), species_row("Lynx lynx", cls="Aves")]
    cat2 = Build(spark, {"catalogo": raw(spark, "catalogo", two),
                         "estado_conservacion": raw(spark, "estado_conservacion", STATUSES)}).species()
    assert cat2.count() == 4
    with pytest.raises(DuplicateKeyError):
        loader.run(raw(spark, "observaciones", [sighting(1)]), cat2)
    assert sp.count() == 1


def test_replay_equals_run_by_run(spark, data_root):
    """The one-pass replay equals running the loader once per run (yearly runs here)."""
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    b = Build(spark, t)
    species = b.species()
    obs = t["observaciones"]
    first = obs.agg(F.min(F.year("ingested_at")).alias("y")).first()["y"]
    last = obs.agg(F.max(F.year("ingested_at")).alias("y")).first()["y"]
    loader = loads.SightingsLoader(TableStore(spark, tempfile.mkdtemp(prefix="replay-")))
    for k, year in enumerate(range(first, last + 1)):
        seen = obs.where(F.year("ingested_at") <= year)
        loader.run(seen, species, full_refresh=(k == 0))
    sequential = loader.store.current("sightings")
    fast = loads.replay_loads(obs, species, F.year("ingested_at") - F.lit(first) + 1)
    assert fast.count() == sequential.count()
    assert fast.exceptAll(sequential).count() == 0


HCOLS = ["id_estado", "nombre_comun", "id_tipo"]


def _snap(spark, rows):
    return spark.createDataFrame(rows, "k string, id_estado int, nombre_comun string, id_tipo string")


def test_history_example(spark):
    runs = [("2020-01-01 00:00:00", [("sp", 4, "uno", None)]),
            ("2020-02-01 00:00:00", [("sp", 4, "dos", None)]),
            ("2020-03-01 00:00:00", [("sp", 3, "tres", None)]),
            ("2020-04-01 00:00:00", [("sp", 3, "tres", "Estival")]),
            ("2020-05-01 00:00:00", [])]
    h = None
    for ts, rows in runs:
        h = hist.scd2_capture(h, _snap(spark, rows), "k", ["id_estado", "id_tipo"], ts)
        h = spark.createDataFrame(h.collect(), h.schema)
    out = sorted(h.collect(), key=lambda r: r["valid_from"])
    assert [(r["id_estado"], r["nombre_comun"], r["id_tipo"]) for r in out] == [
        (4, "uno", None), (3, "tres", None), (3, "tres", "Estival")]
    assert out[0]["valid_to"] == out[1]["valid_from"] == dt.datetime(2020, 3, 1)
    assert out[2]["valid_to"] is None
    # Rerunning the last capture changes nothing.
    again = hist.scd2_capture(h, _snap(spark, [("sp", 3, "tres", "Estival")]), "k", ["id_estado", "id_tipo"],
                              "2020-04-01 00:00:00")
    assert again.exceptAll(h).count() == 0 and h.exceptAll(again).count() == 0


def _deliveries(spark):
    """Made-up catalogue deliveries: appearances, a name-only change, status and
    migration changes, a species missing from one delivery, a repeated row."""
    d = [("2020-01-01 03:15:00", species_row("Aa a", estado_espana="EN", tipo_migracion=None)),
         ("2020-01-01 03:15:00", species_row("Bb b", estado_espana="LC")),
         ("2020-01-01 03:15:00", species_row("Bb b", estado_espana="LC")),
         ("2020-02-01 03:15:00", species_row("Aa a", estado_espana="EN", tipo_migracion=None,
                                             nombre_comun_es="otro nombre")),
         ("2020-03-01 03:15:00", species_row("Aa a", estado_espana="VU", tipo_migracion=None)),
         ("2020-03-01 03:15:00", species_row("Bb b", estado_espana="LC")),
         ("2020-04-01 03:15:00", species_row("Aa a", estado_espana="VU", tipo_migracion="Estival")),
         ("2020-04-01 03:15:00", species_row(" bb B", estado_espana="lc", cites_apendice="ii")),
         ("2020-05-01 03:15:00", species_row("Cc c"))]
    rows = [dict(r, revisado_en=dt.datetime.fromisoformat(ts)) for ts, r in d]
    return raw(spark, "catalogo_revisiones", rows)


def test_integrity_check_finds_planted_faults(spark):
    t0, t1, t2 = (dt.datetime(2020, m, 1) for m in (1, 2, 3))
    rows = [("a", "1", t0, t1), ("a", "2", t1, None), ("b", "3", t0, None), ("b", "4", t1, None),
            ("c", "5", t0, t2), ("c", "6", t1, None), ("d", "7", t2, t1)]
    h = spark.createDataFrame(rows, "k string, scd_id string, valid_from timestamp, valid_to timestamp")
    got = {(r["k"], r["problema"]): r["n"] for r in hist.history_problems(h, "k").collect()}
    assert got == {("b", "abiertas"): 2, ("b", "solape"): 2, ("c", "solape"): 2, ("d", "invertida"): 1}
