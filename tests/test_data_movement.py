"""Jobs over all sightings move each row as seldom as they can. All rows are made up."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from sightline.operators import quality
from sightline.operators.compare import table_differences
from sightline.operators.quality import Check
from sightline.operators.table_store import Change, TableStore, with_place
from sightline.plans import cleaning, loads, model, reports
from sightline.plans.build import Build
from sightline.session import materialize
from tests.rows import STATUSES, raw, sighting, species_row


def test_cleaning_sorts_sightings_once(spark):
    clean = cleaning.clean_sightings(raw(spark, "observaciones", [sighting(1), sighting(1), sighting(2)]))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == 1 and plan.count("Exchange hashpartitioning") == 1
    assert clean.count() == 2


def test_landing_delays_sort_sightings_once(spark):
    rows = cleaning.kept_sighting_rows(raw(spark, "observaciones", [sighting(1), sighting(1), sighting(2)]))
    delays = reports.landing_delay_report(cleaning.type_sightings(rows, extra=["ingested_at"]))
    assert delays._jdf.queryExecution().executedPlan().toString().count("Sort [id#") == 1


def test_repeated_ids_compare_whole_rows_in_one_shuffle(spark):
    later = dt.datetime(2024, 5, 1)
    rows = [sighting(1), sighting(1), sighting(1, province=None), sighting(1, province="null"), sighting(2), sighting(3),
            sighting(3, landed=later)]
    found = reports.duplicate_sighting_ids(raw(spark, "observaciones", rows))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    assert sorted((r["id"], r["n_filas"], r["n_distintas"]) for r in found.collect()) == [(1, 4, 3), (3, 2, 2)]


def test_unique_checks_keep_only_repeated_values(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(quality, "materialize", lambda df: kept.append(df) or df)
    table = spark.createDataFrame([(i, str(i % 9)) for i in range(10)] + [(3, None)], "id long, name string")
    checks = [Check("t", "unique", "id"), Check("t", "unique", "name"), Check("t", "relationships", "name", parent="t", parent_column="id")]
    report = {(r["prueba"], r["columna"]): r["fallos"] for r in quality.run_checks(spark, {"t": table}, checks).collect()}
    assert report == {("unique", "id"): 1, ("unique", "name"): 1, ("relationships", "name"): 0}
    kept.clear()
    quality.run_checks(spark, {"t": table}, checks[:1])
    assert [tuple(r) for r in kept[0].collect()] == [("t", "id", "3", 2)]


def test_landing_delays_shuffle_only_what_dates_follow_from(spark):
    rows = [sighting(1, verificado="false"), sighting(1, day="2024-03-09", time=None), sighting(2, time=None), sighting(3, lat=None)]
    kept = cleaning.kept_sighting_dates(raw(spark, "observaciones", rows))
    shuffled = kept._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1].split("Filter")[0]
    assert "observed_on" in shuffled and "latitude" not in shuffled
    typed = cleaning.type_sightings(cleaning.kept_sighting_rows(raw(spark, "observaciones", rows)), extra=["ingested_at"])
    assert sorted(kept.collect()) == sorted(typed.select("fecha", "ingested_at").collect())


def _written(monkeypatch) -> list[str]:
    """Plans of what is written to a store from now on."""
    plans, write = [], Change._write
    monkeypatch.setattr(Change, "_write", lambda self, name, rows, *a: plans.append(
        rows._jdf.queryExecution().executedPlan().toString()) or write(self, name, rows, *a))
    return plans


def test_loads_shuffle_rows_once(spark, tmp_path, monkeypatch):
    species = Build(spark, {"catalogo": raw(spark, "catalogo", [species_row()]), "estado_conservacion": raw(spark, "estado_conservacion", STATUSES)}).species()
    plans, loader = _written(monkeypatch), loads.SightingsLoader(TableStore(spark, str(tmp_path)))
    loader.run(raw(spark, "observaciones", [sighting(i) for i in range(9)]), species)
    # Deal by id range once: the refresh while it cleans, the merge for stored and new rows together.
    loaded = loader.run(raw(spark, "observaciones", [sighting(i, day="2024-03-11", time=None) for i in range(5, 12)]), species)
    assert sorted(r["id_avistamiento"] for r in loaded.collect()) == list(range(12))
    assert [p.count("Exchange hashpartitioning(__part") for p in plans] == [1, 1] and "LeftAnti" not in plans[1]


def test_replay_shuffles_landed_rows_once(spark, monkeypatch):
    stored, plans = loads.stored, []
    monkeypatch.setattr(loads, "stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df))
    species = Build(spark, {"catalogo": raw(spark, "catalogo", [species_row()]), "estado_conservacion": raw(spark, "estado_conservacion", STATUSES)}).species()
    rows = [sighting(1), sighting(1, time="2024-03-12 10:00:00 UTC", landed=dt.datetime(2024, 4, 1)),
            sighting(2, day="2024-03-01", time=None, landed=dt.datetime(2024, 4, 1))]
    final = loads.replay_loads(raw(spark, "observaciones", rows), species, F.month("ingested_at") - 2)
    assert [(r["id_avistamiento"], r["fecha"].day) for r in final.collect()] == [(1, 12)]
    assert plans[0].count("Exchange hashpartitioning(__part") == 1 and "Exchange hashpartitioning(__part" not in final._jdf.queryExecution().executedPlan().toString()


def test_differences_join_only_rows_that_differ(spark):
    old = spark.createDataFrame([(i, "a") for i in range(50)], "id long, name string")
    new = spark.createDataFrame([(i, "b" if i == 7 else "a") for i in range(1, 51)], "id long, name string")
    found = table_differences(old, new, "id", buckets=1)
    assert sorted((r["id"], r["changed"]) for r in found.collect()) == [(0, None), (7, ["name"]), (50, None)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join LeftSemi") == 2


def test_cleaning_by_range_shuffles_texts_as_one(spark):
    rows = [sighting(1), sighting(1, province=None), sighting(2, province='a "b", \\c\n')]
    clean, plain = (f(raw(spark, "observaciones", rows)) for f in (loads.clean_by_range, cleaning.clean_sightings))
    assert sorted(map(str, clean.collect())) == sorted(map(str, plain.collect()))
    below = clean._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    assert "AS __texts" in below.split("Filter")[0]


def test_a_continued_table_is_written_where_its_rows_are(spark, tmp_path, monkeypatch):
    species = Build(spark, {"catalogo": raw(spark, "catalogo", [species_row()]), "estado_conservacion": raw(spark, "estado_conservacion", STATUSES)}).species()
    species = materialize(species)
    first = [sighting(i) for i in (None, 1, 2, 3)] + [sighting(4, day="2024-03-01", time=None)]
    # Sighting 1 is not delivered again, 2 is newer, 3 and 4 were corrected to or on an earlier day, 5 is late and 6 new.
    second = [sighting(None), sighting(2, day="2024-03-12", time=None), sighting(3, day="2024-03-02", time=None), sighting(
        4, day="2024-03-01", time=None, verificado="false", lat="40"), sighting(5, day="2024-03-01", time=None), sighting(6)]
    loaded, plans = [], []
    for way in ("merged", "in place"):
        store = TableStore(spark, str(tmp_path / way))
        loads.SightingsLoader(store).run(raw(spark, "observaciones", first), species)
        with store.change() as change:
            clean = change.put("clean", with_place(loads.clean_by_range(raw(spark, "observaciones", second)), loads.ID_RANGE), loads.ID_RANGE)
            if way == "merged":
                loads.load_sightings(change, model.sightings(clean, species), species)
            else:
                plans = _written(monkeypatch)
                placed = loads.load_in_place(change, clean, species)
        loaded.append(sorted(map(str, store.current("sightings").collect())))
    assert loaded[0] == loaded[1] and len(loaded[0]) == 7
    assert len(plans) == 1 and "Exchange hashpartitioning" not in plans[0]
    assert {r["id_avistamiento"]: (r["fecha"].day, r["verificado"], r["latitud"]) for r in placed.where("id_avistamiento > 0").collect()} == {
        1: (10, True, None), 2: (12, True, 37.5), 3: (10, True, 37.5), 4: (1, True, 40), 6: (10, True, 37.5)}


def test_a_table_in_one_piece_is_cut_before_it_continues(spark, tmp_path):
    species = Build(spark, {"catalogo": raw(spark, "catalogo", [species_row()]), "estado_conservacion": raw(spark, "estado_conservacion", STATUSES)}).species()
    species, store = materialize(species), TableStore(spark, str(tmp_path))
    store.publish("sightings", loads.sightings_from_raw(raw(spark, "observaciones", [sighting(1), sighting(2)]), species))
    with store.change() as change:
        loads.load_in_place(change, materialize(loads.clean_by_range(raw(spark, "observaciones", [sighting(2), sighting(3)]))), species)
    assert sorted(r["id_avistamiento"] for r in store.current("sightings").collect()) == [1, 2, 3]
