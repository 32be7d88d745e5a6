"""Tables that change together: shared partitions, writers side by side, stops and replays. All rows are made up."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from sightline.operators.incremental import SchemaDriftError
from sightline.operators.table_store import ConcurrentChangeError, TableStore
from sightline.plans import jobs, loads
from sightline.sources import files
from tests.rows import  raw, sighting, species_row
from tests.test_stored_tables import deliver

TENS = "floor(id / 10)"


def rows(spark, ids, text="a"):
    return spark.createDataFrame([(i, text) for i in ids], "id long, v string").coalesce(1)


def content(df):
    return sorted(map(tuple, df.collect()))


def test_a_merge_writes_only_the_partitions_it_touches(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.change() as change:
        change.put("t", rows(spark, range(100)), TENS, mark="id")
    with store.change() as change:
        assert change.mark("t") == "99"
        change.merge("t", rows(spark, [35, None], "b"), ["id"], TENS)
    first, second = (store.snapshot(v).parts("t") for v in (1, 2))
    assert {k for k in second if second[k] != first.get(k)} == {"3", "-1"} and len(first) == 10
    assert content(store.snapshot(1).read("t")) == [(i, "a") for i in range(100)]
    assert {r["v"] for r in store.current("t").where("id = 35").collect()} == {"b"} and store.current("t").count() == 101
    with pytest.raises(SchemaDriftError), store.change() as change:
        change.merge("t", rows(spark, [1]).withColumnRenamed("v", "w"), ["id"], TENS)
    assert store.versions() == [1, 2] and store.unused(keep=2) == [] and len(os.listdir(tmp_path / "data")) == 2


def test_writers_side_by_side_lose_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("t", rows(spark, range(50)))
    with store.change() as change:
        change.merge("t", rows(spark, [50]), ["id"], TENS)  # a table in one piece is cut on its first merge
    one, two, late = store.change(), store.change(), store.change()
    one.merge("t", rows(spark, [3], "one"), ["id"], TENS)
    two.merge("t", rows(spark, [44], "two"), ["id"], TENS)
    late.merge("t", rows(spark, [5], "late"), ["id"], TENS)
    late.put("other", rows(spark, [1]))
    assert (one.commit().version, two.commit().version) == (3, 4)
    with pytest.raises(ConcurrentChangeError):
        late.commit()
    got = dict(content(store.current("t")))
    assert got == dict.fromkeys(range(51), "a") | {3: "one", 44: "two"} and store.current("other") is None

    def add(i):
        while True:  # a writer whose base changed tries again
            try:
                with store.change() as change:
                    change.merge("t", rows(spark, [i], "many"), ["id"], TENS)
                return
            except ConcurrentChangeError:
                pass

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(add, [60, 61, 70, 80]))
    assert [r["id"] for r in store.current("t").where("v = 'many'").sort("id").collect()] == [60, 61, 70, 80]
    assert store.versions() == list(range(1, 9))


def test_a_store_forgets_what_it_wrote_itself(spark, tmp_path):
    TableStore(spark, str(tmp_path)).publish("t", rows(spark, [0]))
    store = TableStore(spark, str(tmp_path))
    for i in range(1, 5):
        store.publish("t", rows(spark, [i]))
        store.forget(keep=2)
    assert store.versions() == [1, 4, 5]  # the first one is another writer's
    assert [content(store.snapshot(v).read("t")) for v in store.versions()] == [[(0, "a")], [(3, "a")], [(4, "a")]]
    assert len(store.unused(keep=1)) == 2


def test_only_one_writer_creates_a_file(spark, tmp_path, monkeypatch):
    path = f"file://{tmp_path}/versions/1.json"
    for where in (files.local_path, lambda p: None):  # directly, then through Hadoop
        monkeypatch.setattr(files, "local_path", where)
        assert files.create_text(spark, path, "ñ1") and not files.create_text(spark, path, "2")
        assert files.read_text(spark, path) == "ñ1" and files.names(spark, f"file://{tmp_path}/versions") == ["1.json"]
        files.remove_made(spark, path)
        assert files.names(spark, f"file://{tmp_path}/nowhere") == []


def test_reports_and_builds_keep_stored_tables(spark, tmp_path):
    folder, store = deliver(spark, str(tmp_path / "in")), str(tmp_path / "store")
    jobs.species_history(spark, folder, store=store, run_ts="2024-01-01 00:00:00")
    jobs.sightings(spark, folder, store=store)
    deliver(spark, folder, catalogo=[species_row(estado_espana="VU")],
            observaciones=[sighting(1, day="2024-03-01", time=None, lat="50"), sighting(3, time=None), sighting(4, day="2024-03-01", time=None)])
    kept = TableStore(spark, store)
    before = {name: content(kept.current(name)) for name in ("sightings", "species_history")}
    report = jobs.quality_report(spark, folder, store=store)
    assert report.count() == 192 and {name: content(kept.current(name)) for name in before} == before
    tables = {r["tabla"]: r["filas"] for r in jobs.full_build(spark, folder, store=store).collect()}
    # The build continues both: one species changed, and only sighting 3 is late enough to be new.
    assert tables["species_history"] == 2 and tables["sightings"] == 3 and tables["fact_sightings"] == 3
    fact = {r["id_avistamiento"]: r for r in kept.current("fact_sightings").collect()}
    assert sorted(fact) == [1, 2, 3] and fact[1]["latitud"] == 50 and fact[1]["fecha"].day == 10
    # Sighting 2 isn't delivered again and so has no place now.
    assert fact[2]["latitud"] is None and fact[2]["es_lic"] is None
    assert len(set(kept.snapshot().tables) & {"dim_species", "fact_diversity", "quality_report", "dim_date"}) == 4
