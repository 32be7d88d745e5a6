"""Jobs keep their tables in a given folder, continue from them, and read deliveries as CSV. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sightline.operators.table_store import TableStore
from sightline.plans import jobs
from sightline.sources.io import RAW_SCHEMAS, SEED_SCHEMAS, publish_view
from tests.rows import PROVINCES, STATUSES, THREATS, raw, sighting, species_row

AREA = {"id_area": 1, "nombre": 'El "Pinar", norte', "es_lic": True, "es_zepa": False, "es_parque_nacional": False,
        "provincia": "Peñabrava", "ccaa": "Costavela", "lat_min": "37", "lat_max": "38", "lon_min": "-7", "lon_max": "-6",
        "superficie_ha": "10,5", "anio_declaracion": "1990", "entidad_gestora": "MITECO", "codigo_red_natura": "ES1"}
CENSUS = {"especie_nombre_cientifico": "Lynx pardinus", "anio_censo": "2024", "provincia": "Peñabrava", "ccaa": "Costavela",
          "n_individuos_estimados": 10.0, "n_parejas_reproductoras": 2.0, "entidad_responsable": "MITECO"}


def deliver(spark, folder: str, fmt: str = "parquet", **changed) -> str:
    """Write a small delivery of all tables to ``folder``; keyword arguments replace tables."""
    rows = {"observaciones": [sighting(1), sighting(2, lat="50")], "areas": [AREA], "catalogo": [species_row()],
            "catalogo_revisiones": [], "censos": [CENSUS], "provincia_ccaa": PROVINCES, "estado_conservacion": STATUSES,
            "tipo_amenaza": THREATS} | changed
    assert set(rows) == set(RAW_SCHEMAS) | set(SEED_SCHEMAS)
    for name, content in rows.items():
        out = raw(spark, name, content).coalesce(1).write.mode("overwrite")
        if fmt == "csv":
            out = out.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
                "ignoreTrailingWhiteSpace", False)
        out.format(fmt).save(f"{folder}/{name}.{fmt}")
    return folder


def test_published_tables_are_replaced_in_place(spark, tmp_path):
    folder, store = deliver(spark, str(tmp_path / "in")), str(tmp_path / "store")
    first = jobs.dim_region(spark, folder, store=store)
    deliver(spark, folder, provincia_ccaa=PROVINCES[:2])
    assert jobs.dim_region(spark, folder, store=store).count() < first.count()  # the earlier version can still be read
    kept = TableStore(spark, store)
    assert kept.versions() == [1, 2] and list(kept.snapshot().tables) == ["dim_region"]
    publish_view(kept.current("dim_region"), "current_regions")
    assert spark.table("current_regions").count() == 1


def test_incremental_load_continues_the_stored_table(spark, tmp_path):
    folder, store = deliver(spark, str(tmp_path / "in")), str(tmp_path / "store")
    assert jobs.sightings(spark, folder, store=store).count() == 2
    # The earlier rows are not delivered again: only the stored table still has them.
    deliver(spark, folder, observaciones=[sighting(3, day="2024-03-12", time=None), sighting(4, day="2024-03-01", time=None)])
    loaded = jobs.sightings_incremental_load(spark, folder, store=store)
    assert sorted(r["id_avistamiento"] for r in loaded.collect()) == [1, 2, 3]


def test_history_captures_continue(spark, tmp_path):
    folder, store = deliver(spark, str(tmp_path / "in")), str(tmp_path / "store")
    jobs.species_history(spark, folder, store=store, run_ts="2024-01-01 00:00:00")
    deliver(spark, folder, catalogo=[species_row(estado_espana="VU")])
    for _ in range(2):  # a repeated capture changes nothing
        got = jobs.species_history(spark, folder, store=store, run_ts="2024-02-01 00:00:00").collect()
        assert sorted((r["valid_from"].month, r["valid_to"] and r["valid_to"].month) for r in got) == [(1, 2), (2, None)]


def test_streams_resume_from_the_stored_state(spark, tmp_path):
    folder, store, landing = deliver(spark, str(tmp_path / "in")), str(tmp_path / "store"), str(tmp_path / "landing")
    streams = [jobs.stream_sightings_upsert, jobs.stream_monitoring_counts, jobs.stream_daily_counts_watermark]
    for i in (1, 2):
        raw(spark, "observaciones", [sighting(i)]).coalesce(1).write.parquet(f"{landing}/{i}")
        results = [job(spark, folder, landing=f"{landing}/*", store=store) for job in streams]
        assert results[0].count() == i
        assert [r["n_avistamientos"] for out in results[1:] for r in out.collect()] == [i, i]


def test_csv_deliveries_equal_parquet(spark, tmp_path):
    text, columns = deliver(spark, str(tmp_path / "csv"), "csv"), deliver(spark, str(tmp_path / "parquet"))
    for job in (jobs.fact_sightings, jobs.dim_protected_area, jobs.fact_annual_census, jobs.dim_species):
        got, want = job(spark, text), job(spark, columns)
        assert got.schema == want.schema and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    with open(next(p for p in (tmp_path / "csv" / "censos.csv").iterdir() if p.suffix == ".csv"), "a") as f:
        f.write("Lynx lynx,2024\n")  # a row cut short
    os.remove(next(p for p in (tmp_path / "csv" / "censos.csv").iterdir() if p.name.endswith(".csv.crc")))
    with pytest.raises(Exception, match="MALFORMED"):
        jobs.clean_census(spark, text).select("anio").collect()


def test_repeated_and_rejected_sightings(spark, tmp_path):
    rows = [sighting(1), sighting(1), sighting(1, verificado="false", landed=dt.datetime(2024, 3, 12)), sighting(2),
            sighting(None), sighting(None), sighting(3, lat=None), sighting(3, iconic_taxon_name="Fungi", lat=None)]
    folder = deliver(spark, str(tmp_path / "in"), observaciones=rows)
    got = {r["id"]: (r["n_filas"], r["n_distintas"]) for r in jobs.duplicate_sighting_ids(spark, folder).collect()}
    assert got == {1: (3, 2), None: (2, 1), 3: (2, 2)}
    got = sorted((r["id"] or 0, r["motivo"]) for r in jobs.rejected_sightings(spark, folder).collect())
    assert got == [(0, "duplicado"), (1, "duplicado"), (1, "duplicado"), (3, "clase"), (3, "coordenadas")]


def test_each_filter_of_the_monitoring_summary(spark, tmp_path):
    rows = [sighting(1), sighting(2, lat="50"), sighting(3, province="Albaluz"), sighting(4, verificado="false"),
            sighting(5, name="Sus scrofa")]
    folder = deliver(spark, str(tmp_path / "in"), observaciones=rows,
                     catalogo=[species_row(), species_row("Sus scrofa", "Suidae", estado_espana="LC")])
    fact = {r["id_avistamiento"]: r for r in jobs.fact_sightings(spark, folder).collect()}

    def total(**filters):
        return sum(r["n_avistamientos"] for r in jobs.monitoring_summary(spark, folder, **filters).collect())

    assert total() == 5 and total(id_provincia=3) == 1 and total(verificado=False) == 1
    assert total(estado_espana="LC") == 1 and total(estado_espana="EN") == 4 and total(estado_espana="CR") == 0
    assert total(id_especie=fact[5]["id_especie"]) == 1
    assert total(id_area_protegida=fact[1]["id_area_protegida"]) == 4
    assert total(id_provincia=1, verificado=True, estado_espana="EN") == 2
