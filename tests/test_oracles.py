"""Every query with result SQL equals it, on the small scale and on odd rows."""

from __future__ import annotations

import os

import pytest

from sightline.operators.incremental import DuplicateKeyError
from sightline.plans import jobs
from sightline.sql.oracles import ORACLES
from tests.compare import diff, duck

@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_result_sql(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    d = diff(getattr(jobs, name)(spark, folder), duck(folder), ORACLES[name])
    assert d is None, d


ODD = ["clean_sightings", "clean_catalog", "clean_census", "protected_areas",
       "fact_annual_census", "fact_diversity", "area_overlap_pairs", "census_duplicate_ids",
       "duplicate_sighting_ids"]


@pytest.mark.parametrize("name", ODD)
def test_matches_result_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder")
    d = diff(getattr(jobs, name)(spark, folder), duck(folder), ORACLES[name])
    assert d is None, d


@pytest.mark.parametrize("name", ["sightings", "fact_sightings", "monitoring_summary", "sightings_monthly_replay"])
def test_repeated_species_keys_stop_the_load(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder")
    with pytest.raises(DuplicateKeyError):
        getattr(jobs, name)(spark, folder).count()


def test_quality_report_finishes_on_repeated_species_keys(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder")
    rows = jobs.quality_report(spark, folder).collect()
    assert len(rows) == 192
    status = {(r["tabla"], r["prueba"], r["columna"]): r["estado"] for r in rows}
    assert status["species", "unique", "nombre_cientifico"] == "error"
    assert {r["tabla"] for r in rows if r["estado"] == "skipped"} >= {"species_history", "fact_sightings"}
