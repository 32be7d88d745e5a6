"""Runnable jobs: each takes a session and the folder holding the source
tables and returns the resulting DataFrame.

Parameters of the published reports are module constants; the functions in
``cleaning``, ``model``, ``marts`` and ``reports`` take them as arguments for
other uses.

Jobs that publish or continue a table take ``store``, the folder that keeps all
tables between runs: each run adds a version there and continues from the last one.
Without it a run starts anew in a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import history as hist
from sightline.operators.incremental import DuplicateKeyError, schema_guard
from sightline.operators.quality import check_freshness, run_checks
from sightline.operators.table_store import TableStore, with_place
from sightline.plans import checks, cleaning, loads, reports, richness, verification
from sightline.plans import species_history as sh
from sightline.plans.build import DEFAULT_RUN_TS, Build, table_inventory
from sightline.session import materialize, new_work_dir, stored
from sightline.sources.io import find_table, read_raw

# Report parameters.
LATEST_K = 100
STATUS_HISTORY_AS_OF = "2023-06-30 00:00:00"
LANDING_AUDIT_AS_OF = "2024-06-30 00:00:00"
FRESHNESS_AS_OF = "2027-01-08 00:00:00"
FORECAST_YEAR = 2027
FIRST_LOAD_CUTOFF = "2025-01-01 00:00:00"


def _build(spark: SparkSession, root: str, **kw) -> Build:
    return Build.from_folder(spark, root, **kw)


def _kept(spark: SparkSession, name: str, store: str | None) -> TableStore:
    return TableStore(spark, store or new_work_dir(spark, name))


def _table_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return getattr(_build(spark, root), name)()
    job.__name__ = name
    job.__doc__ = f"The {name} table built from the sources under ``root``."
    return job


clean_sightings = _table_job("clean_sightings")
clean_areas = _table_job("clean_areas")
clean_catalog = _table_job("clean_catalog")
clean_census = _table_job("clean_census")
regions = _table_job("regions")
provinces = _table_job("provinces")
conservation_statuses = _table_job("conservation_statuses")
threat_types = _table_job("threat_types")
taxon_classes = _table_job("taxon_classes")
taxon_families = _table_job("taxon_families")
migration_types = _table_job("migration_types")
cites_appendices = _table_job("cites_appendices")
organisations = _table_job("organisations")
species = _table_job("species")
species_threats = _table_job("species_threats")
protected_areas = _table_job("protected_areas")
locations = _table_job("locations")
population_census = _table_job("population_census")


def _published(name: str):
    """A table job that writes its result as the current version and reads it back."""
    def job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
        return _kept(spark, name, store).publish(name, getattr(_build(spark, root), name)())
    job.__name__ = name
    job.__doc__ = f"Build and publish {name} (full replace) from the sources under ``root``."
    return job


dim_region = _published("dim_region")
dim_place = _published("dim_place")
dim_date = _published("dim_date")
dim_protected_area = _published("dim_protected_area")
dim_species = _published("dim_species")
dim_census_species = _published("dim_census_species")
fact_sightings = _published("fact_sightings")
fact_annual_census = _published("fact_annual_census")
fact_diversity = _published("fact_diversity")


def sightings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Full-refresh load of the sightings table, which later incremental loads continue."""
    b = _build(spark, root)
    loader = loads.SightingsLoader(_kept(spark, "sightings", store))
    return loader.run(b.src["observaciones"], b.species(), full_refresh=True)


def species_history(spark: SparkSession, root: str, store: str | None = None,
                    run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Capture the species table at ``run_ts`` into the stored history; the first capture starts it."""
    with _kept(spark, "species_history", store).change() as change:
        history = _build(spark, root, run_ts=run_ts).species_history(change.read("species_history"))
        return change.put("species_history", history)


def rejected_sightings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Quarantine of every dropped sighting row, written to its own table."""
    raw = read_raw(spark, root, "observaciones")
    return _kept(spark, "rejected_sightings", store).publish("rejected_sightings", cleaning.rejected_sightings(raw))


def duplicate_sighting_ids(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_sighting_ids(read_raw(spark, root, "observaciones"))


def monitoring_summary(spark: SparkSession, root: str, **filters) -> DataFrame:
    b = _build(spark, root)
    return reports.monitoring_summary(b.fact_sightings(), b.species_described(), **filters)


def latest_sightings(spark: SparkSession, root: str, k: int = LATEST_K) -> DataFrame:
    return reports.latest_sightings(_build(spark, root).fact_sightings(), k)


def _replayed_history(spark: SparkSession, b: Build) -> DataFrame:
    return materialize(sh.snapshot_replay(b.src["catalogo_revisiones"], b.src["catalogo"],
                                          b.src["estado_conservacion"], DEFAULT_RUN_TS))


def species_snapshot_replay(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Species history rebuilt from every delivery; later captures continue it."""
    history = _replayed_history(spark, _build(spark, root))
    return _kept(spark, "species_history", store).publish("species_history", history)


def sighting_status_as_of(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return reports.sighting_status_as_of(b.fact_sightings(), _replayed_history(spark, b),
                                         b.conservation_statuses())


def species_dimension_as_of(spark: SparkSession, root: str, ts: str = STATUS_HISTORY_AS_OF) -> DataFrame:
    b = _build(spark, root)
    return reports.species_dimension_as_of(_replayed_history(spark, b), ts, b.taxon_families(),
                                           b.taxon_classes(), b.conservation_statuses(),
                                           b.migration_types(), b.cites_appendices())


def history_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return hist.history_problems(_replayed_history(spark, b), "nombre_cientifico")


def abundance_diversity(spark: SparkSession, root: str) -> DataFrame:
    from sightline.operators.diversity import abundance_diversity as weighted
    from sightline.plans.marts import sighting_region_rows
    b = _build(spark, root)
    rows = sighting_region_rows(b.catalogued_sightings(), b.provinces())
    return weighted(rows, ["id_ccaa", "anio"], "id_especie")


def area_sighting_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.area_sighting_summary(_build(spark, root).fact_sightings())


def threatened_sightings_by_region(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return reports.threatened_sightings_by_region(b.fact_sightings(), b.species_described(),
                                                  b.provinces())


def region_threat_profile(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return reports.region_threat_profile(b.presence_triples(), b.species_threats(), b.threat_types(),
                                         b.species_status())


def sighting_area_pairs(spark: SparkSession, root: str) -> DataFrame:
    from sightline.plans.marts import sighting_area_pairs as pairs
    b = _build(spark, root)
    return pairs(b.locations(), b.protected_areas()).select("id_avistamiento", "id_area_protegida")


def area_overlap_pairs(spark: SparkSession, root: str) -> DataFrame:
    return reports.area_overlap_pairs(_build(spark, root).protected_areas())


def approx_species_richness(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_species_richness(_build(spark, root).presence_triples())


def approx_top_species(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return reports.approx_top_species(b.fact_sightings(), b.provinces())


def approx_accuracy_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_accuracy_quantiles(_build(spark, root).fact_sightings())


def population_forecast(spark: SparkSession, root: str) -> DataFrame:
    return reports.population_forecast(_build(spark, root).fact_annual_census(), FORECAST_YEAR)


def verification_model(spark: SparkSession, root: str) -> DataFrame:
    return verification.verification_scores(_build(spark, root).fact_sightings())


def sightings_as_of_landing(spark: SparkSession, root: str, ts: str = LANDING_AUDIT_AS_OF) -> DataFrame:
    raw = read_raw(spark, root, "observaciones")
    return cleaning.clean_sightings(raw.where(F.col("ingested_at") <= F.lit(ts).cast("timestamp")))


def census_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    return reports.census_duplicate_ids(_build(spark, root).population_census())


def species_first_records(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return reports.species_first_records(b.fact_sightings(), b.provinces())


def species_protection_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.species_protection_share(_build(spark, root).fact_sightings())


def sighting_grid_density(spark: SparkSession, root: str) -> DataFrame:
    return reports.sighting_grid_density(_build(spark, root).fact_sightings())


def season_band_counts(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return reports.season_band_counts(b.fact_sightings(), b.species_described())


def monthly_species_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_species_counts(_build(spark, root).fact_sightings())


def census_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.census_coverage(_build(spark, root).population_census())


def organisation_activity(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return reports.organisation_activity(b.organisations(), b.population_census(), b.protected_areas())


def uncatalogued_species(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return reports.uncatalogued_species(b.clean_sightings(), b.species())


def census_lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return reports.census_lookup_misses(b.clean_census(), b.species(), b.provinces(), b.organisations())


def regional_population_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.regional_population_totals(_build(spark, root).fact_annual_census())


def landing_delay_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.landing_delay_report(cleaning.kept_sighting_dates(read_raw(spark, root, "observaciones")))


def species_trend_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.species_trend_summary(_build(spark, root).fact_annual_census())


def source_freshness(spark: SparkSession, root: str, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    return check_freshness(read_raw(spark, root, "observaciones"), "ingested_at", as_of, "observaciones")


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return run_checks(spark, b.src, checks.SOURCE_CHECKS)


def quality_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """All declared checks over sources, seeds, model, history and marts.

    The model is built in a folder of its own first, so the checks read stored tables
    rather than recomputing each one per check, and tables that are in use stay as
    they are. Checks that need a table which repeated keys keep from being built are
    reported as skipped. ``store`` keeps the report.
    """
    b = _build(spark, root, change=TableStore(spark, new_work_dir(spark, "model")).change())
    report = run_checks(spark, b.src | b.all_tables()[0], checks.ALL_CHECKS, b.watched)
    return TableStore(spark, store).publish("quality_report", report) if store else report


def full_build(spark: SparkSession, root: str, store: str | None = None, landed_before: str | None = None,
               run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Build every table from the sources, continue the stored sightings and history, and check the result.

    All tables change together: readers of ``store`` see those of one build. Repeated
    keys that keep a table from being built stop a build that continues another.
    Returns the inventory of published tables with their row counts, plus one row
    summarising the checks. ``landed_before`` leaves out sightings that landed later.
    """
    with _kept(spark, "model", store).change() as change:
        b = _build(spark, root, change=change, run_ts=run_ts)
        if landed_before:
            b.src["observaciones"] = b.src["observaciones"].where(F.col("ingested_at") < F.lit(landed_before).cast("timestamp"))
        tables, failed = b.all_tables()
        if failed and change.base.version:
            raise DuplicateKeyError(f"repeated keys in {sorted(failed)}; the last build stays")
        report = change.put("quality_report", run_checks(spark, b.src | tables, checks.ALL_CHECKS, b.watched))
    inventory = table_inventory(spark, tables, {name: change.folder(name) for name in tables})
    summary = report.agg(F.count_if(F.col("estado") == "error").alias("filas")).select(
        F.lit("quality_report_errors").alias("tabla"), F.lit("checks").alias("capa"),
        F.lit(change.folder("quality_report")).alias("ruta"), "filas")
    return inventory.unionByName(summary)


def scheduled_builds(spark: SparkSession, root: str, cutoff: str = FIRST_LOAD_CUTOFF, store: str | None = None) -> DataFrame:
    """Two builds in one place, the first before ``cutoff``; returns the sightings fact that the second published."""
    kept = _kept(spark, "builds", store)
    full_build(spark, root, kept.root, landed_before=cutoff, run_ts=cutoff)
    full_build(spark, root, kept.root)
    return kept.current("fact_sightings")


def sightings_incremental_load(spark: SparkSession, root: str, cutoff: str = FIRST_LOAD_CUTOFF,
                               store: str | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Load the landed rows into the sightings table and return it.

    Where no table is stored yet, a full refresh over the rows landed before
    ``cutoff`` comes first. ``rows`` are the sightings of a full refresh, if they are stored already.
    """
    b = _build(spark, root)
    raw = b.src["observaciones"]
    loader = loads.SightingsLoader(_kept(spark, "sightings", store))
    if loader.store.current("sightings") is None:
        loader.run(raw.where(F.col("ingested_at") < F.lit(cutoff).cast("timestamp")), b.species(),
                   full_refresh=True)
    return loader.run(raw, b.species(), rows=rows)


def sightings_monthly_replay(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The sightings table after replaying the load month by month; later loads continue it."""
    b = _build(spark, root)
    raw = b.src["observaciones"]
    first = raw.agg(F.min(F.year("ingested_at") * 12 + F.month("ingested_at")).alias("m"))
    raw = raw.crossJoin(F.broadcast(first))
    run = loads.month_run("ingested_at", F.col("m"))
    with _kept(spark, "sightings", store).change() as change:
        final = loads.replay_loads(raw, b.species(), run)
        if loads.TABLE in change.now.tables:
            schema_guard(change.read(loads.TABLE), final)
        return change.put(loads.TABLE, with_place(final, loads.ID_RANGE), loads.ID_RANGE, loads.MARK)


def _landing(spark: SparkSession, root: str) -> str:
    return find_table(spark, root, "observaciones", "parquet")[0]


def stream_sightings_upsert(spark: SparkSession, root: str, landing: str | None = None,
                            max_files_per_trigger: int | None = None, store: str | None = None) -> DataFrame:
    """Drain the landed sightings as a stream into the sightings table."""
    from sightline.streaming import sightings as st
    b = _build(spark, root)
    work = f"{store}/stream_sightings" if store else new_work_dir(spark, "stream_sightings")
    return st.stream_sightings_upsert(spark, landing or _landing(spark, root), f"{work}/state",
                                      f"{work}/checkpoint", b.species(), b.provinces(),
                                      max_files_per_trigger)


def stream_monitoring_counts(spark: SparkSession, root: str, landing: str | None = None,
                             max_files_per_trigger: int | None = None, store: str | None = None) -> DataFrame:
    """Drain the landed sightings as a stream, maintaining monitoring counts."""
    from sightline.streaming import sightings as st
    b = _build(spark, root)
    work = f"{store}/stream_counts" if store else new_work_dir(spark, "stream_counts")
    return st.stream_monitoring_counts(spark, landing or _landing(spark, root), f"{work}/state",
                                       f"{work}/checkpoint", b.species(), b.provinces(),
                                       b.protected_areas(), max_files_per_trigger)


def stream_daily_counts_watermark(spark: SparkSession, root: str, landing: str | None = None,
                                  max_files_per_trigger: int | None = None, store: str | None = None) -> DataFrame:
    """Sightings per observation day from the stream, with a two-day lateness limit."""
    from sightline.streaming import sightings as st
    work = f"{store}/stream_daily" if store else new_work_dir(spark, "stream_daily")
    return st.stream_daily_counts(spark, landing or _landing(spark, root), f"{work}/state",
                                  f"{work}/checkpoint", max_files_per_trigger=max_files_per_trigger)


def area_sighting_density(spark: SparkSession, root: str) -> DataFrame:
    """Sightings and species per protected area and year, per 1,000 ha of surface."""
    b = _build(spark, root)
    return reports.area_sighting_density(b.fact_sightings(), b.protected_areas())


def name_repair_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Likely spellings of species and province names that match nothing."""
    b = _build(spark, root)
    return reports.name_repair_suggestions(b.clean_sightings(), b.clean_census(), b.clean_catalog(), b.provinces())


def incremental_drift_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Where the stored sightings differ from a full refresh; without ``store``, those of ``sightings_incremental_load``."""
    b = _build(spark, root)
    refreshed = stored(loads.refreshed_by_range(b.src["observaciones"], b.species()))
    loaded = TableStore(spark, store).current("sightings") if store else sightings_incremental_load(spark, root, rows=refreshed)
    return reports.sighting_drift(loaded, refreshed)


def species_status_changes(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return reports.species_status_changes(_replayed_history(spark, b), b.conservation_statuses())


def stream_threatened_alerts(spark: SparkSession, root: str, landing: str | None = None,
                             max_files_per_trigger: int | None = None, store: str | None = None) -> DataFrame:
    """Drain the landed sightings as a stream, adding an alert for each new one of a nationally threatened species."""
    from sightline.streaming import alerts
    work = f"{store}/stream_alerts" if store else new_work_dir(spark, "stream_alerts")
    return alerts.stream_threatened_alerts(spark, landing or _landing(spark, root), f"{work}/state", f"{work}/checkpoint",
                                           _build(spark, root).clean_catalog(), max_files_per_trigger)


def rolling_species_richness(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each region's sightings and estimated species over the past year, for every day with sightings.

    The summaries of the delivered days join those that ``store`` keeps, so a delivery
    may hold new days only.
    """
    b = _build(spark, root)
    with _kept(spark, "richness", store).change() as change:
        days = richness.store_days(change, richness.daily_summaries(b.fact_sightings(), b.provinces()))
    return richness.rolling_richness(days)
