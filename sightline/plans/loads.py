"""Incremental loading of the sightings table.

Two forms of the same load:

* ``SightingsLoader`` runs one load at a time against a stored table: a
  full refresh on the first run (or on request), then watermark + keyed
  upsert runs that read version k and write version k+1.
* ``replay_loads`` computes the table that a whole sequence of such runs
  would leave, in one pass without a loop over runs (see its docstring),
  for backfills and audits over the landing history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.text import norm
from sightline.operators.compare import MAX_SENT_KEYS, keys_apart
from sightline.operators.incremental import assert_unique, has_unique, incremental_filter, schema_guard
from sightline.operators.joins import stored_broadcast
from sightline.operators.table_store import PART, SHARE, Change, TableStore, part_numbers, with_place
from sightline.plans import cleaning, model
from sightline.session import stored, stored_meanwhile

# The watermark used when the target exists but holds no dated rows.
EMPTY_TARGET_MARK = "2020-01-01"
# Lookback of the source system on the sighting date; on a DATE it keeps the
# latest day itself (fecha >= mark).
LOOKBACK = dt.timedelta(hours=1)
TABLE, KEY, MARK = "sightings", ["id_avistamiento"], "fecha"
# Where a cleaned sighting was made.
PLACE = ["latitud", "longitud", "provincia_raw"]
# Sightings are stored by id range. New ones get increasing ids, so a load touches few ranges.
IDS_PER_PART = 1_000_000
ID_RANGE = f"floor(id_avistamiento / {IDS_PER_PART})"
RAW_ID_RANGE = f"floor(id / {IDS_PER_PART})"


def sightings_from_raw(raw: DataFrame, species: DataFrame) -> DataFrame:
    """The sightings rows a full refresh over ``raw`` would produce."""
    return model.sightings(cleaning.clean_sightings(raw), species)


def clean_by_range(raw: DataFrame) -> DataFrame:
    """Cleaned sightings, dealt by the id ranges of stored tables in the shuffle that finds the best row of each id."""
    return cleaning.clean_sightings(with_place(raw, RAW_ID_RANGE), [PART, SHARE])


def refreshed_by_range(raw: DataFrame, species: DataFrame) -> DataFrame:
    """As ``sightings_from_raw``, dealt by the id ranges of stored tables."""
    return model.sightings(clean_by_range(raw), species)


def load_sightings(change: Change, rows: DataFrame, species: DataFrame, full_refresh: bool = False) -> DataFrame:
    """Load ``rows``, which a full refresh would give, into the sightings table of ``change``.

    The rows follow one by one from those of ``clean_by_range``, or from a table stored by the same id ranges.
    Without a stored table, or on request, they replace it. Otherwise those dated
    on or after the table's latest date (late rows and corrections for earlier days
    wait for a full refresh) are merged by id, and nothing is deleted. The latest date
    is known from the stored partitions, and only those that the rows fall in are
    written. Stops on changed columns or a repeated key.
    """
    latest = None if full_refresh else change.mark(TABLE)
    if full_refresh or TABLE not in change.now.tables:
        # Cleaning leaves one row per id, which only a repeated species name can repeat again.
        if not has_unique(species.select(norm("nombre_cientifico").alias("name")), ["name"]):
            assert_unique(rows, KEY, "sightings full refresh")
        return change.put(TABLE, with_place(rows, ID_RANGE), ID_RANGE, MARK)
    newest = F.lit(latest or EMPTY_TARGET_MARK).cast("date")
    with stored_meanwhile(incremental_filter(rows, None, MARK, LOOKBACK, newest)) as batch:
        assert_unique(batch, KEY, "sightings batch")
        return change.merge(TABLE, batch, KEY, ID_RANGE, MARK)


def load_in_place(change: Change, clean: DataFrame, species: DataFrame) -> DataFrame:
    """Continue the sightings table of ``change`` as ``load_sightings`` does, from cleaned sightings stored by the same id ranges.

    Returns the table's rows with the ``PLACE`` that ``clean`` now gives each. Most rows follow from ``clean`` and are
    written where they are; only the stored rows that stay although ``clean`` has another one, or none, are looked up.
    """
    latest = change.mark(TABLE) or EMPTY_TARGET_MARK
    change.cut(TABLE, ID_RANGE, MARK)
    rows, before, key = model.sightings(clean, species, extra=PLACE), change.read(TABLE), KEY[0]
    schema_guard(before, rows.drop(*PLACE))
    # As with ``LOOKBACK`` on a date, the latest day itself is loaded again.
    newer = F.coalesce(F.col(MARK) >= F.lit(latest).cast("date"), F.lit(False))
    if not has_unique(species.select(norm("nombre_cientifico").alias("name")), ["name"]):
        assert_unique(rows.where(newer), KEY, "sightings batch")
    apart = stored_broadcast(keys_apart(before, rows, key, newer), MAX_SENT_KEYS)
    kept = before.join(apart.withColumn("__apart", F.lit(True)), key, "left").where(F.col("__apart") | F.col(key).isNull())
    kept = kept.drop("__apart").join(clean.select(key, *PLACE).join(apart, key, "left_semi"), key, "left")
    kept = stored(with_place(kept, ID_RANGE).repartition(PART, SHARE).drop(PART, SHARE))
    merged = rows.where(newer | F.col(key).isNotNull()).join(apart, key, "left_anti").unionByName(kept)
    touched = part_numbers(rows.where(newer), ID_RANGE)
    if touched:
        table = with_place(merged.drop(*PLACE), ID_RANGE).where(F.col(PART).isin(touched))
        change.put_parts(TABLE, table, ID_RANGE, touched, MARK)
    return merged


class SightingsLoader:
    """Loads sightings into a store, one run at a time."""

    def __init__(self, store: TableStore):
        self.store = store

    def run(self, raw: DataFrame, species: DataFrame, full_refresh: bool = False, rows: DataFrame | None = None) -> DataFrame:
        """One load over the landed rows; returns the table as this run leaves it.

        ``rows`` are what ``refreshed_by_range`` makes of ``raw``, if they are stored already.
        """
        with self.store.change() as change:
            return load_sightings(change, refreshed_by_range(raw, species) if rows is None else rows, species, full_refresh)


def replay_loads(raw: DataFrame, species: DataFrame, run_of: Column) -> DataFrame:
    """The sightings table after replaying loads run by run over the landings.

    ``run_of`` maps a landed row to its 1-based run (for example the month
    of ``ingested_at``); run 1 is a full refresh and every later run an
    incremental load over the rows landed up to it.

    Why no loop is needed: deduplication keeps the best row per id under a
    total order, so the winner after run k is the best of the winners so far
    and the rows landed in run k. Each id therefore has a short list of
    versions, each starting at the run where a better row landed. The
    watermark of run k is the greatest date in the target, and every batch
    row is dated at or after it, so the watermark never falls: it is the
    greatest date of all versions started before run k (or the empty-target
    mark when run 1 loaded nothing dated). A version is loaded iff it starts
    in run 1 or its date reaches the watermark of its starting run, and the
    final row of an id is its latest loaded version. One shuffle and sort of the
    rows by id finds the versions. They are stored with the runs and dates of the later
    versions of their id, so that the marks, a tiny per-run table, tell of each by itself whether
    it is the final row. The rows are dealt by the id ranges of stored tables. A repeated species
    name would repeat ids, which stops a load, and so stops the replay.
    """
    assert_unique(species.select(norm("nombre_cientifico").alias("nombre_cientifico")), ["nombre_cientifico"],
                  "species names of the replayed loads")
    place = [PART, SHARE]
    rows = with_place(raw.where(cleaning.sighting_passes()).withColumn("__start", run_of), RAW_ID_RANGE).repartition(*place)
    # A row starts a version if all better rows of its id landed in later runs.
    better = Window.partitionBy(*place, "id").orderBy(*cleaning.sighting_order()).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.withColumn("__next", F.min("__start").over(better)).where("__next is null or __next > __start")
    later = F.collect_list(F.struct("__start", cleaning.sighting_date().alias("fecha"))).over(better)
    typed = cleaning.type_sightings(starts.withColumn("__later", later), extra=["__start", "__later"])
    versions = stored(model.sightings(typed, species, extra=["__start", "__later"]))
    # Watermark of each starting run: the greatest version date started
    # before it; when run 1 loaded nothing dated, never below the empty mark.
    per_start = versions.groupBy("__start").agg(F.max("fecha").alias("__mx"))
    w_all = Window.orderBy("__start").rowsBetween(Window.unboundedPreceding, -1)
    floor = F.lit(EMPTY_TARGET_MARK).cast("date")
    m1 = F.max(F.when(F.col("__start") == 1, F.col("__mx"))).over(
        Window.orderBy("__start").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    marks = per_start.where("__start is not null").select(
        "__start",
        F.when(m1.isNull(), F.greatest(F.coalesce(F.max("__mx").over(w_all), floor), floor))
        .otherwise(F.max("__mx").over(w_all)).alias("__mark"))
    marks = marks.agg(F.map_from_entries(F.collect_list(F.struct("__start", "__mark"))).alias("__marks"))

    def loaded(start: Column, day: Column) -> Column:
        return F.coalesce((start == 1) | (day >= F.element_at("__marks", start)), F.lit(False))

    final = versions.crossJoin(F.broadcast(marks)).where(
        loaded(F.col("__start"), F.col("fecha")) & ~F.exists("__later", lambda v: loaded(v["__start"], v["fecha"])))
    return final.select(*model.SIGHTING_COLUMNS)


def month_run(ts: str, first_month: Column) -> Column:
    """1-based calendar-month index (UTC) of ``ts`` counted from ``first_month``."""
    return (F.year(ts) * 12 + F.month(ts)) - first_month + 1
