"""Incremental loads: watermark, schema guard and keyed upsert."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class SchemaDriftError(ValueError):
    """A batch's columns differ from the target's."""


class DuplicateKeyError(ValueError):
    """A key occurs more than once where it must be unique."""


def high_water_mark(df: DataFrame, col: str, default) -> DataFrame:
    """The greatest ``col`` of ``df`` as a one-row aggregate, ``default`` when empty."""
    return df.agg(F.coalesce(F.max(col), F.lit(default)).alias("__mark"))


def incremental_filter(source: DataFrame, target: DataFrame | None, col: str,
                       lookback: dt.timedelta | None, default) -> DataFrame:
    """Rows of ``source`` newer than the target's high-water mark minus ``lookback``.

    On a DATE column the one-hour lookback of the source system truncates to
    the same day, so the test is ``col >= max(col)``; NULL never qualifies.
    The mark is computed once and broadcast as a one-row side.
    """
    if target is None:
        mark = source.sparkSession.range(1).select(F.lit(default).alias("__mark"))
    else:
        mark = high_water_mark(target, col, default)
    dtype = dict(source.dtypes).get(col)
    if dtype == "date":
        cond = F.col(col) >= F.col("__mark") if lookback else F.col(col) > F.col("__mark")
    else:
        limit = F.col("__mark") - F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS") \
            if lookback else F.col("__mark")
        cond = F.col(col) > limit
    return source.crossJoin(F.broadcast(mark)).where(cond).drop("__mark")


def schema_guard(target: DataFrame, batch: DataFrame) -> None:
    """Stop when the batch adds, removes or retypes a column (nullability ignored)."""
    t, b = target.dtypes, batch.dtypes
    if t != b:
        added = sorted(set(b) - set(t))
        removed = sorted(set(t) - set(b))
        raise SchemaDriftError(f"schema drift: added {added}, removed {removed}")


def has_unique(df: DataFrame, keys: list[str]) -> bool:
    """Whether no key occurs twice."""
    return df.groupBy(*keys).count().where(F.col("count") > 1).isEmpty()


def assert_unique(df: DataFrame, keys: list[str], what: str = "table") -> None:
    """Fail when a key occurs twice (one aggregate over the keys)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(5).collect()
    if dup:
        raise DuplicateKeyError(f"{what}: key {keys} repeats, e.g. {[tuple(r)[:-1] for r in dup]}")


def merge_upsert(target: DataFrame, batch: DataFrame, keys: list[str], deal: list[str] | None = None) -> DataFrame:
    """Replace target rows whose key is in the batch, insert the rest, delete nothing.

    Both are shuffled once, whatever the size of the batch. ``deal`` names columns
    that follow from the keys, to deal the rows by, where a later step needs
    some of them together. A key with a NULL equals no other.
    """
    rows = target.withColumn("__new", F.lit(False)).unionByName(batch.select(*target.columns).withColumn("__new", F.lit(True)))
    newest = F.max("__new").over(Window.partitionBy(*(deal or []), *keys))
    unknown = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    rows = rows.repartition(*(deal or keys)).withColumn("__newest", newest)
    return rows.where((F.col("__new") == F.col("__newest")) | unknown).drop("__new", "__newest")
