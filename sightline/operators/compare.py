"""Differences between two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.operators.incremental import schema_guard
from sightline.operators.joins import stored_broadcast

# Groups of rows that are compared by their digests first.
BUCKETS = 4096
# Keys of differing rows that are sent to all tasks, so that the tables stay where they are.
MAX_SENT_KEYS = 10_000_000


def _digest(columns: list[str]) -> Column:
    return F.xxhash64(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def differing_buckets(old: DataFrame, new: DataFrame, key: str, buckets: int = BUCKETS) -> list[int]:
    """Buckets of keys, by hash, whose rows are not the same in both tables."""
    def digests(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")).agg(
            F.struct(F.count("*"), F.bit_xor(_digest(new.columns))).alias(name))

    both = digests(old, "old").join(digests(new, "new"), "bucket", "full_outer")
    return sorted(r["bucket"] for r in both.where(~F.col("old").eqNullSafe(F.col("new"))).select("bucket").collect())


def keys_apart(old: DataFrame, new: DataFrame, key: str, replaces: Column) -> DataFrame:
    """Keys at which merging the rows of ``new`` that meet ``replaces`` into ``old`` doesn't leave the row of ``new``.

    There the merged table has what ``old`` has, a row or none. At all other keys it equals
    ``new``, so it can be made where that table lies. Only keys and digests are shuffled. Keys that are null are left out.
    """
    side = F.when(replaces, F.lit(2)).otherwise(F.lit(1))  # a row that replaces need not be compared
    sides = old.select(key, F.lit(0).alias("side"), _digest(old.columns).alias("row")).unionByName(
        new.select(key, side.alias("side"), F.when(side == 1, _digest(old.columns)).alias("row")))
    found = sides.where(F.col(key).isNotNull()).repartition(key).groupBy(key).agg(
        F.count("*").alias("n"), F.min("side").alias("first"), F.max("side").alias("last"), F.bit_xor("row").alias("row"))
    return found.where("last < 2 and not (n = 2 and first = 0 and last = 1 and row = 0)").select(key)


def table_differences(old: DataFrame, new: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Rows ``(key, old, new, changed)`` for every key whose row was added, removed or changed.

    ``old`` and ``new`` hold the row, or null where there is none, and ``changed``
    the names of the columns that differ (null equals null) where both exist. In buckets
    with different digests the digests of single rows are compared, and only rows
    that differ are joined: equal tables need no join. Keys must be unique and not null.
    """
    schema_guard(old, new)
    found = differing_buckets(old, new, key, buckets)

    def own(df: DataFrame) -> DataFrame:
        return df.where(F.pmod(F.xxhash64(key), F.lit(buckets)).isin(found))

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(key), F.struct(*new.columns).alias(name))

    def differs(c: str):
        return F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))

    if not found:
        return rows(new, "new").select(key, F.col("new").alias("old"), "new", F.array(F.lit("")).alias("changed")).limit(0)
    single = own(old).select(key, _digest(new.columns).alias("row")).unionByName(own(new).select(key, _digest(new.columns).alias("row")))
    differing = stored_broadcast(single.groupBy(key).agg(F.count("*").alias("n"), F.bit_xor("row").alias("row"))
                                 .where("n = 1 or row <> 0").select(key), MAX_SENT_KEYS)
    old, new = (df.join(differing, key, "left_semi") for df in (old, new))
    both = rows(old, "old").join(rows(new, "new"), key, "full_outer")
    changed = F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), F.array_compact(F.array(*[differs(c) for c in new.columns])))
    return both.select(key, "old", "new", changed.alias("changed")).where("changed is null or size(changed) > 0")
