"""Lookups and joins.

Lookups carry no broadcast hint by default: Catalyst broadcasts a side whose
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and plans a
shuffle join otherwise, and adaptive execution re-checks the real size at run
time. ``sized_broadcast`` is for sides whose size Catalyst cannot estimate
(exploded or aggregated rows): it measures the side first and hints a broadcast
only within its bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.text import norm
from sightline.session import materialize

# Lookup sides within both bounds are broadcast; larger ones are shuffled.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20


def _fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` is within the bounds of a broadcast; reads at most ``max_rows + 1`` rows."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    width = sum(texts, F.lit(8 * len(df.columns)))
    size = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(width).alias("bytes")).first()
    return size["rows"] <= max_rows and (size["bytes"] or 0) <= BROADCAST_MAX_BYTES


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows and ``BROADCAST_MAX_BYTES``."""
    return F.broadcast(df) if _fits(df, max_rows) else df


def stored_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``sized_broadcast`` for a side that is expensive to derive: it is stored
    first, so the size check and the join both read the stored rows."""
    return sized_broadcast(materialize(df), max_rows)


def lookup_normalized(df: DataFrame, dim: DataFrame, left: str | Column, right: str,
                      take: dict[str, str], how: str = "left",
                      exact: bool = False, max_rows: int | None = None,
                      also_on: list[str] | None = None) -> DataFrame:
    """Resolve text in ``df`` to columns of ``dim``.

    Keys match after trimming and lower-casing both sides (accents still
    matter), or exactly with ``exact``. ``take`` maps output names to ``dim``
    columns. A left join keeps misses as NULL; a key matching several ``dim``
    rows repeats the row once per match. ``also_on`` names columns present on
    both sides that must also be equal (such as a delivery id).
    """
    key = "__lk"
    extra = list(also_on or [])
    dkey = F.col(right) if exact else norm(right)
    side = dim.select(dkey.alias(key), *extra, *[F.col(v).alias(k) for k, v in take.items()])
    side = side.where(F.col(key).isNotNull())
    lkey = (F.col(left) if isinstance(left, str) else left) if exact else norm(left)
    side = sized_broadcast(side, max_rows) if max_rows else side
    out = df.withColumn(key, lkey).join(side, [key] + extra, how)
    return out.drop(key)


def lookup_key(df: DataFrame, dim: DataFrame, left: str, right: str,
               take: dict[str, str], how: str = "left",
               max_rows: int | None = None) -> DataFrame:
    """Plain equi-join lookup on an id column (``df.left == dim.right``)."""
    key = "__lk"
    side = dim.select(F.col(right).alias(key), *[F.col(v).alias(k) for k, v in take.items()])
    side = sized_broadcast(side, max_rows) if max_rows else side
    out = df.withColumn(key, F.col(left)).join(side, key, how)
    return out.drop(key)


def semi_join(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (each row at most once)."""
    ok = other_key or key
    keys = other.select(F.col(ok).alias("__sk")).where(F.col("__sk").isNotNull())
    return df.join(keys, df[key] == keys["__sk"], "left_semi")
