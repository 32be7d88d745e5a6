"""Richness and diversity indices per group.

Everything is computed in two aggregations: first per (group, item) to get
the item weight n, then per group. With N = sum(n):

    Shannon  H = ln N - sum(n ln n) / N      (= -sum p ln p)
    Simpson  D = 1 - sum(n^2) / N^2          (= 1 - sum p^2)

Both are exact, need no join back to the group totals, and the first
aggregation is map-side combined, so a hot item only costs one partial row
per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weighted_indices(n: str = "n") -> tuple[Column, Column, Column, Column]:
    """Aggregate expressions over per-item weights: (S, N, H, D)."""
    w = F.col(n).cast("double")
    s = F.count(F.lit(1))
    total = F.sum(w)
    h = F.log(total) - F.sum(w * F.log(w)) / total
    d = F.lit(1.0) - F.sum(w * w) / (total * total)
    return s, total, F.greatest(F.lit(0.0), h), d


def abundance_diversity(df: DataFrame, keys: list[str], item: str) -> DataFrame:
    """Abundance-weighted diversity of ``item`` per group of ``keys``.

    Returns n_especies, n_avistamientos_total, shannon_h (never below 0) and
    simpson_d.
    """
    per_item = df.groupBy(*keys, item).agg(F.count(F.lit(1)).alias("__n"))
    s, total, h, d = weighted_indices("__n")
    return per_item.groupBy(*keys).agg(
        s.alias("n_especies"), total.cast("long").alias("n_avistamientos_total"),
        h.alias("shannon_h"), d.alias("simpson_d"))


def presence_indices(s: Column) -> tuple[Column, Column]:
    """Shannon and Simpson when every item weighs 1: ln S and 1 - 1/S."""
    sd = s.cast("double")
    return F.lit(0.0) + F.log(sd), F.lit(1.0) - F.lit(1.0) / sd
