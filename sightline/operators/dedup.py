"""Deduplication and distinct lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def keep_first(df: DataFrame, keys: list[str | Column], order: list[Column], deal: list[str] | None = None) -> DataFrame:
    """One row per key: the first under ``order``.

    Rows are dealt by named keys before they are sorted. Otherwise Catalyst sorts
    them once more before the shuffle, whole input splits at a time, to little use
    where most keys occur once. ``deal`` names the keys to deal by, where a later step needs
    some of them together. Give ``order`` a total order for deterministic results.
    """
    if all(isinstance(k, str) for k in keys):
        df = df.repartition(*(deal or keys))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def rank_within(df: DataFrame, keys: list[str | Column], order: list[Column],
                name: str = "__rn") -> DataFrame:
    """Add the 1-based position of each row within its key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
