"""Intermediate tables in the cluster's shared folder, and running totals over partitions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.session import checkpoint_root


def new_path(spark, name: str) -> str:
    """An unused path for a table under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return a reader over it.

    Cuts the lineage of a table that is read several times; the files outlive
    any executor.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_starts(df: DataFrame, part: str, size: str) -> DataFrame:
    """Rows ``(part, first)``: the sum of ``size`` over all partitions before ``part``.

    The second pass of a two-pass prefix sum. Each partition is summed where it
    lies; only one row per partition meets in the final running total.
    """
    totals = df.groupBy(part).agg(F.sum(size).alias("__total"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum("__total").over(before), F.lit(0)).cast("long").alias("first"))
