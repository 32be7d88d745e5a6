"""Small filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_year_range(df: DataFrame, col: str, min_year: int, as_of: str | None = None) -> DataFrame:
    """Rows with ``col`` between ``min_year`` and the year of ``as_of`` (today by default)."""
    last = F.year(F.lit(as_of).cast("date")) if as_of else F.year(F.current_date())
    return df.where(F.col(col).between(F.lit(min_year), last))
