"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, *more: str) -> DataFrame:
    """Rows ``(id, vector, *more)`` whose vector can be compared: not null, finite throughout and not zero.

    Of rows that repeat an id, the one with the smallest vector counts.
    """
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(F.col(id_col).alias("id"), v.alias("vector"), *more)
            .where("id is not null and vector is not null").where(finite & F.exists("vector", lambda x: x != 0))
            .groupBy("id").agg(F.min_by(F.struct("vector", *more), "vector").alias("row")).select("id", "row.*"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 1))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
