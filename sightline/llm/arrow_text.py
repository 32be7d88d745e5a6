"""Whole-batch access to text columns inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sightline.llm.workers import map_batches

# Text handled at once in a task; numpy's working arrays are a few times this size.
SLICE_BYTES = 1 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and the offsets of each text; null reads as empty."""
    if not pa.types.is_string(texts.type):
        texts = texts.cast(pa.string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text; a longer text stays whole, alone."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def with_columns(docs: DataFrame, fields: list[T.StructField], make: Callable[[pa.Array], list[pa.Array]],
                 text_col: str = "text") -> DataFrame:
    """``docs`` with columns that ``make`` derives from each slice of texts.

    A column of ``docs`` that has the name of a new one is replaced.
    """
    new = [f.name for f in fields]
    kept = [f for f in docs.schema.fields if f.name not in new or f.name == text_col]
    if any(f.name in new for f in kept):
        raise ValueError(f"the text column {text_col} has the name of a result column")

    def run(batches):
        for batch in slices(batches, text_col):
            made = make(batch.column(text_col))
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + made,
                                             [f.name for f in kept] + new)

    return map_batches(docs, run, T.StructType(kept + fields))


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values[start:end]``, for ranges in ascending order; zero where a range is empty."""
    out = np.zeros(len(starts))
    full = np.flatnonzero(ends > starts)
    if len(full):
        edges = np.stack([starts[full], ends[full]], 1).ravel()
        last = edges[-1] == len(values)
        out[full] = np.add.reduceat(values, edges[:-1] if last else edges)[::2]
    return out


def grams(codes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Bucket of the ``n`` bytes (4 at most) that begin at each position, by multiplicative hashing."""
    if len(codes) < n:
        return np.zeros(0, np.int64)
    end = len(codes) - n + 1
    key = codes[:end].astype(np.uint32)
    for i in range(1, n):
        key |= codes[i:end + i].astype(np.uint32) << np.uint32(8 * i)
    key *= np.uint32(2654435761)
    key >>= np.uint32(32 - bits)
    return key
