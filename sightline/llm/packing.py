"""Packing of tokenised documents into training sequences: concatenate, then cut.

All documents form one long run of ids. A first pass gives each document its
place within its partition, a second adds the totals of the partitions before;
then every ``length`` ids make a sequence. A document that crosses a boundary
gives one record on each side of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.encoding import encode_documents
from sightline.llm.storage import partition_starts, stored
from sightline.llm.workers import map_batches


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece of a document:

    ``id_col``, ``start`` (ids of the document before the piece), ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence) and ``ids``. Every
    sequence but the last is full. A null text is empty and gives the end id
    alone; rows that repeat an id are packed one by one.
    """
    tokens = stored(encode_documents(docs, tokenizer, end_id, id_col, text_col), "tokens")
    placed = tokens.join(F.broadcast(partition_starts(tokens, "part", "n_tokens")), "part").select(
        id_col, (F.col("before") + F.col("first")).alias("place"), "ids")

    def cut(batches):
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.flatten(), np.concatenate([[0], np.cumsum(ids.value_lengths())]).astype(np.int64)
            place, size = batch.column("place").to_numpy(), np.diff(ends)
            pieces = (place + size - 1) // length - place // length + 1
            row = np.repeat(np.arange(len(size)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = place[row] // length + nth
            begin = np.maximum(place[row], sequence * length)
            start = begin - place[row]
            bounds = np.append(ends[row] + start, ends[-1]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col).take(pa.array(row)), pa.array(start), pa.array(size[row]), pa.array(sequence),
                 pa.array((begin - sequence * length).astype(np.int32)), pa.ListArray.from_arrays(pa.array(bounds), values)],
                [id_col, "start", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(placed, cut, f"`{id_col}` {kind}, start long, doc_tokens long, sequence_id long, "
                                  "offset int, ids array<int>")
