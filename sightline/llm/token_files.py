"""Token ids of a corpus as Parquet files made for selective reads.

Rows lie in ascending id order over all files. Token ids have a dictionary, as
they come from a bounded vocabulary; the sorted document ids and the running
counts are delta-encoded. Row groups are small and every page is indexed, so a
reader fetches only the columns, row groups and pages that it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.encoding import encode_documents
from sightline.llm.storage import partition_starts


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                 text_col: str = "text", row_group_bytes: int = 16 << 20, page_rows: int = 2000) -> None:
    """Encode every text, end it with ``end_id`` and write ids in ascending ``id_col`` order to a new folder.

    Columns: part, before (ids earlier in the same part), ``id_col``, n_tokens,
    ids. A null text is empty; rows with a null id come first; rows that repeat
    an id are all written, next to each other.
    """
    ordered = (docs.select(id_col, text_col).repartitionByRange(F.col(id_col).asc_nulls_first())
               .sortWithinPartitions(F.col(id_col).asc_nulls_first()))
    (encode_documents(ordered, tokenizer, end_id, id_col, text_col).write
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.row.count.limit", page_rows)
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "true")
     .option(f"parquet.enable.dictionary#{id_col}", "false")
     .option("parquet.enable.dictionary#before", "false")
     .option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Rows ``(id_col, start, n_tokens, ids)``: ``start`` counts the ids of all documents before a row.

    Only the two small count columns are read to place the parts; a filter on
    the id reaches the page index.
    """
    rows = spark.read.parquet(path)
    starts = partition_starts(rows, "part", "n_tokens")
    return rows.join(F.broadcast(starts), "part").select(
        id_col, (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")
