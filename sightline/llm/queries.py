"""The operators of this package applied to whole tables.

Each function takes a session and the folder that holds the tables as Parquet.
Tokenizer files are looked up in ``tokenizers``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm import (
    hard_negatives, language, lexical_search, licenses, line_dedup, neighbours, packing, quality, sentencepieces, sharding,
    simhash, token_files, vector_dedup,
)
from sightline.llm.storage import new_path
from sightline.llm.workers import map_batches


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _with_checksum(rows: DataFrame, ids: str = "ids") -> DataFrame:
    """Replace the list column ``ids`` by ``ids_crc32``, the checksum of its little-endian 32-bit values."""
    kept = [f for f in rows.schema.fields if f.name != ids]

    def run(batches):
        for batch in batches:
            lists = batch.column(ids)
            raw = memoryview(lists.flatten().to_numpy().astype("<u4").view(np.uint8))
            ends = 4 * np.concatenate([[0], np.cumsum(lists.value_lengths())]).astype(int)
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(sums, pa.int64())],
                                             [f.name for f in kept] + ["ids_crc32"])

    return map_batches(rows, run, T.StructType(kept + [T.StructField("ids_crc32", T.LongType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents")
    model = quality.train(docs, _table(spark, folder, "labels"))
    return quality.score(docs.select("doc_id", "text", "source", "lang"), model).select(
        "doc_id", "quality_score", "quality_kept")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents never take part in training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_accepted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def token_table(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and give place, size and checksum of each document."""
    path = new_path(spark, "token-files")
    token_files.write_tokens(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json", tokenizers))
    return _with_checksum(token_files.read_tokens(spark, path))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document or line already holds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where the ids of each document lie in training sequences of 2048."""
    pieces = packing.pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers))
    return _with_checksum(pieces.withColumn("length", F.size("ids").cast("long"))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.col("offset").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors of one label with a cosine of at least 0.98."""
    return vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"), min_cosine=0.98)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences found in every document."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, counted and checked, and whether they decode to its text."""
    model = _tokenizer("piece_bpe_32k.model", tokenizers)
    docs = _table(spark, folder, "documents")
    # The hash of its text goes along with each id, which may be null or repeated.
    named = docs.select(F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash")).alias("of"), "text")
    decoded = sentencepieces.decode(sentencepieces.encode(named, model, id_col="of"), model, text_col="decoded")
    return _with_checksum(decoded.select(
        "of.doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
        (F.col("of.hash") == F.xxhash64("decoded")).alias("restored"))).select("doc_id", "n_tokens", "ids_crc32", "restored")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share the most telling terms with each benchmark item."""
    index = lexical_search.build_index(_table(spark, folder, "documents"))
    return lexical_search.search(index, _table(spark, folder, "benchmark"), k=50)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, in 256ths; a seventh of the labels is shifted first, so that labels disagree."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, folder, "embeddings").select(
        "vec_id", label.alias("label"), hard_negatives.whole_numbers(F.col("embedding"), 256).alias("embedding"))
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum; the numbers of rows are balanced."""
    docs = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
