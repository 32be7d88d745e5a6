"""From raw documents to packed training sequences.

Each stage reads what the one before kept, stored as Parquet in the cluster's
shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import language, line_dedup, packing, quality, simhash
from sightline.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is identified with confidence."""
    found = language.identify(docs, language.train(docs))
    return found.where("lang_accepted").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, model).where("quality_kept").select(docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occurred before; those with nothing left go."""
    left = line_dedup.drop_repeated_lines(docs)
    return left.where(r"deleted_lines = 0 or text rlike r'\S'").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, and of rows that share it the first.

    A document without an id stays only if its group has no other.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows, shingle_words=3, max_bits=2, id_col="__row").select("__row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    kept = rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(F.min_by("__row", order).alias("__row"))
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 token ids, as pieces of documents."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("language", known_language), ("quality", good_quality), ("line dedup", fresh_lines),
          ("near duplicates", distinct_documents), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
