"""Licence scan by canonical digests.

A text and a known licence are brought into the same canonical form, in which
case, punctuation, white space, copyright lines and variant spellings make no
difference. Digests of whole canonical texts are then looked up in the digests
of the known licences. A document is looked up as a whole, and so is each line
of it, since documents carry short notices as lines of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.license_texts import known_licenses

# Spellings that mean the same in a licence, in canonical form: each left one is read as the right one.
SPELLINGS = [("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
             ("non infringement", "noninfringement"), ("copyright owner", "copyright holder"),
             ("organisation", "organization"), ("favour", "favor"), ("whilst", "while"), ("and or", "or")]
# Known licences are broadcast; a larger table is refused.
MOST_LICENSES = 100_000


def _canonical_lines(text: Column) -> Column:
    """The canonical form of each line that is neither blank nor a copyright line."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n©]+", " ")
    spelt = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS, plain)
    lines = F.transform(F.split(spelt, "\n"), lambda x: F.trim(F.replace(x, F.lit("©"), F.lit("copyright "))))
    return F.filter(lines, lambda x: (x != "") & ~x.rlike(r"^(copyright (c |\d|year|by |holder$)|c \d{4}|all rights reserved$)"))


def known_digests(licenses: DataFrame) -> DataFrame:
    """Rows ``(digest, license_id)`` for a table of ``license_id`` and ``text``; the first id wins a shared text."""
    return (licenses.where("license_id is not null and text is not null")
            .select("license_id", F.sha2(F.array_join(_canonical_lines(F.col("text")), " "), 256).alias("digest"))
            .groupBy("digest").agg(F.min("license_id").alias("license_id")))


def find_licenses(docs: DataFrame, licenses: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``licenses`` and ``whole_text``.

    ``licenses`` lists the ids of all known licences found, in order, each once;
    it is empty where there is none, also for null texts. ``whole_text`` tells
    whether the document as a whole is one known text. ``licenses`` (the
    argument) is a table of at most ``MOST_LICENSES`` rows ``(license_id,
    text)``; without it the built-in list is used.
    """
    spark = docs.sparkSession
    known = known_digests(spark.createDataFrame(known_licenses(), "license_id string, text string") if licenses is None else licenses)
    found = known.limit(MOST_LICENSES + 1).collect()
    if len(found) > MOST_LICENSES:
        raise ValueError(f"more than {MOST_LICENSES} known licences")
    known = F.broadcast(spark.createDataFrame(found, known.schema))
    lines = _canonical_lines(F.col(text_col))
    digests = docs.select(F.col(id_col), F.monotonically_increasing_id().alias("row"), lines.alias("lines")).select(
        id_col, "row", F.explode_outer(F.concat(
            F.array(F.struct(F.lit(True).alias("whole"), F.sha2(F.array_join("lines", " "), 256).alias("digest"))),
            F.transform("lines", lambda x: F.struct(F.lit(False).alias("whole"), F.sha2(x, 256).alias("digest"))))).alias("at"))
    return (digests.select(id_col, "row", "at.*").join(known, "digest", "left")
            .groupBy("row", id_col).agg(F.sort_array(F.collect_set("license_id")).alias("licenses"),
                                        F.coalesce(F.bool_or(F.col("whole") & F.col("license_id").isNotNull()),
                                                   F.lit(False)).alias("whole_text")).drop("row"))
