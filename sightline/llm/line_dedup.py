"""Removal of passages that already occurred in an earlier document or line.

Winnowing finds the repeats: a window is the shortest run of lines, from a given
line on or up to a given line, that holds ``min_words`` words, and its smallest
line hash is its fingerprint. Equal passages have equal windows and so share
fingerprints. Where a fingerprint occurs again, the match grows line by line in
both directions for as long as the windows around it have occurred before, and
the later copy of the whole run is deleted. The windows that begin at its lines
may leave out its last lines, which those that end there hold. Only SQL
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.storage import stored


def _line_windows(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """One row per window: its document, first and last line, the line with words before it (or -1), fingerprint and
    content hash."""
    lines = F.filter(F.transform(F.split(text_col, "\n"), lambda x, i: F.struct(
        i.alias("line"), F.xxhash64(F.trim(x)).alias("hash"),
        F.regexp_count(x, F.lit(r"\S+")).cast("long").alias("words"))), lambda x: x["words"] > 0)
    per_doc = (docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
               .select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version"), lines.alias("lines"))
               .groupBy("doc", "version").agg(F.first("lines").alias("lines")))
    rows = per_doc.select("doc", "version", F.explode("lines").alias("at")).select("doc", "version", "at.*")
    own = Window.partitionBy("doc", "version")
    in_order = own.orderBy("line")
    upto = F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, 0))

    def held(window) -> Column:
        return F.struct(F.min("line").over(window).alias("line"), F.max("line").over(window).alias("last"),
                        F.min("previous").over(window).alias("previous"), F.sum("words").over(window).alias("words"),
                        F.min("hash").over(window).alias("fingerprint"),
                        F.xxhash64(F.collect_list("hash").over(window)).alias("content"))

    onward = held(own.orderBy("before").rangeBetween(0, min_words - 1))
    back = held(own.orderBy("upto").rangeBetween(1 - min_words, 0))
    both = (rows.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("words"))
            .withColumn("previous", F.coalesce(F.lag("line").over(in_order), F.lit(-1)))
            .select("doc", "version", F.col("words").alias("own"), onward.alias("onward"), back.alias("back")))
    # A window that is short of words without its last line also runs onward from its first line, and is there already.
    fresh = F.col("back.words") - F.col("own") >= min_words
    return (both.select("doc", "version", F.explode(F.when(fresh, F.array("onward", "back")).otherwise(F.array("onward"))).alias("at"))
            .select("doc", "version", "at.*").where(F.col("words") >= min_words).drop("words"))


def repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(doc, version, runs)``: the runs of lines, as ``(first, last)`` in ascending order, that a document
    repeats from an earlier place. Places are ordered by id, then line."""
    windows = stored(_line_windows(docs, id_col, text_col, min_words), "line-windows")
    place = F.struct("doc", "version", "line")

    def met_again(rows: DataFrame, key: str) -> DataFrame:
        return (rows.groupBy(key).agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
                .where("origin < latest").select(key, "origin"))

    candidates = windows.join(met_again(windows, "fingerprint").select("fingerprint"), "fingerprint")
    copies = (candidates.join(met_again(candidates, "content"), "content").where(place > F.col("origin"))
              .select("doc", "version", "line", "last", "previous"))
    earlier = Window.partitionBy("doc", "version").orderBy("line")
    reach = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("previous") <= reach, 0).otherwise(1)
    return (copies.withColumn("begins", begins).withColumn("run", F.sum("begins").over(earlier))
            .groupBy("doc", "version", "run").agg(F.struct(F.min("line").alias("first"), F.max("last").alias("last")).alias("at"))
            .groupBy("doc", "version").agg(F.sort_array(F.collect_list("at")).alias("runs")))


def drop_repeated_lines(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` without the passages of ``min_words`` words or more that occurred before.

    A passage is a run of whole lines; lines are equal if they are after
    trimming, and blank lines do not count; those between deleted lines go with
    them. The first occurrence, by id and
    line, stays. ``deleted_lines`` counts what a row lost. Rows with a null text
    or id stay as they are. Rows that repeat both id and text count as one
    document and get the same result. A document may end up empty.
    """
    runs = repeated_runs(docs, min_words, id_col, text_col).select(
        F.col("doc").alias("__doc"), F.col("version").alias("__version"), F.col("runs").alias("__runs"))
    joined = (docs.withColumn("__hash", F.xxhash64(text_col))
              .join(runs.hint("shuffle_hash"), (F.col(id_col) == F.col("__doc")) & (F.col("__hash") == F.col("__version")), "left"))
    lines, n = F.split(text_col, "\n"), F.size("__runs")
    # What stays: the lines between one deleted run and the next, and those at both ends.
    kept = F.flatten(F.transform(F.sequence(F.lit(0), n), lambda i: F.slice(
        lines, F.when(i == 0, 0).otherwise(F.get("__runs", i - 1)["last"] + 1) + 1,
        F.when(i == n, F.size(lines)).otherwise(F.get("__runs", i)["first"])
        - F.when(i == 0, 0).otherwise(F.get("__runs", i - 1)["last"] + 1))))
    deleted = F.aggregate("__runs", F.lit(0), lambda s, r: s + r["last"] - r["first"] + 1)
    return joined.select(*[F.when(F.col("__runs").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")).alias(c)
                           if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "deleted_lines"],
                         F.coalesce(deleted, F.lit(0)).alias("deleted_lines"))
