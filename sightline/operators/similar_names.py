"""Names that differ by a few typing errors, found by an index of shortened spellings.

Two texts within two insertions, deletions and substitutions of each other become
equal when each loses two characters or fewer. So every text is filed under all its
spellings with up to two characters left out, equal spellings are joined, and only
those pairs are measured. No text is compared with all others.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.text import norm


def _plain_letters() -> dict[str, str]:
    """Letters that decompose into one letter and accents, with that letter."""
    out = {}
    for code in range(0xC0, 0x1FFFF):
        whole = chr(code)
        parts = unicodedata.normalize("NFD", whole)
        rest = [c for c in parts if not unicodedata.category(c).startswith("M")]
        if len(parts) > 1 and len(rest) == 1:
            out[whole] = rest[0]
    return out


PLAIN_LETTERS = _plain_letters()


def without_accents(c: Column) -> Column:
    """Text without accents, whether they are part of a letter or marks of their own."""
    replaced = F.translate(c, "".join(PLAIN_LETTERS), "".join(PLAIN_LETTERS.values()))
    return F.regexp_replace(replaced, r"\p{M}+", "")


def shortened(text: Column, edits: int) -> Column:
    """All spellings of ``text`` with up to ``edits`` characters left out, itself included."""
    def once(s: Column) -> Column:
        return F.when(F.length(s) > 0, F.transform(F.sequence(F.lit(1), F.length(s)), lambda i: F.concat(
            F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))))).otherwise(F.array().cast("array<string>"))

    found = level = F.array(text)
    for _ in range(edits):
        level = F.array_distinct(F.flatten(F.transform(level, once)))
        found = F.concat(found, level)
    return F.array_distinct(found)


def nearest_names(values: DataFrame, names: DataFrame, edits: int = 2) -> DataFrame:
    """Rows ``(value, name, distance)``: for each ``value`` its nearest ``name``, all of them at a tie, up to ``edits`` away.

    Both sides are compared trimmed, in lower case and without accents. Null and
    repeated texts don't matter.
    """
    def filed(df: DataFrame, col: str, longest: int | None = None) -> DataFrame:
        key = without_accents(norm(col))
        rows = df.select(F.col(col), key.alias(f"{col}_key")).where(F.col(col).isNotNull()).distinct()
        if longest is not None:  # nothing longer can be near, and long texts have many spellings
            rows = rows.where(F.length(f"{col}_key") <= longest + edits)
        return rows.select(col, f"{col}_key", F.explode(shortened(F.col(f"{col}_key"), edits)).alias("spelling"))

    longest = names.agg(F.max(F.length(without_accents(norm("name"))))).first()[0] or 0
    pairs = filed(values, "value", longest).join(filed(names, "name"), "spelling").drop("spelling").distinct()
    near = pairs.withColumn("distance", F.levenshtein("value_key", "name_key")).where(F.col("distance") <= edits)
    best = near.groupBy("value").agg(F.min("distance").alias("distance"))
    return near.join(best, ["value", "distance"]).select("value", "name", "distance")
