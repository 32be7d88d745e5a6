"""Numbers and booleans parsed from delivered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.functions._col import col

# Accepted boolean spellings, compared after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "on", "1")
FALSE_WORDS = ("false", "f", "no", "off", "0")

# An unsigned number: digits, optionally a dot and more digits.
NUMBER_PATTERN = r"[0-9]+([.][0-9]+)?"


def parse_decimal_comma(c) -> Column:
    """Commas become dots, then the text is read as a double; NULL on failure.

    '40,5' is 40.5; '1.234,5' turns into '1.234.5' and is NULL. So is '40.5d', which
    a plain cast would take for a number with a type suffix.
    """
    text = F.translate(col(c), ",", ".")
    return F.when(~text.rlike(r"[0-9.][dDfF]\s*$"), text.try_cast("double"))


def round_half_up(x) -> Column:
    """Round a double to a whole number, halves away from zero, as a bigint."""
    return F.round(col(x), 0).try_cast("long")


def parse_rounded_int(c, strict: bool = False, to: str = "int") -> Column:
    """Read text as a number and round it to a whole value: '1998.0' is 1998.

    The cast goes through ``decimal(38,0)``, which rounds halves up. With
    ``strict`` a non-numeric value fails the job; otherwise it becomes NULL,
    as does a number too large for ``to``.
    """
    if strict:
        return col(c).cast("decimal(38,0)").cast(to)
    return col(c).try_cast("decimal(38,0)").try_cast(to)


def extract_number(c) -> Column:
    """The first unsigned number in free text, rounded half up: '12.5 m' is 13. NULL if it exceeds a bigint."""
    found = F.regexp_substr(col(c), F.lit(NUMBER_PATTERN))
    return found.try_cast("decimal(38,0)").try_cast("long")


def parse_boolean(c, default: bool | None = None) -> Column:
    """Strict boolean reading of text; NULL becomes ``default``.

    true/false, t/f, yes/no, on/off and 1/0 are accepted in any case. Any
    other text goes through Spark's strict boolean cast, which fails the job
    under ANSI mode.
    """
    v = F.lower(F.trim(col(c)))
    parsed = (F.when(v.isin(*TRUE_WORDS), F.lit(True))
              .when(v.isin(*FALSE_WORDS), F.lit(False))
              .otherwise(v.cast("boolean")))
    return parsed if default is None else F.coalesce(parsed, F.lit(default))


def null_non_positive(c) -> Column:
    """A value of 0 or below becomes NULL; the row stays."""
    return F.when(col(c) > 0, col(c))
