"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.functions._col import col

# The en dash that marks "no trade appendix".
EN_DASH = "–"


def norm(c) -> Column:
    """Lower-cased, trimmed text: the lookup key that ignores case and outer spaces."""
    return F.lower(F.trim(col(c)))


def clean_text(c, case: str | None = None) -> Column:
    """Trim spaces, optionally folding to ``'upper'`` or ``'lower'`` case."""
    out = F.trim(col(c))
    if case == "upper":
        out = F.upper(out)
    elif case == "lower":
        out = F.lower(out)
    return out


def title_case(c) -> Column:
    """Lower-case, trim, then capitalise each word.

    A word starts at the beginning or after a space, '(' or '-', so
    'águila-azor' becomes 'Águila-Azor'. The text is split just after each
    boundary character and every piece gets its first letter upper-cased.
    """
    base = F.lower(F.trim(col(c)))
    pieces = F.split(base, r"(?<=[ (\-])")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                    F.substring(p, 2, 1 << 30)))
    return F.when(base.isNull(), F.lit(None)).otherwise(F.array_join(capped, ""))


def clean_code(c) -> Column:
    """Remove dots and spaces, then upper-case: 'e. n.' becomes 'EN'."""
    return F.upper(F.translate(col(c), ". ", ""))


def blank_to_default(c, default) -> Column:
    """Trimmed text, with blank or NULL replaced by ``default`` (may be None)."""
    trimmed = F.trim(col(c))
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(default)).otherwise(trimmed)


def unify_missing(c, marker: str = EN_DASH) -> Column:
    """NULL, blank, '-', the en dash and any-case 'N/A' become ``marker``; others are trimmed."""
    trimmed = F.trim(col(c))
    missing = (trimmed.isNull() | trimmed.isin("", "-", EN_DASH) | (F.upper(trimmed) == "N/A"))
    return F.when(missing, F.lit(marker)).otherwise(trimmed)


def canonical_name(c, aliases: dict[str, str]) -> Column:
    """Map upper-trimmed spellings in ``aliases`` to one name; other values are trimmed."""
    key = F.upper(F.trim(col(c)))
    out = None
    for spelling, name in aliases.items():
        out = (F.when(key == spelling, F.lit(name)) if out is None
               else out.when(key == spelling, F.lit(name)))
    trimmed = F.trim(col(c))
    return trimmed if out is None else out.otherwise(trimmed)


def replace_many(c, pairs: list[tuple[str, str]]) -> Column:
    """Case-sensitive substring replacements applied in order, then a trim."""
    out = col(c)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return F.trim(out)
