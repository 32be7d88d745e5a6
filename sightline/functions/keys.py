"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.functions._col import col

# The text written for a NULL key part, so that NULL and '' hash differently.
# Matches the widely used surrogate-key convention the published keys follow.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-'.

    Every part is cast to string and a NULL part becomes ``NULL_KEY_TOKEN``.
    Pass integer columns as integers: 2019 and 2019.0 hash differently.
    """
    parts = [F.coalesce(col(c).cast("string"), F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def md5_text(c) -> Column:
    """Lower-case hex MD5 of the value's UTF-8 text (NULL stays NULL)."""
    return F.md5(col(c).cast("string"))
