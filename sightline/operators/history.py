"""Type-2 history: capture, current view, as-of lookup and integrity checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM, VALID_TO, UPDATED_AT, SCD_ID = "valid_from", "valid_to", "updated_at", "scd_id"


def _changed(a_cols: list[Column], b_cols: list[Column]) -> Column:
    out = None
    for a, b in zip(a_cols, b_cols):
        e = ~a.eqNullSafe(b)
        out = e if out is None else out | e
    return out


def version_id(key: str, ts: str) -> Column:
    """Deterministic version id from the key and the version's update time."""
    return F.md5(F.concat_ws("|", F.col(key).cast("string"),
                             F.date_format(F.col(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS")))


def scd2_capture(history: DataFrame | None, current: DataFrame, key: str,
                 check_cols: list[str], run_ts) -> DataFrame:
    """One capture run into a type-2 history.

    A key with no open version gets one; an open version whose tracked
    columns differ (NULL equal to NULL) is closed at ``run_ts`` and a new one
    opened; otherwise nothing changes, so rerunning a capture with the same
    input is a no-op. Keys absent from ``current`` stay open. ``current``
    must hold one row per key.
    """
    ts = F.lit(run_ts).cast("timestamp")
    cols = current.columns
    new_rows = current.select(
        *cols, ts.alias(VALID_FROM), F.lit(None).cast("timestamp").alias(VALID_TO),
        ts.alias(UPDATED_AT))
    new_rows = new_rows.select(version_id(key, UPDATED_AT).alias(SCD_ID), *new_rows.columns)
    if history is None:
        return new_rows
    out_cols = new_rows.columns
    closed = history.where(F.col(VALID_TO).isNotNull())
    open_ = history.where(F.col(VALID_TO).isNull())
    cur = current.select(F.col(key).alias("__k"), *[F.col(c).alias(f"__c_{c}") for c in check_cols])
    j = open_.join(cur, open_[key] == cur["__k"], "left")
    diff = _changed([F.col(c) for c in check_cols], [F.col(f"__c_{c}") for c in check_cols])
    changed = F.col("__k").isNotNull() & diff
    kept_open = j.where(~changed | F.col("__k").isNull()).select(*out_cols)
    closing = j.where(changed).withColumn(VALID_TO, ts).select(*out_cols)
    changed_keys = j.where(changed).select(F.col(key).alias("__k2"))
    open_keys = open_.select(F.col(key).alias("__k3"))
    fresh = (new_rows.join(open_keys, new_rows[key] == open_keys["__k3"], "left_anti")
             .unionByName(new_rows.join(changed_keys, new_rows[key] == changed_keys["__k2"], "left_semi")))
    return closed.select(*out_cols).unionByName(kept_open).unionByName(closing).unionByName(fresh)


def scd2_replay(snapshots: DataFrame, key: str, run_col: str, check_cols: list[str]) -> DataFrame:
    """The history a sequence of capture runs would build, computed in one pass.

    ``snapshots`` holds one row per (key, run) for every run in which the key
    was present. Starting from an empty history, the open version's tracked
    values always equal those of the key's latest run, so a version opens
    exactly where the tracked values differ (NULL-safe) from the key's
    previous run; it closes at the key's next opening. Two windows over the
    key replace one sequential job per run.
    """
    w = Window.partitionBy(key).orderBy(run_col)
    tracked = F.struct(*[F.col(c) for c in check_cols])
    prev = F.lag(tracked).over(w)
    flagged = snapshots.withColumn("__prev", prev).withColumn("__first", F.row_number().over(w) == 1)
    changed = _changed([F.col(f"__prev.{c}") for c in check_cols], [F.col(c) for c in check_cols])
    versions = flagged.where(F.col("__first") | changed).drop("__prev", "__first")
    versions = versions.withColumn(VALID_TO, F.lead(run_col).over(w).cast("timestamp"))
    base = [c for c in snapshots.columns if c != run_col]
    out = versions.select(*base, F.col(run_col).cast("timestamp").alias(VALID_FROM), VALID_TO,
                          F.col(run_col).cast("timestamp").alias(UPDATED_AT))
    return out.select(version_id(key, UPDATED_AT).alias(SCD_ID), *out.columns)


def scd2_current(history: DataFrame) -> DataFrame:
    """Open versions."""
    return history.where(F.col(VALID_TO).isNull())


def scd2_at(history: DataFrame, ts) -> DataFrame:
    """Versions valid at ``ts``: valid_from <= ts < valid_to, an open end unbounded."""
    t = F.lit(ts).cast("timestamp")
    return history.where((F.col(VALID_FROM) <= t) & (F.col(VALID_TO).isNull() | (t < F.col(VALID_TO))))


def scd2_as_of_join(facts: DataFrame, fact_key: str, fact_ts: Column, history: DataFrame,
                    hist_key: str, take: dict[str, str]) -> DataFrame:
    """Attach to each fact row the version valid at its time (left join).

    The join is an equi-join on the key with the interval test as a residual
    condition; a key has few versions, so the candidates per fact row are few.
    """
    h = history.select(F.col(hist_key).alias("__hk"), F.col(VALID_FROM).alias("__vf"),
                       F.col(VALID_TO).alias("__vt"), *[F.col(v).alias(k) for k, v in take.items()])
    f = facts.withColumn("__t", fact_ts)
    cond = ((f[fact_key] == h["__hk"]) & (h["__vf"] <= f["__t"])
            & (h["__vt"].isNull() | (f["__t"] < h["__vt"])))
    return f.join(h, cond, "left").drop("__hk", "__vf", "__vt", "__t")


def history_problems(history: DataFrame, key: str) -> DataFrame:
    """Offending (key, problema, n) rows: 'abiertas', 'solape', 'invertida'.

    Overlaps are found by sorting each key's versions by start: an interval
    intersects an earlier one exactly when it starts before the greatest end
    seen so far, so no pairs are formed.
    """
    far = F.lit("9999-12-31 23:59:59").cast("timestamp")
    end = F.coalesce(F.col(VALID_TO), far)
    opens = (history.where(F.col(VALID_TO).isNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > 1).select(key, F.lit("abiertas").alias("problema"), "n"))
    inverted = (history.where(F.col(VALID_TO).isNotNull() & (F.col(VALID_TO) <= F.col(VALID_FROM)))
                .groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .select(key, F.lit("invertida").alias("problema"), "n"))
    proper = history.where(F.col(VALID_TO).isNull() | (F.col(VALID_TO) > F.col(VALID_FROM)))
    w = (Window.partitionBy(key).orderBy(F.col(VALID_FROM), end, F.col(SCD_ID))
         .rowsBetween(Window.unboundedPreceding, -1))
    w_next = Window.partitionBy(key).orderBy(F.col(VALID_FROM), end, F.col(SCD_ID))
    flagged = proper.withColumn("__maxend", F.max(end).over(w))
    flagged = flagged.withColumn("__hit", F.col("__maxend") > F.col(VALID_FROM))
    # A version overlapping a later one is offending too: mark the version
    # whose end runs past the next start.
    flagged = flagged.withColumn("__next_start", F.lead(F.col(VALID_FROM)).over(w_next))
    overlap = (flagged.where(F.col("__hit") | (F.col("__next_start").isNotNull()
                                               & (F.col("__next_start") < end)))
               .groupBy(key).agg(F.count(F.lit(1)).alias("n"))
               .select(key, F.lit("solape").alias("problema"), "n"))
    return opens.unionByName(overlap).unionByName(inverted)
