"""Period-over-period change and linear trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.operators.joins import sized_broadcast

# Trend labels.
NO_REFERENCE, UP, DOWN, STABLE = "sin_referencia", "alza", "baja", "estable"


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str,
                   out: str = "prev", tie: list[str] | None = None, cut: int = 2) -> DataFrame:
    """The previous row's ``value`` within each key group, under ``order``.

    ``order`` is a coarse period (a year) and a text, such as a hashed id.
    Rather than one window over a whole group - which puts a hot group, such
    as all rows whose keys failed to match, into a single task - the window
    runs per block of one group, one period and one value of the text's first
    ``cut`` characters, which follow the order of the text. The first row of a block takes the last value of
    the group's previous non-empty block, found from a small per-block
    aggregate. The result equals ``lag`` over the full group order. Rows
    equal on ``order`` are ordered by ``value`` and then ``tie`` (NULL first).
    """
    period, text = order
    sort_cols = [text, value] + list(tie or [])
    df = df.withColumn("__cut", F.substring(text, 1, cut))
    block = keys + [period, "__cut"]
    w = Window.partitionBy(*block).orderBy(*[F.col(c).asc_nulls_first() for c in sort_cols])
    inner = (df.withColumn("__pos", F.row_number().over(w))
             .withColumn("__lag", F.lag(value).over(w)))
    order_struct = F.struct(*[F.col(c) for c in sort_cols])
    last = (df.groupBy(*block)
            .agg(F.max_by(F.col(value), order_struct).alias("__last")))
    wb = Window.partitionBy(*keys).orderBy(F.col(period).asc_nulls_first(), F.col("__cut").asc_nulls_first())
    last = last.withColumn("__prev_block", F.lag("__last").over(wb)).drop("__last")
    # Null-safe equality so NULL group keys meet their own block.
    side = sized_broadcast(last.select(*[F.col(c).alias(f"__b_{c}") for c in block], "__prev_block"))
    cond = None
    for c in block:
        e = inner[c].eqNullSafe(side[f"__b_{c}"])
        cond = e if cond is None else cond & e
    joined = inner.join(side, cond, "left")
    prev = F.when(F.col("__pos") == 1, F.col("__prev_block")).otherwise(F.col("__lag"))
    return (joined.withColumn(out, prev)
            .drop("__pos", "__lag", "__prev_block", "__cut", *[f"__b_{c}" for c in block]))


def period_change(cur, prev) -> Column:
    """``cur - prev``; NULL if either side is NULL."""
    return F.col(cur) - F.col(prev)


def period_change_pct(cur, prev) -> Column:
    """``(cur - prev) / prev * 100`` rounded to 2 places; NULL when prev is NULL or 0.

    The ratio is rounded as a decimal so that halves go away from zero on
    the decimal value rather than on its binary approximation.
    """
    ratio = F.try_divide(F.col(cur) - F.col(prev), F.col(prev)) * 100
    return F.round(ratio.cast("decimal(38,10)"), 2).cast("double")


def trend_label(cur, prev) -> Column:
    """'sin_referencia' without a previous value, then 'alza', 'baja', else 'estable'."""
    c, p = F.col(cur), F.col(prev)
    return (F.when(p.isNull(), F.lit(NO_REFERENCE))
            .when(c > p, F.lit(UP))
            .when(c < p, F.lit(DOWN))
            .otherwise(F.lit(STABLE)))


def linear_trend(df: DataFrame, keys: list[str], x: str, y: str, at: float,
                 min_distinct_x: int = 3) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x`` per group, as one aggregate.

    Returns n_anios (distinct x), n_puntos, pendiente (slope), prevision (the
    line at ``at``) and r2 (NULL when every y is equal). Groups with fewer than
    ``min_distinct_x`` distinct x values are dropped.
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    agg = df.groupBy(*keys).agg(
        F.count_distinct(x).alias("n_anios"),
        F.count(F.lit(1)).alias("n_puntos"),
        F.avg(xd).alias("__mx"), F.avg(yd).alias("__my"),
        F.covar_pop(xd, yd).alias("__cxy"), F.var_pop(xd).alias("__vx"),
        F.var_pop(yd).alias("__vy"))
    agg = agg.where(F.col("n_anios") >= min_distinct_x)
    slope = F.col("__cxy") / F.col("__vx")
    r2 = F.when(F.col("__vy") <= 0, F.lit(None).cast("double")).otherwise(
        F.least(F.lit(1.0), (F.col("__cxy") * F.col("__cxy")) / (F.col("__vx") * F.col("__vy"))))
    return agg.select(*keys, "n_anios", "n_puntos", slope.alias("pendiente"),
                      (F.col("__my") + slope * (F.lit(float(at)) - F.col("__mx"))).alias("prevision"),
                      r2.alias("r2"))
