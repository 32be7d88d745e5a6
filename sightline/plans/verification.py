"""Scoring how likely an unverified sighting is to be confirmed.

A naive Bayes model over categorical sighting features, trained and applied
with plain DataFrame operations: training is one grouped count over
(feature, value) pairs (map-side combined, so a hot species costs one partial
row per task), and scoring is one broadcast lookup per feature with no
shuffle of the sightings. No sighting is scored by a model that learned from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.operators.joins import sized_broadcast
from sightline.session import materialize

# Additive smoothing of the per-value counts.
SMOOTHING = 1.0


def features(fact: DataFrame) -> dict[str, Column]:
    """Categorical features of a fact_sightings row, as text (NULL is its own value)."""
    acc = F.col("precision_gps_m")
    acc_band = (F.when(acc.isNull(), F.lit("none")).when(acc <= 5, F.lit("<=5"))
                .when(acc <= 20, F.lit("<=20")).when(acc <= 100, F.lit("<=100")).otherwise(F.lit(">100")))
    return {
        "especie": F.coalesce(F.col("id_especie"), F.lit("?")),
        "franja": F.coalesce(F.col("franja_horaria"), F.lit("?")),
        "protegida": F.col("dentro_area_protegida").cast("string"),
        "provincia": F.coalesce(F.col("id_provincia").cast("string"), F.lit("?")),
        "mes": F.coalesce(F.month("fecha").cast("string"), F.lit("?")),
        "precision": acc_band,
    }


def train(fact: DataFrame, label: str = "verificado") -> tuple[DataFrame, DataFrame]:
    """Fit the model: (per-value log-likelihood ratios, prior log-odds)."""
    feats = features(fact)
    y = F.coalesce(F.col(label), F.lit(False))
    long = fact.select(y.alias("__y"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("f"), expr.alias("v")) for name, expr in feats.items()])).alias("__fv"))
    counts = long.groupBy(F.col("__fv.f").alias("f"), F.col("__fv.v").alias("v")).agg(
        F.count_if(F.col("__y")).alias("pos"), F.count_if(~F.col("__y")).alias("neg"))
    prior = fact.agg(F.count_if(y).alias("P"), F.count_if(~y).alias("N"))
    levels = counts.groupBy("f").agg(F.count(F.lit(1)).alias("K"))
    a = F.lit(SMOOTHING)
    llr = (F.log((F.col("pos") + a) / (F.col("P") + a * F.col("K")))
           - F.log((F.col("neg") + a) / (F.col("N") + a * F.col("K"))))
    model = counts.join(levels, "f").crossJoin(prior).select("f", "v", llr.alias("llr"))
    log_odds = prior.select(F.log((F.col("P") + a) / (F.col("N") + a)).alias("prior"))
    return model, log_odds


def score(fact: DataFrame, model: DataFrame, log_odds: DataFrame) -> DataFrame:
    """Add ``prob_verificacion`` to each row: sigmoid(prior + sum of matching llr)."""
    feats = features(fact)
    df = fact.crossJoin(F.broadcast(log_odds))
    total = F.col("prior")
    for i, (name, expr) in enumerate(feats.items()):
        side = model.where(F.col("f") == name).select(
            F.col("v").alias(f"__v{i}"), F.col("llr").alias(f"__l{i}"))
        df = df.withColumn(f"__k{i}", expr).join(sized_broadcast(side), F.col(f"__k{i}") == F.col(f"__v{i}"), "left")
        total = total + F.coalesce(F.col(f"__l{i}"), F.lit(0.0))
    return df.withColumn("prob_verificacion", F.lit(1.0) / (F.lit(1.0) + F.exp(-total))).drop(
        "prior", *[c for c in df.columns if c.startswith("__")])


def held_out_scores(fact: DataFrame) -> DataFrame:
    """``fact`` with ``prob_verificacion``: each half of the sightings is scored by a model of the other half."""
    half = F.pmod(F.xxhash64("id_avistamiento"), F.lit(2))
    parts = []
    for k in (0, 1):
        model, log_odds = train(fact.where(half != k))
        parts.append(score(fact.where(half == k), materialize(model), materialize(log_odds)))
    return parts[0].unionByName(parts[1])


def verification_scores(fact: DataFrame) -> DataFrame:
    """How likely each unverified sighting is to be confirmed.

    The fact rows are stored once, since both training and scoring read them.
    """
    scored = held_out_scores(materialize(fact)).where(~F.col("verificado"))
    return scored.select("id_avistamiento", "id_especie", "franja_horaria", "dentro_area_protegida",
                         "prob_verificacion")
