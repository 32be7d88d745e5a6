"""Alerts for newly landed sightings of nationally threatened species."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.keys import surrogate_key
from sightline.functions.text import norm
from sightline.operators.dedup import keep_first
from sightline.operators.joins import sized_broadcast
from sightline.operators.table_store import Change, part_numbers
from sightline.plans import cleaning
from sightline.plans.loads import IDS_PER_PART
from sightline.plans.marts import THREATENED_CODES
from sightline.streaming.sightings import IdState, drain, landing_stream

COLUMNS = ["id_avistamiento", "id_especie", "nombre_cientifico", "estado_espana", "avisado_en", "fecha", "latitud",
           "longitud", "verificado"]


class Alerts:
    """One alert for each sighting and threatened species it was ever said to be.

    The stored alerts are the state: a row raises one only if its id and species
    have none yet, so copies, corrections, restarts and replayed batches add nothing.
    Where rows arrive out of order, the one that landed first stands.
    """

    def __init__(self, spark: SparkSession, state_root: str, catalog: DataFrame, ids_per_part: int = IDS_PER_PART):
        self.state = IdState(spark, state_root, ids_per_part)
        threatened = catalog.where(F.col("estado_espana").isin(*THREATENED_CODES))
        self.species = threatened.select(norm("nombre_cientifico").alias("__name"), surrogate_key("nombre_cientifico").alias("id_especie"),
                                         F.col("nombre_cientifico").alias("__species"), "estado_espana")

    def step(self, change: Change, batch: DataFrame) -> None:
        rows = batch.where(cleaning.sighting_passes()).withColumn("__name", norm("scientific_name"))
        rows = rows.join(sized_broadcast(self.species), "__name").drop("__name")
        parts = part_numbers(rows, self.state.range_of("id"))
        if not parts:
            return
        # Raw rows are kept, since which of several comes first depends on all their columns.
        before = change.read("alerts", parts)
        rows = rows if before is None else before.unionByName(rows)
        first = keep_first(rows, ["id", "id_especie"], [F.col("ingested_at").asc_nulls_last(), *cleaning.sighting_order()])
        change.put_parts("alerts", first, self.state.range_of("id"), parts)

    def apply(self, batch: DataFrame, epoch: int) -> None:
        self.state.run(self.step, batch)

    def current(self) -> DataFrame | None:
        """The stored alerts with what their rows say, read as cleaning does."""
        rows = self.state.store.current("alerts")
        if rows is None:
            return None
        typed = cleaning.type_sightings(rows, extra=["id_especie", "__species", "estado_espana", "ingested_at"])
        return (typed.withColumn("nombre_cientifico", F.col("__species")).withColumnRenamed("ingested_at", "avisado_en")
                .select(*COLUMNS))


def stream_threatened_alerts(spark: SparkSession, landing: str, state_root: str, checkpoint: str, catalog: DataFrame,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the landing stream into the stored alerts and return them."""
    alerts = Alerts(spark, state_root, catalog)
    drain(landing_stream(spark, landing, max_files_per_trigger), alerts.apply, checkpoint)
    out = alerts.current()
    return out if out is not None else spark.createDataFrame(
        [], "id_avistamiento long, id_especie string, nombre_cientifico string, estado_espana string, avisado_en timestamp, "
            "fecha date, latitud double, longitud double, verificado boolean")
