"""Intake of CSV deliveries that keeps malformed records apart instead of stopping or losing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.operators.table_store import TableStore
from sightline.sources.io import RAW_SCHEMAS, SEED_SCHEMAS, find_table

RECORD = "registro"
QUARANTINE = T.StructType([T.StructField(c, T.StringType()) for c in ("tabla", "motivo", RECORD)])


def read_delivery(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every record of the CSV files at ``path``: the columns of ``schema``, ``motivo`` and ``registro``.

    ``motivo`` is null for a sound record. A malformed one has null columns, its
    text in ``registro`` and a reason: ``campos`` (wrong number of fields) or
    ``numero`` (a number, date or flag that can't be read). Each file begins with a
    header; fields may be quoted and then hold commas, doubled quotes and line
    breaks. Outer spaces stay, and empty text is null.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    columns = [F.col(f"`{f.name}`") for f in schema.fields]
    rows = (spark.read.schema(text.add("__broken", T.StringType())).option("header", True).option("multiLine", True)
            .option("escape", '"').option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "__broken").csv(path))
    rows = rows.select(*[F.nullif(c, F.lit("")).alias(f.name) for c, f in zip(columns, schema.fields)], "__broken")
    typed = [c if f.dataType == T.StringType() else F.trim(c).try_cast(f.dataType) for c, f in zip(columns, schema.fields)]
    unread = F.lit(False)
    for c, value in zip(columns, typed):
        unread = unread | (c.isNotNull() & value.isNull())
    reason = F.when(F.col("__broken").isNotNull(), "campos").when(unread, "numero")
    sound = reason.isNull()
    record = F.coalesce("__broken", F.to_csv(F.struct(*columns), {"escape": '"'}))
    return rows.select(*[F.when(sound, value).alias(f.name) for value, f in zip(typed, schema.fields)],
                       reason.alias("motivo"), F.when(~sound, record).alias(RECORD))


def take_in(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Take the CSV deliveries under ``root`` into ``store`` and return the quarantine: ``(tabla, motivo, registro)``.

    Sound records replace the stored table of that name; malformed ones of all
    tables replace the table ``quarantine``. All change together. Tables without a
    CSV delivery stay as they are.
    """
    with TableStore(spark, store).change() as change:
        apart = spark.createDataFrame([], QUARANTINE)
        for name, schema in (RAW_SCHEMAS | SEED_SCHEMAS).items():
            try:
                path, _ = find_table(spark, root, name, "csv")
            except FileNotFoundError:
                continue
            rows = change.put(f"delivered_{name}", read_delivery(spark, path, schema))
            change.put(name, rows.where("motivo is null").drop("motivo", RECORD))
            apart = apart.unionByName(rows.where("motivo is not null").select(F.lit(name).alias("tabla"), "motivo", RECORD))
        return change.put("quarantine", apart)
