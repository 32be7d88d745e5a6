"""Source scans, seed loads and table publishing.

Raw tables arrive as text, exactly as delivered, so their schemas are declared
here rather than inferred. Seeds are small typed lookups. Both come as Parquet or
CSV; a malformed row stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "observaciones": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("observed_on", S),
        T.StructField("time_observed_at", S),
        T.StructField("scientific_name", S),
        T.StructField("taxon_family_name", S),
        T.StructField("iconic_taxon_name", S),
        T.StructField("latitude", S),
        T.StructField("longitude", S),
        T.StructField("place_county_name", S),
        T.StructField("place_country_name", S),
        T.StructField("verificado", S),
        T.StructField("positional_accuracy", S),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "areas": T.StructType([
        T.StructField("id_area", T.LongType()),
        T.StructField("nombre", S),
        T.StructField("es_lic", T.BooleanType()),
        T.StructField("es_zepa", T.BooleanType()),
        T.StructField("es_parque_nacional", T.BooleanType()),
        T.StructField("provincia", S),
        T.StructField("ccaa", S),
        T.StructField("lat_min", S),
        T.StructField("lat_max", S),
        T.StructField("lon_min", S),
        T.StructField("lon_max", S),
        T.StructField("superficie_ha", S),
        T.StructField("anio_declaracion", S),
        T.StructField("entidad_gestora", S),
        T.StructField("codigo_red_natura", S),
    ]),
    "catalogo": T.StructType([
        T.StructField(c, S) for c in (
            "nombre_cientifico", "nombre_comun_es", "nombre_comun_en", "clase",
            "familia", "estado_iucn", "estado_espana", "endemismo",
            "cites_apendice", "tipo_migracion", "amenaza")
    ]),
    "censos": T.StructType([
        T.StructField("especie_nombre_cientifico", S),
        T.StructField("anio_censo", S),
        T.StructField("provincia", S),
        T.StructField("ccaa", S),
        T.StructField("n_individuos_estimados", T.DoubleType()),
        T.StructField("n_parejas_reproductoras", T.DoubleType()),
        T.StructField("entidad_responsable", S),
    ]),
}
RAW_SCHEMAS["catalogo_revisiones"] = T.StructType(
    [T.StructField("revisado_en", T.TimestampType())] + list(RAW_SCHEMAS["catalogo"].fields))

SEED_SCHEMAS: dict[str, T.StructType] = {
    "provincia_ccaa": T.StructType([
        T.StructField("id_provincia", T.IntegerType()),
        T.StructField("nombre", S),
        T.StructField("ccaa", S),
    ]),
    "estado_conservacion": T.StructType([
        T.StructField("id_estado", T.IntegerType()),
        T.StructField("codigo", S),
        T.StructField("descripcion", S),
        T.StructField("nivel_riesgo", T.IntegerType()),
    ]),
    "tipo_amenaza": T.StructType([
        T.StructField("id_tipo_amenaza", T.IntegerType()),
        T.StructField("nombre", S),
        T.StructField("descripcion", S),
    ]),
}


def find_table(spark: SparkSession, root: str, name: str, fmt: str | None) -> tuple[str, str]:
    """Path and format of table ``name`` under ``root``.

    A table is a file or folder ``name.parquet``, ``name.csv`` or plain
    ``name`` (Parquet unless ``fmt`` says otherwise), looked for in this order.
    """
    formats = [fmt] if fmt else ["parquet", "csv"]
    places = [(f"{root}/{name}.{f}", f) for f in formats] + [(f"{root}/{name}", formats[0])]
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for path, found in places:
        p = jvm.org.apache.hadoop.fs.Path(path)
        if p.getFileSystem(conf).exists(p):
            return path, found
    raise FileNotFoundError(f"no table {name} under {root}")


def _check_types(df: DataFrame, schema: T.StructType, what: str) -> None:
    """Fail when a stored column is missing or has another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if f.name not in have:
            raise ValueError(f"{what}: column {f.name} is missing")
        if have[f.name] != f.dataType:
            raise ValueError(
                f"{what}: column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}")


def source_scan(spark: SparkSession, path: str, schema: T.StructType,
                fmt: str = "parquet") -> DataFrame:
    """Read one stored table with its declared schema.

    CSV files need a header with the declared names; quotes inside quoted
    values are doubled. A malformed CSV row stops the job, rather than turning
    into NULLs that cleaning would drop unseen, so whole rows are parsed even
    where few columns are used. Parquet files are checked against the schema, so
    a retyped column fails loudly instead of being coerced. Only the declared
    columns are selected, which lets the scan prune everything else.
    """
    if fmt == "csv":
        return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
                .option("mode", "FAILFAST").option("columnPruning", False).option("escape", '"').csv(path))
    df = spark.read.format(fmt).load(path)
    _check_types(df, schema, path)
    return df.select(*[f.name for f in schema.fields])


def read_raw(spark: SparkSession, root: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read raw table ``name`` from folder ``root``, in the format it is stored in."""
    path, fmt = find_table(spark, root, name, fmt)
    return source_scan(spark, path, RAW_SCHEMAS[name], fmt)


def seed_load(spark: SparkSession, root: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read the small typed lookup ``name`` from folder ``root``."""
    path, fmt = find_table(spark, root, name, fmt)
    return source_scan(spark, path, SEED_SCHEMAS[name], fmt)


def load_tables(spark: SparkSession, root: str, fmt: str | None = None) -> dict[str, DataFrame]:
    """All raw tables and seeds under ``root``, keyed by name (lazy)."""
    out = {n: read_raw(spark, root, n, fmt) for n in RAW_SCHEMAS}
    out.update({n: seed_load(spark, root, n, fmt) for n in SEED_SCHEMAS})
    return out


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation by name without storing it."""
    df.createOrReplaceTempView(name)
    return df
