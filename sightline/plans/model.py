"""Normalised tables (lookups, species, areas, locations, sightings, censuses).

Lookups are small and are broadcast after a size check; the fact-sized
relations (sightings, locations) keep the id partitioning produced by the
sighting deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions.keys import md5_text, surrogate_key
from sightline.functions.text import EN_DASH, clean_text
from sightline.operators.joins import BROADCAST_MAX_ROWS, lookup_normalized

# The unknown-area member added to the protected-area table.
NO_AREA_ID = "NO_AREA"
NO_AREA_NAME = "Sin área protegida"

# Trade appendices: value -> (id, description); other values get NULL and UNKNOWN_CITES.
CITES_APPENDICES = {
    "I": (1, "Comercio prohibido totalmente"),
    "II": (2, "Comercio permitido con permisos"),
    "III": (3, "Protección en países específicos"),
    EN_DASH: (4, "Sin regulación CITES"),
}
UNKNOWN_CITES = "Desconocido"

# Columns tracked by the species history; a change in any opens a version.
TRACKED_SPECIES_COLUMNS = ["id_estado_iucn", "id_estado_espana", "endemismo", "id_cites",
                           "id_tipo_migracion"]


def regions(seed: DataFrame) -> DataFrame:
    """Distinct trimmed region names of the province seed, keyed by their MD5."""
    names = seed.select(clean_text("ccaa").alias("nombre")).where(F.col("nombre").isNotNull()).distinct()
    return names.select(md5_text("nombre").alias("id_ccaa"), "nombre")


def provinces(seed: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Provinces with the key of their region (matched ignoring case and outer spaces)."""
    base = seed.select("id_provincia", clean_text("nombre").alias("nombre"),
                       clean_text("ccaa").alias("__ccaa"))
    out = lookup_normalized(base, regions_df, "__ccaa", "nombre", {"id_ccaa": "id_ccaa"})
    return out.select("id_provincia", "nombre", "id_ccaa")


def conservation_statuses(seed: DataFrame) -> DataFrame:
    return seed.select("id_estado", "codigo", "descripcion", "nivel_riesgo")


def threat_types(seed: DataFrame) -> DataFrame:
    return seed.select("id_tipo_amenaza", clean_text("nombre").alias("nombre"),
                       clean_text("descripcion").alias("descripcion"))


def taxon_classes(catalog: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by or [])
    out = catalog.select(*by, "nombre_clase").where(F.col("nombre_clase").isNotNull()).distinct()
    return out.select(*by, md5_text("nombre_clase").alias("id_clase"), "nombre_clase")


def taxon_families(catalog: DataFrame, classes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct (family, class) pairs keyed by both, linked to their class by name."""
    by = list(by or [])
    pairs = (catalog.select(*by, "nombre_familia", "nombre_clase")
             .where(F.col("nombre_familia").isNotNull()).distinct())
    pairs = pairs.withColumn("id_familia", surrogate_key("nombre_familia", "nombre_clase"))
    out = lookup_normalized(pairs, classes, "nombre_clase", "nombre_clase", {"id_clase": "id_clase"},
                            also_on=by)
    return out.select(*by, "id_familia", "nombre_familia", "id_clase")


def migration_types(catalog: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by or [])
    out = catalog.select(*by, F.col("tipo_migracion").alias("nombre")).where(
        F.col("nombre").isNotNull()).distinct()
    return out.select(*by, md5_text("nombre").alias("id_tipo_migracion"), "nombre")


def cites_appendices(catalog: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The appendix values present in the catalogue with their id and description."""
    by = list(by or [])
    vals = catalog.select(*by, F.col("cites_apendice").alias("apendice")).where(
        F.col("apendice").isNotNull()).distinct()
    ids = descs = None
    for value, (i, d) in CITES_APPENDICES.items():
        cond = F.col("apendice") == value
        ids = F.when(cond, F.lit(i)) if ids is None else ids.when(cond, F.lit(i))
        descs = F.when(cond, F.lit(d)) if descs is None else descs.when(cond, F.lit(d))
    return vals.select(*by, ids.alias("id_cites"), "apendice", descs.otherwise(F.lit(UNKNOWN_CITES))
                       .alias("descripcion"))


def organisations(areas_clean: DataFrame, census_clean: DataFrame) -> DataFrame:
    """Managing bodies and census organisations conformed into one lookup."""
    a = areas_clean.select(clean_text("entidad_gestora").alias("nombre"))
    c = census_clean.select(clean_text("entidad_responsable").alias("nombre"))
    names = a.unionByName(c).where(F.col("nombre").isNotNull()).distinct()
    return names.select(md5_text("nombre").alias("id_entidad"), "nombre")


SPECIES_COLUMNS = ["id_especie", "nombre_cientifico", "nombre_comun_es", "nombre_comun_en",
                   "id_familia", "id_estado_iucn", "id_estado_espana", "endemismo",
                   "id_tipo_migracion", "id_cites", "amenaza_raw"]


def species(catalog: DataFrame, families: DataFrame, statuses: DataFrame,
            migration: DataFrame, cites: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Species with keys into family, status, migration and trade lookups.

    Family and migration match ignoring case and outer spaces, statuses and
    appendices exactly. A lookup matching several rows repeats the species.
    """
    by = list(by or [])
    df = catalog.withColumn("id_especie", md5_text("nombre_cientifico"))
    df = lookup_normalized(df, families, "nombre_familia", "nombre_familia",
                           {"id_familia": "id_familia"}, also_on=by)
    df = lookup_normalized(df, statuses, "estado_iucn", "codigo", {"id_estado_iucn": "id_estado"},
                           exact=True)
    df = lookup_normalized(df, statuses, "estado_espana", "codigo", {"id_estado_espana": "id_estado"},
                           exact=True)
    df = lookup_normalized(df, migration, "tipo_migracion", "nombre",
                           {"id_tipo_migracion": "id_tipo_migracion"}, also_on=by)
    df = lookup_normalized(df, cites, "cites_apendice", "apendice", {"id_cites": "id_cites"},
                           exact=True, also_on=by)
    return df.select(*by, *SPECIES_COLUMNS)


def species_threats(species_df: DataFrame, threats: DataFrame) -> DataFrame:
    """Species-to-threat bridge from the literal-'|'-delimited threat lists."""
    tokens = (species_df.where(F.col("amenaza_raw").isNotNull())
              .select("id_especie", F.explode(F.split(F.col("amenaza_raw"), r"\|")).alias("__t"))
              .select("id_especie", F.trim(F.col("__t")).alias("__t"))
              .where(F.col("__t") != ""))
    out = lookup_normalized(tokens, threats, "__t", "nombre",
                            {"id_tipo_amenaza": "id_tipo_amenaza"}, how="inner")
    return out.select("id_especie", "id_tipo_amenaza").distinct()


PROTECTED_AREA_COLUMNS = ["id_area_protegida", "nombre", "es_lic", "es_zepa", "es_parque_nacional",
                          "id_provincia", "id_entidad", "lat_min", "lat_max", "lon_min", "lon_max",
                          "superficie_ha", "anio_declaracion", "codigo_red_natura"]


def protected_areas(areas_clean: DataFrame, provinces_df: DataFrame, orgs: DataFrame) -> DataFrame:
    """Keyed protected areas linked to province and organisation, plus the unknown area."""
    df = areas_clean.withColumn("__id", md5_text("id_area_protegida"))
    df = lookup_normalized(df, provinces_df, "provincia", "nombre", {"id_provincia": "id_provincia"})
    df = lookup_normalized(df, orgs, "entidad_gestora", "nombre", {"id_entidad": "id_entidad"})
    df = df.drop("id_area_protegida").withColumnRenamed("__id", "id_area_protegida")
    df = df.select(*PROTECTED_AREA_COLUMNS)
    spark = df.sparkSession
    unknown = spark.createDataFrame(
        [(NO_AREA_ID, NO_AREA_NAME, False, False, False)],
        "id_area_protegida string, nombre string, es_lic boolean, es_zepa boolean, "
        "es_parque_nacional boolean")
    return df.unionByName(unknown, allowMissingColumns=True).select(*PROTECTED_AREA_COLUMNS)


def locations(clean: DataFrame, provinces_df: DataFrame) -> DataFrame:
    """One row per cleaned sighting with both coordinates, linked to its province."""
    df = clean.where(F.col("latitud").isNotNull() & F.col("longitud").isNotNull())
    df = lookup_normalized(df, provinces_df, "provincia_raw", "nombre", {"id_provincia": "id_provincia"})
    return df.select(md5_text("id_avistamiento").alias("id_localizacion"), "id_avistamiento",
                     "latitud", "longitud", "id_provincia")


SIGHTING_COLUMNS = ["id_avistamiento", "fecha", "hora_utc", "id_especie", "id_localizacion",
                    "verificado", "precision_gps_m", "es_catalogada"]
SIGHTINGS_SCHEMA = T.StructType([
    T.StructField("id_avistamiento", T.LongType()), T.StructField("fecha", T.DateType()),
    T.StructField("hora_utc", T.StringType()), T.StructField("id_especie", T.StringType()),
    T.StructField("id_localizacion", T.StringType()), T.StructField("verificado", T.BooleanType()),
    T.StructField("precision_gps_m", T.LongType()), T.StructField("es_catalogada", T.BooleanType()),
])


def sightings(clean: DataFrame, species_df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each cleaned sighting linked to its species and location.

    The location row of a sighting exists exactly when both coordinates
    parsed, and its key is the MD5 of the sighting id, so it is derived in
    place instead of joining the fact-sized location table back.
    """
    names = species_df.select("id_especie", "nombre_cientifico")
    df = lookup_normalized(clean, names, "nombre_cientifico", "nombre_cientifico",
                           {"id_especie": "id_especie"}, max_rows=BROADCAST_MAX_ROWS)
    has_loc = F.col("latitud").isNotNull() & F.col("longitud").isNotNull()
    return df.select(
        "id_avistamiento", "fecha", "hora_utc", "id_especie",
        F.when(has_loc, md5_text("id_avistamiento")).alias("id_localizacion"),
        "verificado", "precision_gps_m", F.col("id_especie").isNotNull().alias("es_catalogada"),
        *(extra or []))


def population_census(census_clean: DataFrame, species_df: DataFrame, provinces_df: DataFrame,
                      orgs: DataFrame) -> DataFrame:
    """Keyed census rows linked to species, province and organisation."""
    df = census_clean.withColumn("id_censo", surrogate_key(
        "nombre_cientifico", "anio", "provincia", "entidad_responsable"))
    df = lookup_normalized(df, species_df.select("id_especie", "nombre_cientifico"),
                           "nombre_cientifico", "nombre_cientifico", {"id_especie": "id_especie"},
                           max_rows=BROADCAST_MAX_ROWS)
    df = lookup_normalized(df, provinces_df, "provincia", "nombre", {"id_provincia": "id_provincia"})
    df = lookup_normalized(df, orgs, "entidad_responsable", "nombre", {"id_entidad": "id_entidad"})
    return df.select("id_censo", "id_especie", "id_provincia", "id_entidad", "anio",
                     "n_individuos_estimados", "n_parejas_reproductoras")
