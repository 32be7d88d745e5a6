"""Gold marts: dimensions and the three facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import dates
from sightline.functions.text import norm
from sightline.operators import spatial, trends
from sightline.operators.diversity import presence_indices
from sightline.operators.incremental import has_unique
from sightline.operators.joins import lookup_key, lookup_normalized, semi_join, sized_broadcast, stored_broadcast
from sightline.plans.model import NO_AREA_ID

# National status codes counted as threatened.
THREATENED_CODES = ("CR", "EN", "VU")


def dim_region(regions_df: DataFrame) -> DataFrame:
    return regions_df.select("id_ccaa", F.col("nombre").alias("ccaa"))


def dim_place(provinces_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    out = lookup_key(provinces_df, regions_df, "id_ccaa", "id_ccaa", {"ccaa": "nombre"})
    return out.select("id_provincia", F.col("nombre").alias("provincia"), "ccaa")


def dim_date(sightings_df: DataFrame) -> DataFrame:
    """The observed dates (not a dense calendar) with calendar labels."""
    d = sightings_df.select("fecha").where(F.col("fecha").isNotNull()).distinct()
    return d.select("fecha", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"),
                    dates.season("fecha").alias("estacion"),
                    dates.day_of_week("fecha").alias("dia_semana"),
                    dates.month_name("fecha").alias("nombre_mes"))


def dim_protected_area(areas: DataFrame, provinces_df: DataFrame, regions_df: DataFrame,
                       orgs: DataFrame) -> DataFrame:
    df = lookup_key(areas, provinces_df, "id_provincia", "id_provincia",
                    {"nombre_provincia": "nombre", "__ccaa_id": "id_ccaa"})
    df = lookup_key(df, regions_df, "__ccaa_id", "id_ccaa", {"ccaa": "nombre"})
    df = lookup_key(df, orgs, "id_entidad", "id_entidad", {"entidad_gestora": "nombre"})
    return df.select("id_area_protegida", "nombre", "es_lic", "es_zepa", "es_parque_nacional",
                     "nombre_provincia", "ccaa", "entidad_gestora",
                     "lat_min", "lat_max", "lon_min", "lon_max")


def describe_species(versions: DataFrame, families: DataFrame, classes: DataFrame,
                     statuses: DataFrame, migration: DataFrame, cites: DataFrame) -> DataFrame:
    """Resolve a species version's keys to names (all left lookups)."""
    df = lookup_key(versions, families, "id_familia", "id_familia",
                    {"nombre_familia": "nombre_familia", "__id_clase": "id_clase"})
    df = lookup_key(df, classes, "__id_clase", "id_clase", {"nombre_clase": "nombre_clase"})
    df = lookup_key(df, statuses, "id_estado_iucn", "id_estado", {"estado_iucn": "codigo"})
    df = lookup_key(df, statuses, "id_estado_espana", "id_estado", {"estado_espana": "codigo"})
    df = lookup_key(df, migration, "id_tipo_migracion", "id_tipo_migracion",
                    {"tipo_migracion": "nombre"})
    df = lookup_key(df, cites, "id_cites", "id_cites", {"cites_apendice": "apendice"})
    return df.withColumn("es_migratoria", F.col("tipo_migracion").isNotNull())


DIM_SPECIES_COLUMNS = ["id_especie", "nombre_cientifico", "nombre_comun_es", "nombre_comun_en",
                       "nombre_familia", "nombre_clase", "estado_iucn", "estado_espana", "endemismo",
                       "es_migratoria", "tipo_migracion", "cites_apendice"]


def dim_species(open_versions: DataFrame, families, classes, statuses, migration, cites) -> DataFrame:
    return describe_species(open_versions, families, classes, statuses, migration, cites).select(
        *DIM_SPECIES_COLUMNS)


def dim_census_species(dim_species_df: DataFrame, pop_census: DataFrame) -> DataFrame:
    """Species dimension rows with at least one census row, each distinct row once."""
    kept = semi_join(dim_species_df, pop_census, "id_especie")
    return kept.select("id_especie", "nombre_cientifico", "nombre_comun_es", "nombre_clase",
                       "nombre_familia", "estado_iucn", "estado_espana", "endemismo",
                       "es_migratoria", "cites_apendice").distinct()


AREA_FLAGS = ["es_parque_nacional", "es_zepa", "es_lic"]


def sighting_area_pairs(locations_df: DataFrame, areas: DataFrame) -> DataFrame:
    """Every (sighting, area row) with the point inside the area's box (grid join)."""
    pts = locations_df.select("id_avistamiento", "latitud", "longitud")
    boxes = areas.where(F.col("id_area_protegida") != NO_AREA_ID).select(
        "id_area_protegida", "es_lic", "es_zepa", "es_parque_nacional",
        "lat_min", "lat_max", "lon_min", "lon_max")
    return spatial.bbox_pairs(pts, boxes, "latitud", "longitud")


def chosen_area(locations_df: DataFrame, areas: DataFrame) -> DataFrame:
    """The one area per located sighting: park, then bird site, then habitat site, then smallest id."""
    pairs = sighting_area_pairs(locations_df, areas)
    return spatial.pick_by_priority(pairs, "id_avistamiento", AREA_FLAGS, "id_area_protegida",
                                    ["id_area_protegida", "es_lic", "es_zepa", "es_parque_nacional"])


FACT_SIGHTING_COLUMNS = ["id_avistamiento", "id_especie", "id_provincia", "id_area_protegida", "fecha",
                         "hora_utc", "hora_local", "franja_horaria", "latitud", "longitud",
                         "verificado", "precision_gps_m", "es_lic", "es_zepa", "es_parque_nacional",
                         "dentro_area_protegida"]


def fact_sightings(placed: DataFrame, provinces_df: DataFrame, areas: DataFrame) -> DataFrame:
    """Catalogued sightings with their chosen protected area and local time band.

    ``placed`` are sightings with the coordinates and province name of their location. Each row looks up its
    province and area and stays where it is.
    """
    # A province name that repeats gives a sighting several locations, which stay apart.
    return _fact_with_area(_located(placed.where(F.col("es_catalogada")), provinces_df), areas,
                           ["id_avistamiento", "id_provincia"], single=True)


def _located(rows: DataFrame, provinces_df: DataFrame) -> DataFrame:
    """``rows`` with the province of those that have a location, which ``__has_loc`` tells."""
    has_loc = F.col("latitud").isNotNull() & F.col("longitud").isNotNull()
    df = rows.withColumn("__has_loc", has_loc).withColumn("__prov_key", F.when(has_loc, F.col("provincia_raw")))
    return lookup_normalized(df, provinces_df, "__prov_key", "nombre", {"id_provincia": "id_provincia"})


def catalogued_sightings(clean: DataFrame, species_df: DataFrame, provinces_df: DataFrame) -> DataFrame:
    """Cleaned sightings of catalogued species with the province of located rows.

    ``__v`` numbers repeated species rows of one name, so a name matching two
    species rows still yields two rows per sighting after later grouping.
    """
    from pyspark.sql import Window
    sp = species_df.select("id_especie", "nombre_cientifico")
    sp = sp.withColumn("__v", F.row_number().over(
        Window.partitionBy(norm("nombre_cientifico")).orderBy("id_especie", "nombre_cientifico")))
    sp = stored_broadcast(sp.select(norm("nombre_cientifico").alias("__sk"), "id_especie", "__v")
                          .where(F.col("__sk").isNotNull()))
    df = (clean.withColumn("__sk", norm("nombre_cientifico")).join(sp, "__sk", "inner").drop("__sk"))
    return _located(df, provinces_df)


def fact_sightings_from_clean(clean: DataFrame, species_df: DataFrame, provinces_df: DataFrame,
                              areas: DataFrame) -> DataFrame:
    """The sightings fact in one pass over the deduplicated sightings.

    Same rows as ``fact_sightings``, but the species, province and area
    matches are all applied to the deduplicated rows themselves: lookups and
    the grid are broadcast. The only shuffle of sighting rows is the
    deduplication itself, unless a province name repeats.
    """
    cat = catalogued_sightings(clean, species_df, provinces_df)
    names = provinces_df.select(norm("nombre").alias("name")).where("name is not null")
    return _fact_with_area(cat, areas, ["id_avistamiento", "__v"], single=has_unique(names, ["name"]))


def _fact_with_area(located: DataFrame, areas: DataFrame, group: list[str], single: bool) -> DataFrame:
    """The fact's columns from catalogued sightings with their location, of which ``__has_loc`` tells whether it exists."""
    boxes = areas.where(F.col("id_area_protegida") != NO_AREA_ID)
    carry = [c for c in ["id_especie", "id_provincia", "fecha", "hora_utc", "latitud", "longitud", "verificado",
                         "precision_gps_m", "__has_loc", "id_avistamiento"] if c not in group]
    best = spatial.best_box_per_row(located, boxes, "latitud", "longitud", "id_area_protegida",
                                    AREA_FLAGS, group, carry, single=single)
    hour = dates.local_hour("fecha", "hora_utc")

    def flag(c):
        return F.when(~F.col("__has_loc"), F.lit(None).cast("boolean")).otherwise(
            F.coalesce(F.col(c), F.lit(False)))

    return best.select(
        "id_avistamiento", "id_especie", F.when(F.col("__has_loc"), F.col("id_provincia")).alias("id_provincia"),
        F.coalesce(F.col("id_area_protegida"), F.lit(NO_AREA_ID)).alias("id_area_protegida"),
        "fecha", "hora_utc", hour.alias("hora_local"), dates.time_band(hour).alias("franja_horaria"),
        F.when(F.col("__has_loc"), F.col("latitud")).alias("latitud"),
        F.when(F.col("__has_loc"), F.col("longitud")).alias("longitud"),
        "verificado", "precision_gps_m",
        flag("es_lic").alias("es_lic"), flag("es_zepa").alias("es_zepa"),
        flag("es_parque_nacional").alias("es_parque_nacional"),
        F.col("id_area_protegida").isNotNull().alias("dentro_area_protegida"))


def fact_annual_census(pop_census: DataFrame, provinces_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Census rows with the change against the previous census of the species and province."""
    df = lookup_key(pop_census, provinces_df, "id_provincia", "id_provincia", {"__rid": "id_ccaa"})
    df = lookup_key(df, regions_df, "__rid", "id_ccaa", {"ccaa": "nombre"})
    df = trends.previous_value(df, ["id_especie", "id_provincia"], ["anio", "id_censo"],
                               "n_individuos_estimados", out="__prev", tie=["n_parejas_reproductoras"])
    cur = "n_individuos_estimados"
    return df.select(
        "id_censo", "id_especie", "id_provincia", "ccaa", "anio", cur, "n_parejas_reproductoras",
        trends.period_change(cur, "__prev").alias("variacion_vs_anterior"),
        trends.period_change_pct(cur, "__prev").alias("variacion_pct_vs_anterior"),
        trends.trend_label(cur, "__prev").alias("tendencia"))


def sighting_region_rows(catalogued: DataFrame, provinces_df: DataFrame) -> DataFrame:
    """(id_ccaa, anio, id_especie) of catalogued, located sightings with a known province."""
    prov = provinces_df.select("id_provincia", "id_ccaa").where(F.col("id_ccaa").isNotNull())
    s = catalogued.where(F.col("__has_loc") & F.col("id_provincia").isNotNull())
    s = lookup_key(s, prov, "id_provincia", "id_provincia", {"id_ccaa": "id_ccaa"}, how="inner")
    return s.select("id_ccaa", F.year("fecha").alias("anio"), "id_especie")


def presence_triples_from_clean(catalogued: DataFrame, pop_census: DataFrame,
                                provinces_df: DataFrame) -> DataFrame:
    """(id_ccaa, anio, id_especie, __s) rows before deduplication.

    Sightings need a location with a known province; censuses need a species
    and a known province. ``__s`` is 1 for a sighting row and 0 for a census.
    """
    s = sighting_region_rows(catalogued, provinces_df).withColumn("__s", F.lit(1))
    prov = provinces_df.select("id_provincia", "id_ccaa").where(F.col("id_ccaa").isNotNull())
    c = pop_census.where(F.col("id_especie").isNotNull() & F.col("id_provincia").isNotNull())
    c = lookup_key(c, prov, "id_provincia", "id_provincia", {"id_ccaa": "id_ccaa"}, how="inner")
    return s.unionByName(c.select("id_ccaa", "anio", "id_especie", F.lit(0).alias("__s")))


def fact_diversity(triples: DataFrame, species_df: DataFrame, statuses: DataFrame) -> DataFrame:
    """Richness, presence diversity and threatened-species counts per region and year.

    Two aggregations: per (region, year, species), then per (region, year).
    Each species weighs 1, so Shannon is ln S and Simpson 1 - 1/S.
    """
    per = triples.groupBy("id_ccaa", "anio", "id_especie").agg(F.sum("__s").alias("__n"))
    flags = threatened_flags(species_df, statuses)
    per = per.join(sized_broadcast(flags), "id_especie", "left")
    s = F.count(F.lit(1))
    h, d = presence_indices(s)
    total = F.sum("__n")
    return per.groupBy("id_ccaa", "anio").agg(
        s.alias("n_especies"),
        F.when(total > 0, total).cast("long").alias("n_avistamientos_total"),
        h.alias("shannon_h"), d.alias("simpson_d"),
        *[F.count_if(F.coalesce(F.col(f"__is_{c}"), F.lit(False))).alias(f"n_especies_{c.lower()}")
          for c in THREATENED_CODES])


def threatened_flags(species_df: DataFrame, statuses: DataFrame) -> DataFrame:
    """One row per species with a flag per threatened national status code."""
    codes = species_codes(species_df, statuses)
    return codes.groupBy("id_especie").agg(
        *[F.max(F.col("estado_espana") == c).alias(f"__is_{c}") for c in THREATENED_CODES])


def species_codes(species_df: DataFrame, statuses: DataFrame) -> DataFrame:
    """Distinct (id_especie, national status code) of the current species table."""
    out = lookup_key(species_df.select("id_especie", "id_estado_espana"), statuses,
                     "id_estado_espana", "id_estado", {"estado_espana": "codigo"})
    return out.select("id_especie", "estado_espana").distinct()
