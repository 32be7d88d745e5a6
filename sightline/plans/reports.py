"""Monitoring, trend and audit reports over the model.

Each function takes model tables and returns a DataFrame; grouping happens
on the executors with map-side partial aggregation, and only bounded
results (a top-k list, a handful of grid levels) ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.dates import season
from sightline.functions.text import norm
from sightline.operators import history as hist
from sightline.operators.compare import table_differences
from sightline.operators.joins import lookup_key, lookup_normalized, sized_broadcast
from sightline.operators.similar_names import nearest_names
from sightline.operators.spatial import box_overlap_pairs
from sightline.operators.trends import linear_trend, DOWN, NO_REFERENCE, STABLE, UP
from sightline.plans.marts import THREATENED_CODES, describe_species
from sightline.plans.model import NO_AREA_ID
from sightline.session import materialize


def _pct(part: Column, whole: Column) -> Column:
    return F.lit(100.0) * part.cast("double") / whole.cast("double")


def monitoring_summary(fact: DataFrame, dim_species: DataFrame, id_provincia=None, id_especie=None,
                       id_area_protegida=None, estado_espana=None, verificado=None) -> DataFrame:
    """Sightings by time band and inside/outside protection, with optional filters.

    A given filter keeps only rows equal to it (NULL fails); an absent one
    filters nothing.
    """
    df = fact
    for c, v in (("id_provincia", id_provincia), ("id_especie", id_especie),
                 ("id_area_protegida", id_area_protegida), ("verificado", verificado)):
        if v is not None:
            df = df.where(F.col(c) == F.lit(v))
    if estado_espana is not None:
        ok = dim_species.where(F.col("estado_espana") == F.lit(estado_espana)).select("id_especie").distinct()
        df = df.join(sized_broadcast(ok), "id_especie", "left_semi")
    return band_counts(df)


def band_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("franja_horaria", "dentro_area_protegida").agg(
        F.count(F.lit(1)).alias("n_avistamientos"),
        F.count_if(F.col("verificado")).alias("n_verificados"),
        F.count_distinct("id_especie").alias("n_especies"))


def latest_order() -> list[Column]:
    """Most recent first: date, then time (NULL last), then id, all descending."""
    return [F.col("fecha").desc_nulls_last(), F.col("hora_utc").desc_nulls_last(),
            F.col("id_avistamiento").desc()]


def latest_sightings(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most recent sightings; a per-task top-k, then one small merge."""
    top = fact.orderBy(*latest_order()).limit(k)
    w = Window.orderBy(*latest_order())
    return top.select(F.row_number().over(w).alias("posicion"), "id_avistamiento", "fecha",
                      "hora_utc", "id_especie", "id_area_protegida", "franja_horaria", "verificado")


def sighting_status_as_of(fact: DataFrame, history: DataFrame, statuses: DataFrame) -> DataFrame:
    """Each sighting with the species status valid on its date (NULL before the first version)."""
    h = history.select("id_especie", "valid_from", "valid_to", "id_estado_iucn", "id_estado_espana",
                       "endemismo")
    h = lookup_key(h, statuses, "id_estado_iucn", "id_estado", {"estado_iucn": "codigo"})
    h = lookup_key(h, statuses, "id_estado_espana", "id_estado", {"estado_espana": "codigo"})
    take = {c: c for c in ("estado_iucn", "estado_espana", "endemismo")}
    return hist.scd2_as_of_join(fact.select("id_avistamiento", "fecha", "id_especie"), "id_especie",
                                F.to_timestamp("fecha"), sized_broadcast(h), "id_especie", take)


def species_dimension_as_of(history: DataFrame, ts: str, families, classes, statuses, migration,
                            cites) -> DataFrame:
    """The species dimension as it stood at ``ts``."""
    versions = hist.scd2_at(history, ts)
    d = describe_species(versions, families, classes, statuses, migration, cites)
    return d.select("id_especie", "nombre_cientifico", "nombre_comun_es", "nombre_familia",
                    "estado_iucn", "estado_espana", "endemismo", "es_migratoria", "cites_apendice")


def area_sighting_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("id_area_protegida", F.year("fecha").alias("anio")).agg(
        F.count(F.lit(1)).alias("n_avistamientos"),
        F.count_distinct("id_especie").alias("n_especies"),
        F.count_if(F.col("verificado")).alias("n_verificados"),
        F.min("fecha").alias("primera_fecha"), F.max("fecha").alias("ultima_fecha"))


def _fact_region(fact: DataFrame, provinces: DataFrame) -> DataFrame:
    prov = provinces.select("id_provincia", "id_ccaa").where(F.col("id_ccaa").isNotNull())
    return lookup_key(fact.where(F.col("id_provincia").isNotNull()), prov, "id_provincia",
                      "id_provincia", {"id_ccaa": "id_ccaa"}, how="inner")


def threatened_sightings_by_region(fact: DataFrame, dim_species: DataFrame,
                                   provinces: DataFrame) -> DataFrame:
    codes = (dim_species.select("id_especie", "estado_espana")
             .where(F.col("estado_espana").isin(*THREATENED_CODES)).distinct())
    df = fact.join(sized_broadcast(codes), "id_especie", "inner")
    df = _fact_region(df, provinces)
    out = df.groupBy("id_ccaa", F.year("fecha").alias("anio"), "estado_espana").agg(
        F.count(F.lit(1)).alias("n_avistamientos"),
        F.count_if(F.col("dentro_area_protegida")).alias("n_dentro"))
    return out.withColumn("pct_dentro", _pct(F.col("n_dentro"), F.col("n_avistamientos")))


def region_threat_profile(triples: DataFrame, bridge: DataFrame, threats: DataFrame,
                          species_status: DataFrame) -> DataFrame:
    pairs = triples.select("id_ccaa", "id_especie").distinct()
    df = pairs.join(sized_broadcast(bridge), "id_especie", "inner")
    threatened = (species_status.where(F.col("estado_espana").isin(*THREATENED_CODES))
                  .select("id_especie").distinct().withColumn("__thr", F.lit(True)))
    df = df.join(sized_broadcast(threatened), "id_especie", "left")
    df = lookup_key(df, threats, "id_tipo_amenaza", "id_tipo_amenaza", {"nombre": "nombre"})
    return df.groupBy("id_ccaa", "id_tipo_amenaza", "nombre").agg(
        F.count_distinct("id_especie").alias("n_especies"),
        F.count_distinct(F.when(F.col("__thr"), F.col("id_especie"))).alias("n_amenazadas"))


def area_overlap_pairs(areas: DataFrame) -> DataFrame:
    boxes = areas.where(F.col("id_area_protegida") != NO_AREA_ID).distinct()
    return box_overlap_pairs(boxes, "id_area_protegida")


# Relative standard deviation of the fixed-memory distinct count, and the estimate up to which groups are counted exactly.
RICHNESS_RSD = 0.01
SMALL_RICHNESS = 40


def approx_species_richness(triples: DataFrame) -> DataFrame:
    """HyperLogLog++ species count per region and year; small groups are counted exactly.

    Groups with a small estimate hold few distinct rows after map-side
    combination, so counting them costs little whatever their number of rows.
    """
    out = triples.groupBy("id_ccaa", "anio").agg(
        F.approx_count_distinct("id_especie", RICHNESS_RSD).alias("__est"),
        F.count(F.lit(1)).alias("__rows"))
    small = out.where(F.col("__est") <= SMALL_RICHNESS).select(
        F.col("id_ccaa").alias("__region"), F.col("anio").alias("__year"))
    same = F.col("id_ccaa").eqNullSafe(F.col("__region")) & F.col("anio").eqNullSafe(F.col("__year"))
    exact = (triples.join(small, same, "left_semi").groupBy(F.col("id_ccaa").alias("__region"), F.col("anio").alias("__year"))
             .agg(F.count_distinct("id_especie").alias("__exact")))
    estimate = F.least(F.greatest(F.col("__est"), F.lit(1)), F.col("__rows"))
    return out.join(exact, same, "left").select(
        "id_ccaa", "anio", F.coalesce("__exact", estimate).cast("long").alias("n_especies_aprox"))


def approx_top_species(fact: DataFrame, provinces: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` species per region by sightings.

    The per-(region, species) counts are a map-side combined aggregate whose
    size is regions x species, independent of the number of sightings, so
    the counts are exact and the ranking window runs over that small table.
    """
    df = _fact_region(fact, provinces)
    counts = df.groupBy("id_ccaa", "id_especie").agg(F.count(F.lit(1)).alias("n_aprox"))
    w = Window.partitionBy("id_ccaa").orderBy(F.col("n_aprox").desc(), F.col("id_especie").asc())
    ranked = counts.withColumn("posicion", F.row_number().over(w)).where(F.col("posicion") <= k)
    return ranked.select("id_ccaa", "posicion", "id_especie", "n_aprox")


# Accuracy of the quantile sketch: relative rank error 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_accuracy_quantiles(fact: DataFrame) -> DataFrame:
    """Median and 90th percentile GPS accuracy per species (quantile sketch)."""
    df = fact.where(F.col("precision_gps_m").isNotNull())
    q = F.percentile_approx("precision_gps_m", [0.5, 0.9], QUANTILE_ACCURACY)
    out = df.groupBy("id_especie").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select("id_especie", "n", F.col("__q")[0].cast("long").alias("p50"),
                      F.col("__q")[1].cast("long").alias("p90"))


def population_forecast(census_fact: DataFrame, at_year: int = 2027) -> DataFrame:
    df = census_fact.where(F.col("id_especie").isNotNull() & F.col("id_provincia").isNotNull()
                           & F.col("n_individuos_estimados").isNotNull())
    return linear_trend(df, ["id_especie", "id_provincia"], "anio", "n_individuos_estimados", at_year)


def census_duplicate_ids(pop_census: DataFrame) -> DataFrame:
    rows = pop_census.groupBy(*pop_census.columns).agg(F.count(F.lit(1)).alias("__c"))
    out = rows.groupBy("id_censo").agg(F.sum("__c").cast("long").alias("n_filas"),
                                       F.count(F.lit(1)).alias("n_distintas"),
                                       F.min("anio").alias("anio"))
    return out.where(F.col("n_filas") > 1).select("id_censo", "anio", "n_filas", "n_distintas")


def duplicate_sighting_ids(raw: DataFrame) -> DataFrame:
    """Ids landed more than once, with distinct-row counts and landing span.

    Rows are compared by their 128-bit digests (NULL equal to NULL), and only these
    are shuffled, once.
    """
    others = F.struct(*[c for c in raw.columns if c not in ("id", "ingested_at")])
    digest = F.unhex(F.md5(F.to_json(others, {"ignoreNullFields": "false"})))
    rows = raw.select("id", "ingested_at", digest.alias("__row")).repartition("id").groupBy("id", "ingested_at", "__row").agg(
        F.count(F.lit(1)).alias("__c"))
    return rows.groupBy("id").agg(F.sum("__c").cast("long").alias("n_filas"),
                                  F.count(F.lit(1)).alias("n_distintas"),
                                  F.min("ingested_at").alias("primera_llegada"),
                                  F.max("ingested_at").alias("ultima_llegada")).where("n_filas > 1")


def species_first_records(fact: DataFrame, provinces: DataFrame) -> DataFrame:
    """First sighting of each species in each region, as one aggregate."""
    df = _fact_region(fact.where(F.col("fecha").isNotNull()), provinces)
    first = F.min(F.struct(F.col("fecha"), F.col("hora_utc").isNull(), F.col("hora_utc"),
                           F.col("id_avistamiento")))
    out = df.groupBy("id_ccaa", "id_especie").agg(first.alias("__f"),
                                                  F.count(F.lit(1)).alias("n_avistamientos"))
    return out.select("id_ccaa", "id_especie", F.col("__f.fecha").alias("primera_fecha"),
                      F.year("__f.fecha").alias("anio_primero"),
                      F.col("__f.id_avistamiento").alias("id_avistamiento"), "n_avistamientos")


def species_protection_share(fact: DataFrame) -> DataFrame:
    out = fact.groupBy("id_especie").agg(
        F.count(F.lit(1)).alias("n_avistamientos"),
        F.count_if(F.col("dentro_area_protegida")).alias("n_dentro"),
        F.count_if(F.col("es_parque_nacional")).alias("n_parque"),
        F.count_if(F.col("es_zepa")).alias("n_zepa"),
        F.count_if(F.col("es_lic")).alias("n_lic"))
    return out.withColumn("pct_dentro", _pct(F.col("n_dentro"), F.col("n_avistamientos")))


def sighting_grid_density(fact: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    df = fact.where(F.col("latitud").isNotNull() & F.col("longitud").isNotNull())
    k = F.lit(float(cells_per_degree))
    return df.groupBy(F.floor(F.col("latitud") * k).cast("int").alias("celda_lat"),
                      F.floor(F.col("longitud") * k).cast("int").alias("celda_lon"),
                      F.year("fecha").alias("anio")).agg(
        F.count(F.lit(1)).alias("n_avistamientos"),
        F.count_distinct("id_especie").alias("n_especies"),
        F.count_if(F.col("dentro_area_protegida")).alias("n_dentro"))


def season_band_counts(fact: DataFrame, dim_species: DataFrame) -> DataFrame:
    df = fact.where(F.col("fecha").isNotNull()).withColumn("estacion", season("fecha"))
    cls = dim_species.select("id_especie", "nombre_clase").distinct()
    df = df.join(sized_broadcast(cls), "id_especie", "left")
    return df.groupBy("estacion", "franja_horaria", "nombre_clase").agg(
        F.count(F.lit(1)).alias("n_avistamientos"),
        F.count_distinct("id_especie").alias("n_especies"),
        F.count_if(F.col("verificado")).alias("n_verificados"))


def monthly_species_counts(fact: DataFrame) -> DataFrame:
    # Counted per province and area first, so the distinct counts read few rows.
    df = fact.where(F.col("fecha").isNotNull()).groupBy(
        "id_especie", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), "id_provincia",
        "id_area_protegida").agg(F.count(F.lit(1)).alias("n"))
    return df.groupBy("id_especie", "anio", "mes").agg(
        F.sum("n").alias("n_avistamientos"),
        F.count_distinct("id_provincia").alias("n_provincias"),
        F.count_distinct(F.when(F.col("id_area_protegida") != NO_AREA_ID, F.col("id_area_protegida")))
        .alias("n_areas"))


def census_coverage(pop_census: DataFrame) -> DataFrame:
    df = pop_census.where(F.col("id_especie").isNotNull())
    return df.groupBy("id_especie", "anio").agg(
        F.count(F.lit(1)).alias("n_filas"),
        F.count_distinct("id_provincia").alias("n_provincias"),
        F.count_distinct("id_entidad").alias("n_entidades"),
        F.count_if(F.col("n_individuos_estimados").isNull()).alias("n_sin_poblacion"),
        F.sum("n_individuos_estimados").alias("individuos_total"))


def organisation_activity(orgs: DataFrame, pop_census: DataFrame, areas: DataFrame) -> DataFrame:
    per_year = pop_census.where(F.col("id_entidad").isNotNull()).groupBy("id_entidad", "anio").agg(
        F.count(F.lit(1)).alias("n_censos"), F.count_distinct("id_especie").alias("n_especies"))
    n_areas = (areas.where(F.col("id_entidad").isNotNull()).groupBy("id_entidad")
               .agg(F.count(F.lit(1)).alias("n_areas")))
    df = orgs.join(per_year, "id_entidad", "left").join(n_areas, "id_entidad", "left")
    return df.select("id_entidad", "nombre", "anio",
                     F.coalesce(F.col("n_censos"), F.lit(0)).cast("long").alias("n_censos"),
                     F.coalesce(F.col("n_especies"), F.lit(0)).cast("long").alias("n_especies"),
                     F.coalesce(F.col("n_areas"), F.lit(0)).cast("long").alias("n_areas"))


def uncatalogued_species(clean: DataFrame, species: DataFrame) -> DataFrame:
    names = species.select("id_especie", "nombre_cientifico")
    df = lookup_normalized(clean.select("nombre_cientifico", "fecha"), names, "nombre_cientifico",
                           "nombre_cientifico", {"id_especie": "id_especie"})
    df = df.where(F.col("id_especie").isNull())
    return df.groupBy(norm("nombre_cientifico").alias("nombre")).agg(
        F.count(F.lit(1)).alias("n_avistamientos"), F.min("fecha").alias("primera_fecha"),
        F.max("fecha").alias("ultima_fecha"))


def census_lookup_misses(census_clean: DataFrame, species: DataFrame, provinces: DataFrame,
                         orgs: DataFrame) -> DataFrame:
    """Census values that resolve to no species, province or organisation."""
    parts = []
    for campo, col, dim, dcol in (("especie", "nombre_cientifico", species, "nombre_cientifico"),
                                  ("provincia", "provincia", provinces, "nombre"),
                                  ("entidad", "entidad_responsable", orgs, "nombre")):
        keys = dim.select(norm(dcol).alias("__k")).where(F.col("__k").isNotNull()).distinct()
        miss = census_clean.withColumn("__k", norm(col)).join(sized_broadcast(keys), "__k", "left_anti")
        parts.append(miss.select(F.lit(campo).alias("campo"), F.col(col).alias("valor")))
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("campo", "valor").agg(F.count(F.lit(1)).alias("n_filas"))


def regional_population_totals(census_fact: DataFrame) -> DataFrame:
    df = census_fact.where(F.col("id_especie").isNotNull() & F.col("ccaa").isNotNull())
    return df.groupBy("ccaa", "id_especie", "anio").agg(
        F.sum("n_individuos_estimados").alias("individuos"),
        F.sum("n_parejas_reproductoras").alias("parejas"),
        F.count_distinct("id_provincia").alias("n_provincias"),
        F.count(F.lit(1)).alias("n_filas"))


def landing_delay_report(kept_typed: DataFrame, late_days: float = 7.0) -> DataFrame:
    """Landing delay in days per observation month (``kept_typed`` carries ingested_at)."""
    df = kept_typed.where(F.col("fecha").isNotNull())
    delay = (F.unix_micros("ingested_at") - F.unix_micros(F.to_timestamp("fecha"))).cast("double") / 8.64e10
    df = df.withColumn("__d", delay)
    return df.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes")).agg(
        F.count(F.lit(1)).alias("n_avistamientos"),
        F.count_if(F.col("__d") > late_days).alias("n_tardios"),
        F.max("__d").alias("retraso_max"))


def species_trend_summary(census_fact: DataFrame) -> DataFrame:
    df = census_fact.where(F.col("id_especie").isNotNull())
    t = F.col("tendencia")
    return df.groupBy("id_especie", "anio").agg(
        F.count_if(t == UP).alias("n_alza"), F.count_if(t == DOWN).alias("n_baja"),
        F.count_if(t == STABLE).alias("n_estable"), F.count_if(t == NO_REFERENCE).alias("n_sin_referencia"),
        F.count(F.lit(1)).alias("n_filas"))


def area_sighting_density(fact: DataFrame, areas: DataFrame) -> DataFrame:
    """Sightings per protected area and year relative to the area's surface.

    The surface of an area delivered more than once is its largest positive
    value; the rate is NULL when no positive surface is known.
    """
    per = fact.where(F.col("id_area_protegida") != NO_AREA_ID).groupBy(
        "id_area_protegida", F.year("fecha").alias("anio")).agg(
        F.count(F.lit(1)).alias("n_avistamientos"), F.count_distinct("id_especie").alias("n_especies"))
    size = (areas.where(F.col("id_area_protegida") != NO_AREA_ID).groupBy("id_area_protegida")
            .agg(F.max(F.when(F.col("superficie_ha") > 0, F.col("superficie_ha"))).alias("superficie_ha")))
    out = per.join(size, "id_area_protegida", "left")
    rate = F.col("n_avistamientos").cast("double") * 1000.0 / F.col("superficie_ha").cast("double")
    return out.select("id_area_protegida", "anio", "n_avistamientos", "n_especies", "superficie_ha",
                      rate.alias("avistamientos_por_1000_ha"))


def name_repair_suggestions(clean: DataFrame, census_clean: DataFrame, catalog: DataFrame, provinces: DataFrame) -> DataFrame:
    """The nearest valid names for species and province names that match nothing, with the rows each would repair."""
    parts = []
    for campo, seen, valid in (("especie", [clean.select("nombre_cientifico"), census_clean.select("nombre_cientifico")],
                                catalog.select(F.col("nombre_cientifico").alias("name"))),
                               ("provincia", [clean.select("provincia_raw"), census_clean.select("provincia")],
                                provinces.select(F.col("nombre").alias("name")))):
        found = seen[0].union(seen[1]).toDF("value").groupBy(norm("value").alias("value")).agg(F.count("*").alias("n_filas"))
        known = valid.select(norm("name").alias("value")).where(F.col("value").isNotNull()).distinct()
        missed = materialize(found.where("value <> ''").join(sized_broadcast(known), "value", "left_anti"))
        parts.append(nearest_names(missed.select("value"), valid).join(missed, "value").select(
            F.lit(campo).alias("campo"), F.col("value").alias("valor"), F.col("name").alias("sugerencia"),
            F.col("distance").alias("distancia"), "n_filas"))
    return parts[0].unionByName(parts[1])


def sighting_drift(stored: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Sightings that a full refresh would add, remove or change, and in which columns."""
    kind = F.when(F.col("old").isNull(), "falta").when(F.col("new").isNull(), "sobra").otherwise("cambiada")
    return table_differences(stored, refreshed, "id_avistamiento").select(
        "id_avistamiento", kind.alias("diferencia"), F.array_join("changed", ",").alias("columnas"),
        F.when(F.col("new").isNull(), F.col("old.fecha")).otherwise(F.col("new.fecha")).alias("fecha"))


def species_status_changes(history: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every change of a species' global or national status, and whether its risk rose or fell."""
    versions = Window.partitionBy("nombre_cientifico").orderBy("valid_from")
    scopes = {"iucn": "id_estado_iucn", "espana": "id_estado_espana"}
    seen = history.select("nombre_cientifico", F.col("valid_from").alias("cambiado_en"), F.row_number().over(versions).alias("version"), *[
        F.struct(F.lit(scope).alias("ambito"), F.lag(c).over(versions).alias("anterior"), F.col(c).alias("nuevo")).alias(scope)
        for scope, c in scopes.items()])
    changes = (seen.select("nombre_cientifico", "cambiado_en", "version", F.explode(F.array(*scopes)).alias("v"))
               .select("nombre_cientifico", "cambiado_en", "version", "v.*")
               .where((F.col("version") > 1) & ~F.col("nuevo").eqNullSafe(F.col("anterior"))))
    for when in ("anterior", "nuevo"):
        changes = lookup_key(changes, statuses, when, "id_estado", {f"estado_{when}": "codigo", f"riesgo_{when}": "nivel_riesgo"})
    # A level of 0 means that the status is not ranked.
    before, now = (F.when(F.col(c) > 0, F.col(c)) for c in ("riesgo_anterior", "riesgo_nuevo"))
    way = F.when(now > before, "sube").when(now < before, "baja").when(now == before, "igual").otherwise("sin_comparar")
    return changes.select("nombre_cientifico", "ambito", "cambiado_en", "estado_anterior", "estado_nuevo", way.alias("sentido"))
