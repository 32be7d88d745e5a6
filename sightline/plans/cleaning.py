"""Cleaning of the four landed sources into typed Silver tables.

Every rule here is a native column expression; the only shuffle is the
deduplication window of sightings (keyed on the sighting id) and of the
catalogue (keyed on the normalised name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions import dates, numbers, text
from sightline.operators.basic import filter_year_range
from sightline.operators.dedup import keep_first, rank_within

# Classes kept from the sightings feed, compared upper-trimmed.
TARGET_CLASSES = ("MAMMALIA", "AVES")
# Countries kept from the sightings feed, compared upper-trimmed.
TARGET_COUNTRIES = ("SPAIN", "ESPAÑA", "GIBRALTAR")
# Canonical managing-body names in the areas source (upper-trimmed spelling -> name).
AREA_BODY_ALIASES = {"MITECO": "MITECO", "SEO/BIRDLIFE": "SEO/BirdLife"}
# Canonical organisation names in the census source (upper-trimmed spelling -> name).
CENSUS_BODY_ALIASES = {"SEO/BIRDLIFE": "SEO/BirdLife", "SEO / BIRDLIFE": "SEO/BirdLife",
                       "MITECO": "MITECO", "FEDENCA": "FEDENCA"}
# Region names repaired in census rows (case-sensitive substring -> accented form).
REGION_REPAIRS = [("Andalucia", "Andalucía"), ("Castilla y Leon", "Castilla y León"),
                  ("Cataluna", "Cataluña"), ("Aragon", "Aragón")]
# First census year kept.
MIN_CENSUS_YEAR = 2018

SIGHTING_TIEBREAK = ["observed_on", "scientific_name", "taxon_family_name", "iconic_taxon_name",
                     "latitude", "longitude", "place_county_name", "place_country_name",
                     "verificado", "positional_accuracy"]
SIGHTING_COLUMNS = ["id_avistamiento", "fecha", "hora_utc", "nombre_cientifico", "nombre_clase",
                    "nombre_familia", "latitud", "longitud", "provincia_raw", "verificado",
                    "precision_gps_m"]


def sighting_rule_failures() -> list[tuple[str, Column]]:
    """The row filters in order, each as (reason, failing condition)."""
    cls = F.upper(F.trim(F.col("iconic_taxon_name")))
    country = F.upper(F.trim(F.col("place_country_name")))
    return [
        ("clase", cls.isNull() | ~cls.isin(*TARGET_CLASSES)),
        ("coordenadas", F.col("latitude").isNull() | F.col("longitude").isNull()),
        ("pais", country.isNull() | ~country.isin(*TARGET_COUNTRIES)),
    ]


def sighting_passes() -> Column:
    cond = None
    for _, fail in sighting_rule_failures():
        cond = ~fail if cond is None else cond & ~fail
    return cond


def sighting_order() -> list[Column]:
    """Latest observation time first (NULL last), then latest landing, then the
    smallest remaining raw columns in table order: a total order per id."""
    return ([F.col("time_observed_at").desc_nulls_last(), F.col("ingested_at").desc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in SIGHTING_TIEBREAK])


def kept_sighting_rows(raw: DataFrame, deal: list[str] | None = None) -> DataFrame:
    """The raw rows that survive filtering and deduplication (one per id).

    Filtering comes first, so an older valid copy beats a newer filtered one.
    ``deal`` names columns that follow from the id, to deal the rows by. The texts that only
    choose between copies landed at once are one text in that shuffle, which is far smaller than many.
    """
    rows = raw.where(sighting_passes())
    if not deal:
        return keep_first(rows, ["id"], sighting_order())
    rest = [c for c in rows.columns if c not in SIGHTING_TIEBREAK]
    packed = rows.select(*rest, F.to_json(F.array(*SIGHTING_TIEBREAK)).alias("__texts")).repartition(*deal)
    texts = packed.withColumn("__texts", F.from_json("__texts", "array<string>"))
    rows = texts.select(*rest, *[F.col("__texts")[i].alias(c) for i, c in enumerate(SIGHTING_TIEBREAK)])
    return rank_within(rows, [*deal, "id"], sighting_order()).where("__rn = 1").drop("__rn")


def kept_sighting_dates(raw: DataFrame) -> DataFrame:
    """``fecha`` and ``ingested_at`` of the rows that ``kept_sighting_rows`` gives.

    The order of an id's rows starts with the columns that these follow from. What comes
    after only chooses between rows that agree in them, so it is neither shuffled nor sorted.
    """
    columns = ["time_observed_at", "ingested_at", "observed_on"]
    rows = raw.where(sighting_passes()).select("id", *columns)
    return keep_first(rows, ["id"], sighting_order()[:len(columns)]).select(sighting_date().alias("fecha"), "ingested_at")


def sighting_date() -> Column:
    """The date of a raw sighting row, from its time or else its day."""
    return dates.parse_date_multi(F.to_date(dates.parse_utc_timestamp("time_observed_at")), "observed_on")


def type_sightings(kept: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Typed projection of raw sighting rows."""
    ts = dates.parse_utc_timestamp("time_observed_at")
    return kept.select(
        F.col("id").alias("id_avistamiento"),
        sighting_date().alias("fecha"),
        dates.time_text(ts).alias("hora_utc"),
        text.clean_text("scientific_name").alias("nombre_cientifico"),
        text.clean_text("iconic_taxon_name", "upper").alias("nombre_clase"),
        text.clean_text("taxon_family_name").alias("nombre_familia"),
        numbers.parse_decimal_comma("latitude").alias("latitud"),
        numbers.parse_decimal_comma("longitude").alias("longitud"),
        text.clean_text("place_county_name").alias("provincia_raw"),
        numbers.parse_boolean("verificado", False).alias("verificado"),
        numbers.extract_number("positional_accuracy").alias("precision_gps_m"),
        *(extra or []))


def clean_sightings(raw: DataFrame, deal: list[str] | None = None) -> DataFrame:
    """One typed row per sighting id (see ``kept_sighting_rows``)."""
    return type_sightings(kept_sighting_rows(raw, deal))


def rejected_sightings(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning drops, with the first rule it failed.

    Rows that fail a filter, and passing rows ranked below first within their
    id, are quarantined, so together with ``clean_sightings`` every landed row
    is accounted for exactly once. Only passing rows are sorted.
    """
    repeated = rank_within(raw.where(sighting_passes()), ["id"], sighting_order(), "__rn").where("__rn > 1")
    reason = None
    for name, fail in sighting_rule_failures():
        reason = F.when(fail, F.lit(name)) if reason is None else reason.when(fail, F.lit(name))
    failed = raw.select("id", "ingested_at", reason.alias("motivo")).where(F.col("motivo").isNotNull())
    return failed.unionByName(repeated.select("id", "ingested_at", F.lit("duplicado").alias("motivo")))


def clean_areas(raw: DataFrame) -> DataFrame:
    """Typed protected areas, one row per source row (nothing dropped)."""
    num = numbers.parse_decimal_comma
    return raw.select(
        F.col("id_area").alias("id_area_protegida"),
        text.clean_text("nombre").alias("nombre"),
        "es_lic", "es_zepa", "es_parque_nacional",
        text.clean_text("provincia").alias("provincia"),
        text.clean_text("ccaa").alias("ccaa"),
        num("lat_min").alias("lat_min"), num("lat_max").alias("lat_max"),
        num("lon_min").alias("lon_min"), num("lon_max").alias("lon_max"),
        numbers.round_half_up(num("superficie_ha")).alias("superficie_ha"),
        numbers.parse_rounded_int("anio_declaracion").alias("anio_declaracion"),
        text.canonical_name("entidad_gestora", AREA_BODY_ALIASES).alias("entidad_gestora"),
        text.clean_text("codigo_red_natura").alias("codigo_red_natura"))


CATALOG_TIEBREAK = ["nombre_comun_es", "nombre_comun_en", "clase", "familia", "estado_iucn",
                    "estado_espana", "endemismo", "cites_apendice", "tipo_migracion", "amenaza"]


def clean_catalog(raw: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One standardised row per species name, ignoring case and outer spaces.

    The kept row has the smallest raw name in code-point order (a leading
    space first, capitals before lower case). ``by`` adds grouping columns,
    such as a delivery id, that are carried through.
    """
    by = list(by or [])
    order = [F.col("nombre_cientifico").asc_nulls_last()] + \
            [F.col(c).asc_nulls_last() for c in CATALOG_TIEBREAK]
    kept = keep_first(raw, by + [text.norm("nombre_cientifico")], order)
    return kept.select(
        *by,
        text.clean_text("nombre_cientifico").alias("nombre_cientifico"),
        text.title_case("nombre_comun_es").alias("nombre_comun_es"),
        text.clean_text("nombre_comun_en").alias("nombre_comun_en"),
        text.clean_text("clase").alias("nombre_clase"),
        text.clean_text("familia").alias("nombre_familia"),
        text.clean_code("estado_iucn").alias("estado_iucn"),
        F.upper(text.blank_to_default("estado_espana", "NE")).alias("estado_espana"),
        numbers.parse_boolean("endemismo", False).alias("endemismo"),
        text.blank_to_default("tipo_migracion", None).alias("tipo_migracion"),
        text.unify_missing("cites_apendice").alias("cites_apendice"),
        F.col("amenaza").alias("amenaza_raw"))


def clean_census(raw: DataFrame, as_of: str = "2026-12-31",
                 min_year: int = MIN_CENSUS_YEAR) -> DataFrame:
    """Typed census rows from ``min_year`` to the year of ``as_of``, not deduplicated.

    A non-numeric year fails the job; populations of 0 or below become NULL.
    """
    anio = numbers.parse_rounded_int("anio_censo", strict=True)
    typed = raw.select(
        text.clean_text("especie_nombre_cientifico").alias("nombre_cientifico"),
        text.clean_text("provincia").alias("provincia"),
        text.replace_many("ccaa", REGION_REPAIRS).alias("ccaa"),
        text.canonical_name("entidad_responsable", CENSUS_BODY_ALIASES).alias("entidad_responsable"),
        anio.alias("anio"),
        numbers.null_non_positive("n_individuos_estimados").alias("n_individuos_estimados"),
        F.col("n_parejas_reproductoras"))
    return filter_year_range(typed, "anio", min_year, as_of)
