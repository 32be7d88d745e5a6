"""The declared checks of the model, by table.

Severity is 'error' unless marked 'warn': a missing match that is valid
data (an uncatalogued species, an unknown province) only warns.
"""

from __future__ import annotations

from sightline.operators.quality import Check

W = "warn"

# Conservation status codes, threat type names and the time-band, season and
# trend labels accepted by the checks.
STATUS_CODES = ("LC", "NT", "VU", "EN", "CR", "EX", "NE", "EEI")
THREAT_NAMES = ("Pérdida de hábitat", "Caza/Furtivismo", "Atropellos", "Especies invasoras",
                "Pesticidas/Contaminación", "Cambio climático")
CITES_VALUES = ("I", "II", "III", "–")
CLASS_VALUES = ("Mammalia", "Aves")
SEASONS = ("Invierno", "Primavera", "Verano", "Otoño")
BANDS = ("Dia", "Tarde", "Noche")
TRENDS = ("alza", "baja", "estable", "sin_referencia")


def _nn(t: str, *cols: str, sev: str = "error") -> list[Check]:
    return [Check(t, "not_null", c, sev) for c in cols]


def _uq(t: str, *cols: str, sev: str = "error") -> list[Check]:
    return [Check(t, "unique", c, sev) for c in cols]


def _av(t: str, c: str, values, sev: str = "error") -> list[Check]:
    return [Check(t, "accepted_values", c, sev, tuple(values))]


def _rel(t: str, c: str, parent: str, pc: str, sev: str = "error") -> list[Check]:
    return [Check(t, "relationships", c, sev, parent=parent, parent_column=pc)]


SOURCE_CHECKS: list[Check] = (
    _uq("areas", "id_area") + _nn("areas", "id_area", "nombre", "es_lic", "es_zepa", "es_parque_nacional")
    + _uq("observaciones", "id", sev=W) + _nn("observaciones", "id", "observed_on")
    + _uq("catalogo", "nombre_cientifico")
    + _nn("catalogo", "nombre_cientifico", "nombre_comun_es", "clase", "familia", "estado_iucn", "endemismo")
    + _av("catalogo", "clase", CLASS_VALUES)
    + _nn("censos", "especie_nombre_cientifico", "anio_censo", "provincia", "ccaa", "entidad_responsable")
)

SEED_CHECKS: list[Check] = (
    _uq("provincia_ccaa", "id_provincia", "nombre") + _nn("provincia_ccaa", "id_provincia", "nombre", "ccaa")
    + _uq("estado_conservacion", "id_estado", "codigo")
    + _nn("estado_conservacion", "id_estado", "codigo", "descripcion", "nivel_riesgo")
    + _av("estado_conservacion", "codigo", STATUS_CODES)
    + _uq("tipo_amenaza", "id_tipo_amenaza", "nombre")
    + _nn("tipo_amenaza", "id_tipo_amenaza", "nombre", "descripcion")
    + _av("tipo_amenaza", "nombre", THREAT_NAMES)
)

CLEANING_CHECKS: list[Check] = (
    _uq("clean_sightings", "id_avistamiento")
    + _nn("clean_sightings", "id_avistamiento", "fecha", "latitud", "longitud", "nombre_cientifico",
          "nombre_clase", "verificado")
    + [Check("clean_sightings", "valid_coordinates", "latitud,longitud")]
    + _uq("clean_areas", "id_area_protegida")
    + _nn("clean_areas", "id_area_protegida", "nombre", "es_lic", "es_zepa", "es_parque_nacional",
          "lat_min", "lat_max", "lon_min", "lon_max")
    + [Check("clean_areas", "positive_values", "superficie_ha")]
    + _uq("clean_catalog", "nombre_cientifico")
    + _nn("clean_catalog", "nombre_cientifico", "nombre_comun_es", "nombre_clase", "nombre_familia",
          "estado_iucn", "estado_espana", "endemismo", "cites_apendice")
    + _av("clean_catalog", "estado_iucn", STATUS_CODES) + _av("clean_catalog", "estado_espana", STATUS_CODES)
    + _av("clean_catalog", "cites_apendice", CITES_VALUES)
    + _nn("clean_census", "nombre_cientifico", "provincia", "ccaa", "entidad_responsable", "anio")
    + _rel("clean_census", "nombre_cientifico", "clean_catalog", "nombre_cientifico", W)
    + [Check("clean_census", "positive_values", "n_individuos_estimados", W)]
)

MODEL_CHECKS: list[Check] = (
    _uq("migration_types", "id_tipo_migracion", "nombre") + _nn("migration_types", "id_tipo_migracion", "nombre")
    + _uq("threat_types", "id_tipo_amenaza", "nombre")
    + _nn("threat_types", "id_tipo_amenaza", "nombre", "descripcion")
    + _uq("conservation_statuses", "id_estado")
    + _nn("conservation_statuses", "id_estado", "codigo", "descripcion", "nivel_riesgo")
    + _uq("cites_appendices", "id_cites", "apendice") + _nn("cites_appendices", "id_cites", "apendice", "descripcion")
    + _uq("organisations", "id_entidad", "nombre") + _nn("organisations", "id_entidad", "nombre")
    + _uq("taxon_classes", "id_clase", "nombre_clase") + _nn("taxon_classes", "id_clase", "nombre_clase")
    + _uq("taxon_families", "id_familia") + _nn("taxon_families", "id_familia", "nombre_familia")
    + _rel("taxon_families", "id_clase", "taxon_classes", "id_clase")
    + _uq("species", "id_especie", "nombre_cientifico") + _nn("species", "id_especie", "nombre_cientifico", "endemismo")
    + _rel("species", "id_familia", "taxon_families", "id_familia")
    + _rel("species", "id_estado_iucn", "conservation_statuses", "id_estado")
    + _rel("species", "id_estado_espana", "conservation_statuses", "id_estado")
    + _rel("species", "id_tipo_migracion", "migration_types", "id_tipo_migracion", W)
    + _rel("species", "id_cites", "cites_appendices", "id_cites")
    + _nn("species_threats", "id_especie", "id_tipo_amenaza")
    + _rel("species_threats", "id_especie", "species", "id_especie")
    + _rel("species_threats", "id_tipo_amenaza", "threat_types", "id_tipo_amenaza")
    + _uq("regions", "id_ccaa", "nombre") + _nn("regions", "id_ccaa", "nombre")
    + _uq("provinces", "id_provincia", "nombre") + _nn("provinces", "id_provincia", "nombre")
    + _rel("provinces", "id_ccaa", "regions", "id_ccaa")
    + _uq("protected_areas", "id_area_protegida") + _nn("protected_areas", "id_area_protegida", "nombre")
    + _rel("protected_areas", "id_provincia", "provinces", "id_provincia")
    + _rel("protected_areas", "id_entidad", "organisations", "id_entidad")
    + _nn("locations", "latitud", "longitud")
    + _rel("locations", "id_provincia", "provinces", "id_provincia", W)
    + _uq("sightings", "id_avistamiento")
    + _nn("sightings", "id_avistamiento", "fecha", "id_localizacion", "verificado", "es_catalogada")
    + _rel("sightings", "id_especie", "species", "id_especie", W)
    + _uq("population_census", "id_censo") + _nn("population_census", "id_censo", "anio")
    + _rel("population_census", "id_especie", "species", "id_especie", W)
    + _rel("population_census", "id_provincia", "provinces", "id_provincia", W)
    + _rel("population_census", "id_entidad", "organisations", "id_entidad")
)

HISTORY_CHECKS: list[Check] = (
    _uq("species_history", "scd_id")
    + _nn("species_history", "scd_id", "valid_from", "updated_at", "id_especie", "nombre_cientifico", "endemismo")
    + _rel("species_history", "id_estado_iucn", "conservation_statuses", "id_estado", W)
    + _rel("species_history", "id_estado_espana", "conservation_statuses", "id_estado", W)
    + _rel("species_history", "id_cites", "cites_appendices", "id_cites", W)
)

MART_CHECKS: list[Check] = (
    _nn("dim_protected_area", "id_area_protegida", "nombre")
    + _nn("dim_species", "id_especie", "nombre_cientifico", "endemismo", "es_migratoria")
    + _uq("dim_date", "fecha") + _nn("dim_date", "fecha", "estacion") + _av("dim_date", "estacion", SEASONS)
    + _nn("dim_place", "id_provincia", "provincia", "ccaa")
    + _nn("dim_region", "id_ccaa", "ccaa")
    + _nn("dim_census_species", "endemismo", "es_migratoria")
    + _uq("fact_sightings", "id_avistamiento")
    + _nn("fact_sightings", "id_avistamiento", "verificado", "dentro_area_protegida")
    + _av("fact_sightings", "franja_horaria", BANDS)
    + _uq("fact_annual_census", "id_censo") + _nn("fact_annual_census", "id_censo", "anio")
    + _av("fact_annual_census", "tendencia", TRENDS)
    + _nn("fact_diversity", "id_ccaa", "anio")
)

ALL_CHECKS: list[Check] = (SOURCE_CHECKS + SEED_CHECKS + CLEANING_CHECKS + MODEL_CHECKS
                           + HISTORY_CHECKS + MART_CHECKS)
