"""Result SQL (DuckDB dialect) for the queries whose output SQL can state.

The source tables are expected as views under their own names. Each model
table is a named CTE below; ``ORACLES`` assembles, per query, the CTEs it
needs (in dependency order) followed by its final SELECT. The statements
are written from the table definitions, independently of the Spark code, so
that comparing the two checks both.
"""

from __future__ import annotations

import re

# Model tables as CTE bodies, keyed by name. Dependencies are found from the
# names they mention.
CTES: dict[str, str] = {}

CTES["clean_sightings_kept"] = r"""
SELECT * FROM (
  SELECT o.*, row_number() OVER (PARTITION BY id ORDER BY
      time_observed_at DESC NULLS LAST, ingested_at DESC NULLS LAST,
      observed_on ASC NULLS LAST, scientific_name ASC NULLS LAST, taxon_family_name ASC NULLS LAST,
      iconic_taxon_name ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST,
      place_county_name ASC NULLS LAST, place_country_name ASC NULLS LAST,
      verificado ASC NULLS LAST, positional_accuracy ASC NULLS LAST) AS rn
  FROM observaciones o
  WHERE upper(trim(iconic_taxon_name)) IN ('MAMMALIA', 'AVES')
    AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND upper(trim(place_country_name)) IN ('SPAIN', 'ESPAÑA', 'GIBRALTAR')
) WHERE rn = 1
"""

CTES["clean_sightings_typed"] = r"""
SELECT k.*,
  try_strptime(trim(replace(time_observed_at, ' UTC', '')), '%Y-%m-%d %H:%M:%S') AS ts
FROM clean_sightings_kept k
"""

CTES["clean_sightings"] = r"""
SELECT id AS id_avistamiento,
  coalesce(CAST(ts AS DATE),
    CASE WHEN observed_on LIKE '__/__/____' THEN CAST(try_strptime(observed_on, '%d/%m/%Y') AS DATE)
         WHEN observed_on LIKE '____/__/__' THEN CAST(try_strptime(observed_on, '%Y/%m/%d') AS DATE)
         ELSE CAST(try_strptime(observed_on, '%Y-%m-%d') AS DATE) END) AS fecha,
  strftime(ts, '%H:%M:%S') AS hora_utc,
  trim(scientific_name) AS nombre_cientifico,
  upper(trim(iconic_taxon_name)) AS nombre_clase,
  trim(taxon_family_name) AS nombre_familia,
  try_cast(replace(latitude, ',', '.') AS DOUBLE) AS latitud,
  try_cast(replace(longitude, ',', '.') AS DOUBLE) AS longitud,
  trim(place_county_name) AS provincia_raw,
  coalesce(CASE WHEN lower(trim(verificado)) IN ('true', 't', 'yes', 'on', '1') THEN true
                WHEN lower(trim(verificado)) IN ('false', 'f', 'no', 'off', '0') THEN false END,
           false) AS verificado,
  CAST(round(try_cast(nullif(regexp_extract(positional_accuracy, '[0-9]+([.][0-9]+)?', 0), '')
                      AS DOUBLE)) AS BIGINT) AS precision_gps_m
FROM clean_sightings_typed
"""

CTES["clean_areas"] = r"""
SELECT id_area AS id_area_protegida, trim(nombre) AS nombre, es_lic, es_zepa, es_parque_nacional,
  trim(provincia) AS provincia, trim(ccaa) AS ccaa,
  try_cast(replace(lat_min, ',', '.') AS DOUBLE) AS lat_min,
  try_cast(replace(lat_max, ',', '.') AS DOUBLE) AS lat_max,
  try_cast(replace(lon_min, ',', '.') AS DOUBLE) AS lon_min,
  try_cast(replace(lon_max, ',', '.') AS DOUBLE) AS lon_max,
  CAST(round(try_cast(replace(superficie_ha, ',', '.') AS DOUBLE)) AS BIGINT) AS superficie_ha,
  CAST(round(try_cast(anio_declaracion AS DOUBLE)) AS INTEGER) AS anio_declaracion,
  CASE WHEN upper(trim(entidad_gestora)) = 'MITECO' THEN 'MITECO'
       WHEN upper(trim(entidad_gestora)) = 'SEO/BIRDLIFE' THEN 'SEO/BirdLife'
       ELSE trim(entidad_gestora) END AS entidad_gestora,
  trim(codigo_red_natura) AS codigo_red_natura
FROM areas
"""

CTES["clean_catalog"] = r"""
SELECT trim(nombre_cientifico) AS nombre_cientifico,
  CASE WHEN nombre_comun_es IS NULL THEN NULL ELSE
    array_to_string(list_transform(range(1, length(lower(trim(nombre_comun_es))) + 1),
      lambda i: CASE WHEN i = 1 OR substr(lower(trim(nombre_comun_es)), i - 1, 1) IN (' ', '(', '-')
                THEN upper(substr(lower(trim(nombre_comun_es)), i, 1))
                ELSE substr(lower(trim(nombre_comun_es)), i, 1) END), '') END AS nombre_comun_es,
  trim(nombre_comun_en) AS nombre_comun_en,
  trim(clase) AS nombre_clase,
  trim(familia) AS nombre_familia,
  upper(replace(replace(estado_iucn, '.', ''), ' ', '')) AS estado_iucn,
  upper(CASE WHEN estado_espana IS NULL OR trim(estado_espana) = '' THEN 'NE' ELSE trim(estado_espana) END)
    AS estado_espana,
  coalesce(CASE WHEN lower(trim(endemismo)) IN ('true', 't', 'yes', 'on', '1') THEN true
                WHEN lower(trim(endemismo)) IN ('false', 'f', 'no', 'off', '0') THEN false END,
           false) AS endemismo,
  nullif(trim(tipo_migracion), '') AS tipo_migracion,
  CASE WHEN cites_apendice IS NULL OR trim(cites_apendice) IN ('', '-', '–')
            OR upper(trim(cites_apendice)) = 'N/A' THEN '–' ELSE trim(cites_apendice) END AS cites_apendice,
  amenaza AS amenaza_raw
FROM (
  SELECT c.*, row_number() OVER (PARTITION BY lower(trim(nombre_cientifico)) ORDER BY
    nombre_cientifico ASC NULLS LAST, nombre_comun_es ASC NULLS LAST, nombre_comun_en ASC NULLS LAST,
    clase ASC NULLS LAST, familia ASC NULLS LAST, estado_iucn ASC NULLS LAST, estado_espana ASC NULLS LAST,
    endemismo ASC NULLS LAST, cites_apendice ASC NULLS LAST, tipo_migracion ASC NULLS LAST,
    amenaza ASC NULLS LAST) AS rn
  FROM catalogo c
) WHERE rn = 1
"""

CTES["clean_census"] = r"""
SELECT * FROM (
  SELECT trim(especie_nombre_cientifico) AS nombre_cientifico, trim(provincia) AS provincia,
    trim(replace(replace(replace(replace(ccaa, 'Andalucia', 'Andalucía'), 'Castilla y Leon', 'Castilla y León'),
         'Cataluna', 'Cataluña'), 'Aragon', 'Aragón')) AS ccaa,
    CASE WHEN upper(trim(entidad_responsable)) IN ('SEO/BIRDLIFE', 'SEO / BIRDLIFE') THEN 'SEO/BirdLife'
         WHEN upper(trim(entidad_responsable)) = 'MITECO' THEN 'MITECO'
         WHEN upper(trim(entidad_responsable)) = 'FEDENCA' THEN 'FEDENCA'
         ELSE trim(entidad_responsable) END AS entidad_responsable,
    CAST(round(CAST(anio_censo AS DOUBLE)) AS INTEGER) AS anio,
    CASE WHEN n_individuos_estimados > 0 THEN n_individuos_estimados END AS n_individuos_estimados,
    n_parejas_reproductoras
  FROM censos
) WHERE anio BETWEEN 2018 AND 2026
"""

CTES["regions"] = r"""
SELECT md5(nombre) AS id_ccaa, nombre FROM (
  SELECT DISTINCT trim(ccaa) AS nombre FROM provincia_ccaa WHERE trim(ccaa) IS NOT NULL)
"""

CTES["provinces"] = r"""
SELECT p.id_provincia, trim(p.nombre) AS nombre, r.id_ccaa
FROM provincia_ccaa p LEFT JOIN regions r ON lower(trim(p.ccaa)) = lower(trim(r.nombre))
"""

CTES["conservation_statuses"] = r"""
SELECT id_estado, codigo, descripcion, nivel_riesgo FROM estado_conservacion
"""

CTES["threat_types"] = r"""
SELECT id_tipo_amenaza, trim(nombre) AS nombre, trim(descripcion) AS descripcion FROM tipo_amenaza
"""

CTES["taxon_classes"] = r"""
SELECT md5(nombre_clase) AS id_clase, nombre_clase
FROM (SELECT DISTINCT nombre_clase FROM clean_catalog WHERE nombre_clase IS NOT NULL)
"""

CTES["taxon_families"] = r"""
SELECT md5(coalesce(f.nombre_familia, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(f.nombre_clase, '_dbt_utils_surrogate_key_null_')) AS id_familia,
       f.nombre_familia, c.id_clase
FROM (SELECT DISTINCT nombre_familia, nombre_clase FROM clean_catalog WHERE nombre_familia IS NOT NULL) f
LEFT JOIN taxon_classes c ON lower(trim(f.nombre_clase)) = lower(trim(c.nombre_clase))
"""

CTES["migration_types"] = r"""
SELECT md5(tipo_migracion) AS id_tipo_migracion, tipo_migracion AS nombre
FROM (SELECT DISTINCT tipo_migracion FROM clean_catalog WHERE tipo_migracion IS NOT NULL)
"""

CTES["cites_appendices"] = r"""
SELECT CASE apendice WHEN 'I' THEN 1 WHEN 'II' THEN 2 WHEN 'III' THEN 3 WHEN '–' THEN 4 END AS id_cites,
  apendice,
  CASE apendice WHEN 'I' THEN 'Comercio prohibido totalmente' WHEN 'II' THEN 'Comercio permitido con permisos'
    WHEN 'III' THEN 'Protección en países específicos' WHEN '–' THEN 'Sin regulación CITES'
    ELSE 'Desconocido' END AS descripcion
FROM (SELECT DISTINCT cites_apendice AS apendice FROM clean_catalog WHERE cites_apendice IS NOT NULL)
"""

CTES["organisations"] = r"""
SELECT md5(nombre) AS id_entidad, nombre FROM (
  SELECT trim(entidad_gestora) AS nombre FROM clean_areas WHERE trim(entidad_gestora) IS NOT NULL
  UNION
  SELECT trim(entidad_responsable) FROM clean_census WHERE trim(entidad_responsable) IS NOT NULL)
"""

CTES["species"] = r"""
SELECT md5(c.nombre_cientifico) AS id_especie, c.nombre_cientifico, c.nombre_comun_es, c.nombre_comun_en,
  f.id_familia, si.id_estado AS id_estado_iucn, se.id_estado AS id_estado_espana, c.endemismo,
  m.id_tipo_migracion, ct.id_cites, c.amenaza_raw
FROM clean_catalog c
LEFT JOIN taxon_families f ON lower(trim(c.nombre_familia)) = lower(trim(f.nombre_familia))
LEFT JOIN conservation_statuses si ON c.estado_iucn = si.codigo
LEFT JOIN conservation_statuses se ON c.estado_espana = se.codigo
LEFT JOIN migration_types m ON lower(trim(c.tipo_migracion)) = lower(trim(m.nombre))
LEFT JOIN cites_appendices ct ON c.cites_apendice = ct.apendice
"""

CTES["species_threats"] = r"""
SELECT DISTINCT s.id_especie, t.id_tipo_amenaza
FROM (SELECT id_especie, trim(unnest(string_split(amenaza_raw, '|'))) AS tok
      FROM species WHERE amenaza_raw IS NOT NULL) s
JOIN threat_types t ON lower(trim(s.tok)) = lower(trim(t.nombre))
WHERE s.tok <> ''
"""

CTES["protected_areas"] = r"""
SELECT md5(CAST(a.id_area_protegida AS VARCHAR)) AS id_area_protegida, a.nombre, a.es_lic, a.es_zepa,
  a.es_parque_nacional, p.id_provincia, o.id_entidad, a.lat_min, a.lat_max, a.lon_min, a.lon_max,
  a.superficie_ha, a.anio_declaracion, a.codigo_red_natura
FROM clean_areas a
LEFT JOIN provinces p ON lower(trim(a.provincia)) = lower(trim(p.nombre))
LEFT JOIN organisations o ON lower(trim(a.entidad_gestora)) = lower(trim(o.nombre))
UNION ALL
SELECT 'NO_AREA', 'Sin área protegida', false, false, false, NULL, NULL, NULL, NULL, NULL, NULL,
  NULL, NULL, NULL
"""

CTES["locations"] = r"""
SELECT md5(CAST(s.id_avistamiento AS VARCHAR)) AS id_localizacion, s.id_avistamiento, s.latitud, s.longitud,
  p.id_provincia
FROM clean_sightings s
LEFT JOIN provinces p ON lower(trim(s.provincia_raw)) = lower(trim(p.nombre))
WHERE s.latitud IS NOT NULL AND s.longitud IS NOT NULL
"""

CTES["sightings"] = r"""
SELECT s.id_avistamiento, s.fecha, s.hora_utc, sp.id_especie, l.id_localizacion, s.verificado,
  s.precision_gps_m, sp.id_especie IS NOT NULL AS es_catalogada
FROM clean_sightings s
LEFT JOIN species sp ON lower(trim(s.nombre_cientifico)) = lower(trim(sp.nombre_cientifico))
LEFT JOIN locations l ON s.id_avistamiento = l.id_avistamiento
"""

CTES["population_census"] = r"""
SELECT md5(coalesce(c.nombre_cientifico, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(CAST(c.anio AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(c.provincia, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(c.entidad_responsable, '_dbt_utils_surrogate_key_null_')) AS id_censo,
  sp.id_especie, p.id_provincia, o.id_entidad, c.anio, c.n_individuos_estimados, c.n_parejas_reproductoras
FROM clean_census c
LEFT JOIN species sp ON lower(trim(c.nombre_cientifico)) = lower(trim(sp.nombre_cientifico))
LEFT JOIN provinces p ON lower(trim(c.provincia)) = lower(trim(p.nombre))
LEFT JOIN organisations o ON lower(trim(c.entidad_responsable)) = lower(trim(o.nombre))
"""

CTES["dim_species"] = r"""
SELECT s.id_especie, s.nombre_cientifico, s.nombre_comun_es, s.nombre_comun_en, f.nombre_familia,
  c.nombre_clase, si.codigo AS estado_iucn, se.codigo AS estado_espana, s.endemismo,
  m.nombre IS NOT NULL AS es_migratoria, m.nombre AS tipo_migracion, ct.apendice AS cites_apendice
FROM species s
LEFT JOIN taxon_families f ON s.id_familia = f.id_familia
LEFT JOIN taxon_classes c ON f.id_clase = c.id_clase
LEFT JOIN conservation_statuses si ON s.id_estado_iucn = si.id_estado
LEFT JOIN conservation_statuses se ON s.id_estado_espana = se.id_estado
LEFT JOIN migration_types m ON s.id_tipo_migracion = m.id_tipo_migracion
LEFT JOIN cites_appendices ct ON s.id_cites = ct.id_cites
"""

CTES["area_pairs"] = r"""
SELECT l.id_avistamiento, a.id_area_protegida, a.es_lic, a.es_zepa, a.es_parque_nacional
FROM locations l JOIN protected_areas a
  ON a.id_area_protegida <> 'NO_AREA' AND a.lat_min <= a.lat_max AND a.lon_min <= a.lon_max
 AND l.latitud BETWEEN a.lat_min AND a.lat_max AND l.longitud BETWEEN a.lon_min AND a.lon_max
"""

CTES["chosen_area"] = r"""
SELECT * FROM (
  SELECT p.*, row_number() OVER (PARTITION BY id_avistamiento ORDER BY
    CASE WHEN es_parque_nacional THEN 0 WHEN NOT es_parque_nacional THEN 1 ELSE 2 END,
    CASE WHEN es_zepa THEN 0 WHEN NOT es_zepa THEN 1 ELSE 2 END,
    CASE WHEN es_lic THEN 0 WHEN NOT es_lic THEN 1 ELSE 2 END,
    id_area_protegida) AS rn
  FROM area_pairs p) WHERE rn = 1
"""

CTES["fact_sightings"] = r"""
SELECT s.id_avistamiento, s.id_especie, l.id_provincia, coalesce(b.id_area_protegida, 'NO_AREA') AS id_area_protegida,
  s.fecha, s.hora_utc, h.hora_local,
  CASE WHEN h.hora_local BETWEEN 7 AND 14 THEN 'Dia' WHEN h.hora_local BETWEEN 15 AND 20 THEN 'Tarde'
       ELSE 'Noche' END AS franja_horaria,
  l.latitud, l.longitud, s.verificado, s.precision_gps_m,
  CASE WHEN l.id_localizacion IS NULL THEN NULL ELSE coalesce(b.es_lic, false) END AS es_lic,
  CASE WHEN l.id_localizacion IS NULL THEN NULL ELSE coalesce(b.es_zepa, false) END AS es_zepa,
  CASE WHEN l.id_localizacion IS NULL THEN NULL ELSE coalesce(b.es_parque_nacional, false) END
    AS es_parque_nacional,
  b.id_area_protegida IS NOT NULL AS dentro_area_protegida
FROM sightings s
LEFT JOIN locations l ON s.id_localizacion = l.id_localizacion
LEFT JOIN chosen_area b ON s.id_avistamiento = b.id_avistamiento
CROSS JOIN LATERAL (SELECT CAST((CAST(substr(s.hora_utc, 1, 2) AS INTEGER)
    + CASE WHEN month(s.fecha) BETWEEN 4 AND 10 THEN 2 ELSE 1 END) % 24 AS INTEGER) AS hora_local) h
WHERE s.es_catalogada
"""

CTES["census_prev"] = r"""
SELECT pc.*, r.nombre AS ccaa,
  lag(n_individuos_estimados) OVER (PARTITION BY pc.id_especie, pc.id_provincia
    ORDER BY pc.anio, pc.id_censo, pc.n_individuos_estimados NULLS FIRST,
      pc.n_parejas_reproductoras NULLS FIRST) AS prev
FROM population_census pc
LEFT JOIN provinces p ON pc.id_provincia = p.id_provincia
LEFT JOIN regions r ON p.id_ccaa = r.id_ccaa
"""

CTES["fact_annual_census"] = r"""
SELECT id_censo, id_especie, id_provincia, ccaa, anio, n_individuos_estimados, n_parejas_reproductoras,
  n_individuos_estimados - prev AS variacion_vs_anterior,
  CASE WHEN prev IS NULL OR prev = 0 OR n_individuos_estimados IS NULL THEN NULL
       ELSE CAST(round(CAST((n_individuos_estimados - prev) / prev * 100 AS DECIMAL(38, 10)), 2) AS DOUBLE)
  END AS variacion_pct_vs_anterior,
  CASE WHEN prev IS NULL THEN 'sin_referencia' WHEN n_individuos_estimados > prev THEN 'alza'
       WHEN n_individuos_estimados < prev THEN 'baja' ELSE 'estable' END AS tendencia
FROM census_prev
"""

CTES["presence"] = r"""
SELECT p.id_ccaa, year(s.fecha) AS anio, s.id_especie, 1 AS is_s
FROM sightings s JOIN locations l ON s.id_localizacion = l.id_localizacion
JOIN provinces p ON l.id_provincia = p.id_provincia
WHERE s.es_catalogada AND p.id_ccaa IS NOT NULL
UNION ALL
SELECT p.id_ccaa, pc.anio, pc.id_especie, 0
FROM population_census pc JOIN provinces p ON pc.id_provincia = p.id_provincia
WHERE pc.id_especie IS NOT NULL AND p.id_ccaa IS NOT NULL
"""

CTES["species_status"] = r"""
SELECT DISTINCT s.id_especie, st.codigo AS estado_espana
FROM species s LEFT JOIN conservation_statuses st ON s.id_estado_espana = st.id_estado
"""

CTES["fact_diversity"] = r"""
SELECT t.id_ccaa, t.anio, count(DISTINCT t.id_especie) AS n_especies,
  CASE WHEN sum(t.is_s) > 0 THEN sum(t.is_s) END AS n_avistamientos_total,
  ln(count(DISTINCT t.id_especie)) AS shannon_h, 1 - 1.0 / count(DISTINCT t.id_especie) AS simpson_d,
  count(DISTINCT CASE WHEN ss.estado_espana = 'CR' THEN t.id_especie END) AS n_especies_cr,
  count(DISTINCT CASE WHEN ss.estado_espana = 'EN' THEN t.id_especie END) AS n_especies_en,
  count(DISTINCT CASE WHEN ss.estado_espana = 'VU' THEN t.id_especie END) AS n_especies_vu
FROM presence t LEFT JOIN species_status ss ON t.id_especie = ss.id_especie
  AND ss.estado_espana IN ('CR', 'EN', 'VU')
GROUP BY t.id_ccaa, t.anio
"""

CTES["overlap_boxes"] = r"""
SELECT DISTINCT * FROM protected_areas
WHERE id_area_protegida <> 'NO_AREA' AND lat_min <= lat_max AND lon_min <= lon_max
"""

CTES["fact_region"] = r"""
SELECT f.*, p.id_ccaa FROM fact_sightings f JOIN provinces p ON f.id_provincia = p.id_provincia
WHERE p.id_ccaa IS NOT NULL
"""

# Final SELECTs per query.
FINAL: dict[str, str] = {
    "clean_sightings": "SELECT * FROM clean_sightings",
    "clean_areas": "SELECT * FROM clean_areas",
    "clean_catalog": "SELECT * FROM clean_catalog",
    "clean_census": "SELECT * FROM clean_census",
    "regions": "SELECT * FROM regions",
    "provinces": "SELECT * FROM provinces",
    "conservation_statuses": "SELECT * FROM conservation_statuses",
    "threat_types": "SELECT * FROM threat_types",
    "taxon_classes": "SELECT * FROM taxon_classes",
    "taxon_families": "SELECT * FROM taxon_families",
    "migration_types": "SELECT * FROM migration_types",
    "cites_appendices": "SELECT * FROM cites_appendices",
    "organisations": "SELECT * FROM organisations",
    "species": "SELECT * FROM species",
    "species_threats": "SELECT * FROM species_threats",
    "protected_areas": "SELECT * FROM protected_areas",
    "locations": "SELECT * FROM locations",
    "sightings": "SELECT * FROM sightings",
    "stream_sightings_upsert": "SELECT * FROM sightings",
    "population_census": "SELECT * FROM population_census",
    "dim_region": "SELECT id_ccaa, nombre AS ccaa FROM regions",
    "dim_place": """SELECT p.id_provincia, p.nombre AS provincia, r.nombre AS ccaa
        FROM provinces p LEFT JOIN regions r ON p.id_ccaa = r.id_ccaa""",
    "dim_date": """SELECT fecha, year(fecha) AS anio, month(fecha) AS mes,
        CASE WHEN month(fecha) IN (12, 1, 2) THEN 'Invierno' WHEN month(fecha) IN (3, 4, 5) THEN 'Primavera'
             WHEN month(fecha) IN (6, 7, 8) THEN 'Verano' ELSE 'Otoño' END AS estacion,
        CAST(dayofweek(fecha) AS INTEGER) AS dia_semana,
        ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
         'Octubre', 'Noviembre', 'Diciembre'][month(fecha)] AS nombre_mes
        FROM (SELECT DISTINCT fecha FROM sightings WHERE fecha IS NOT NULL)""",
    "dim_protected_area": """SELECT a.id_area_protegida, a.nombre, a.es_lic, a.es_zepa, a.es_parque_nacional,
        p.nombre AS nombre_provincia, r.nombre AS ccaa, o.nombre AS entidad_gestora,
        a.lat_min, a.lat_max, a.lon_min, a.lon_max
        FROM protected_areas a LEFT JOIN provinces p ON a.id_provincia = p.id_provincia
        LEFT JOIN regions r ON p.id_ccaa = r.id_ccaa LEFT JOIN organisations o ON a.id_entidad = o.id_entidad""",
    "dim_species": "SELECT * FROM dim_species",
    "dim_census_species": """SELECT DISTINCT id_especie, nombre_cientifico, nombre_comun_es, nombre_clase,
        nombre_familia, estado_iucn, estado_espana, endemismo, es_migratoria, cites_apendice
        FROM dim_species WHERE id_especie IN (SELECT id_especie FROM population_census)""",
    "fact_sightings": "SELECT * FROM fact_sightings",
    "fact_annual_census": "SELECT * FROM fact_annual_census",
    "fact_diversity": "SELECT * FROM fact_diversity",
    "monitoring_summary": """SELECT franja_horaria, dentro_area_protegida, count(*) AS n_avistamientos,
        count(*) FILTER (WHERE verificado) AS n_verificados, count(DISTINCT id_especie) AS n_especies
        FROM fact_sightings GROUP BY 1, 2""",
    "latest_sightings": """SELECT CAST(row_number() OVER (ORDER BY fecha DESC NULLS LAST, hora_utc DESC NULLS LAST,
          id_avistamiento DESC) AS INTEGER) AS posicion,
        id_avistamiento, fecha, hora_utc, id_especie, id_area_protegida, franja_horaria, verificado
        FROM fact_sightings ORDER BY fecha DESC NULLS LAST, hora_utc DESC NULLS LAST, id_avistamiento DESC
        LIMIT 100""",
    "area_sighting_summary": """SELECT id_area_protegida, year(fecha) AS anio, count(*) AS n_avistamientos,
        count(DISTINCT id_especie) AS n_especies, count(*) FILTER (WHERE verificado) AS n_verificados,
        min(fecha) AS primera_fecha, max(fecha) AS ultima_fecha FROM fact_sightings GROUP BY 1, 2""",
    "threatened_sightings_by_region": """SELECT f.id_ccaa, year(f.fecha) AS anio, d.estado_espana,
        count(*) AS n_avistamientos, count(*) FILTER (WHERE f.dentro_area_protegida) AS n_dentro,
        100.0 * count(*) FILTER (WHERE f.dentro_area_protegida) / count(*) AS pct_dentro
        FROM fact_region f JOIN (SELECT DISTINCT id_especie, estado_espana FROM dim_species) d
          ON f.id_especie = d.id_especie
        WHERE d.estado_espana IN ('CR', 'EN', 'VU') GROUP BY 1, 2, 3""",
    "region_threat_profile": """SELECT p.id_ccaa, b.id_tipo_amenaza, t.nombre, count(DISTINCT p.id_especie) AS n_especies,
        count(DISTINCT CASE WHEN p.id_especie IN (SELECT id_especie FROM species_status
              WHERE estado_espana IN ('CR', 'EN', 'VU')) THEN p.id_especie END) AS n_amenazadas
        FROM (SELECT DISTINCT id_ccaa, id_especie FROM presence) p
        JOIN species_threats b ON p.id_especie = b.id_especie
        JOIN threat_types t ON b.id_tipo_amenaza = t.id_tipo_amenaza
        GROUP BY 1, 2, 3""",
    "sighting_area_pairs": "SELECT id_avistamiento, id_area_protegida FROM area_pairs",
    "area_overlap_pairs": """SELECT a.id_area_protegida AS id_a, c.id_area_protegida AS id_b,
          least(a.lat_max, c.lat_max) - greatest(a.lat_min, c.lat_min) AS solape_lat,
          least(a.lon_max, c.lon_max) - greatest(a.lon_min, c.lon_min) AS solape_lon
        FROM overlap_boxes a JOIN overlap_boxes c ON a.id_area_protegida < c.id_area_protegida
          AND greatest(a.lat_min, c.lat_min) <= least(a.lat_max, c.lat_max)
          AND greatest(a.lon_min, c.lon_min) <= least(a.lon_max, c.lon_max)""",
    "species_protection_share": """SELECT id_especie, count(*) AS n_avistamientos,
        count(*) FILTER (WHERE dentro_area_protegida) AS n_dentro,
        count(*) FILTER (WHERE es_parque_nacional) AS n_parque, count(*) FILTER (WHERE es_zepa) AS n_zepa,
        count(*) FILTER (WHERE es_lic) AS n_lic,
        100.0 * count(*) FILTER (WHERE dentro_area_protegida) / count(*) AS pct_dentro
        FROM fact_sightings GROUP BY 1""",
    "sighting_grid_density": """SELECT CAST(floor(latitud * 10) AS INTEGER) AS celda_lat,
        CAST(floor(longitud * 10) AS INTEGER) AS celda_lon, year(fecha) AS anio, count(*) AS n_avistamientos,
        count(DISTINCT id_especie) AS n_especies, count(*) FILTER (WHERE dentro_area_protegida) AS n_dentro
        FROM fact_sightings WHERE latitud IS NOT NULL AND longitud IS NOT NULL GROUP BY 1, 2, 3""",
    "season_band_counts": """SELECT CASE WHEN month(f.fecha) IN (12, 1, 2) THEN 'Invierno'
          WHEN month(f.fecha) IN (3, 4, 5) THEN 'Primavera' WHEN month(f.fecha) IN (6, 7, 8) THEN 'Verano'
          ELSE 'Otoño' END AS estacion, f.franja_horaria, d.nombre_clase, count(*) AS n_avistamientos,
        count(DISTINCT f.id_especie) AS n_especies, count(*) FILTER (WHERE f.verificado) AS n_verificados
        FROM fact_sightings f LEFT JOIN (SELECT DISTINCT id_especie, nombre_clase FROM dim_species) d
          ON f.id_especie = d.id_especie
        WHERE f.fecha IS NOT NULL GROUP BY 1, 2, 3""",
    "monthly_species_counts": """SELECT id_especie, year(fecha) AS anio, month(fecha) AS mes,
        count(*) AS n_avistamientos, count(DISTINCT id_provincia) AS n_provincias,
        count(DISTINCT CASE WHEN id_area_protegida <> 'NO_AREA' THEN id_area_protegida END) AS n_areas
        FROM fact_sightings WHERE fecha IS NOT NULL GROUP BY 1, 2, 3""",
    "census_coverage": """SELECT id_especie, anio, count(*) AS n_filas, count(DISTINCT id_provincia) AS n_provincias,
        count(DISTINCT id_entidad) AS n_entidades,
        count(*) FILTER (WHERE n_individuos_estimados IS NULL) AS n_sin_poblacion,
        sum(n_individuos_estimados) AS individuos_total
        FROM population_census WHERE id_especie IS NOT NULL GROUP BY 1, 2""",
    "organisation_activity": """SELECT o.id_entidad, o.nombre, c.anio, coalesce(c.n_censos, 0) AS n_censos,
        coalesce(c.n_especies, 0) AS n_especies, coalesce(a.n_areas, 0) AS n_areas
        FROM organisations o
        LEFT JOIN (SELECT id_entidad, anio, count(*) AS n_censos, count(DISTINCT id_especie) AS n_especies
                   FROM population_census GROUP BY 1, 2) c ON o.id_entidad = c.id_entidad
        LEFT JOIN (SELECT id_entidad, count(*) AS n_areas FROM protected_areas GROUP BY 1) a
          ON o.id_entidad = a.id_entidad""",
    "uncatalogued_species": """SELECT lower(trim(c.nombre_cientifico)) AS nombre, count(*) AS n_avistamientos,
        min(c.fecha) AS primera_fecha, max(c.fecha) AS ultima_fecha
        FROM sightings s JOIN clean_sightings c ON s.id_avistamiento = c.id_avistamiento
        WHERE NOT s.es_catalogada GROUP BY 1""",
    "census_lookup_misses": """SELECT campo, valor, count(*) AS n_filas FROM (
        SELECT 'especie' AS campo, nombre_cientifico AS valor FROM clean_census c
          WHERE NOT EXISTS (SELECT 1 FROM species s WHERE lower(trim(s.nombre_cientifico)) = lower(trim(c.nombre_cientifico)))
        UNION ALL
        SELECT 'provincia', provincia FROM clean_census c
          WHERE NOT EXISTS (SELECT 1 FROM provinces p WHERE lower(trim(p.nombre)) = lower(trim(c.provincia)))
        UNION ALL
        SELECT 'entidad', entidad_responsable FROM clean_census c
          WHERE NOT EXISTS (SELECT 1 FROM organisations o WHERE lower(trim(o.nombre)) = lower(trim(c.entidad_responsable)))
        ) GROUP BY 1, 2""",
    "regional_population_totals": """SELECT ccaa, id_especie, anio, sum(n_individuos_estimados) AS individuos,
        sum(n_parejas_reproductoras) AS parejas, count(DISTINCT id_provincia) AS n_provincias, count(*) AS n_filas
        FROM fact_annual_census WHERE id_especie IS NOT NULL AND ccaa IS NOT NULL GROUP BY 1, 2, 3""",
    "landing_delay_report": """SELECT year(c.fecha) AS anio, month(c.fecha) AS mes, count(*) AS n_avistamientos,
        count(*) FILTER (WHERE d > 7) AS n_tardios, max(d) AS retraso_max FROM (
          SELECT c.fecha, (epoch_us(k.ingested_at) - epoch_us(CAST(c.fecha AS TIMESTAMP))) / 86400000000.0 AS d
          FROM clean_sightings c JOIN clean_sightings_kept k ON c.id_avistamiento = k.id
          WHERE c.fecha IS NOT NULL) c GROUP BY 1, 2""",
    "species_trend_summary": """SELECT id_especie, anio,
        count(*) FILTER (WHERE tendencia = 'alza') AS n_alza, count(*) FILTER (WHERE tendencia = 'baja') AS n_baja,
        count(*) FILTER (WHERE tendencia = 'estable') AS n_estable,
        count(*) FILTER (WHERE tendencia = 'sin_referencia') AS n_sin_referencia, count(*) AS n_filas
        FROM fact_annual_census WHERE id_especie IS NOT NULL GROUP BY 1, 2""",
    "census_duplicate_ids": """SELECT id_censo, min(anio) AS anio, sum(c) AS n_filas, count(*) AS n_distintas FROM (
          SELECT id_censo, id_especie, id_provincia, id_entidad, anio, n_individuos_estimados,
            n_parejas_reproductoras, count(*) AS c FROM population_census GROUP BY ALL)
        GROUP BY id_censo HAVING sum(c) > 1""",
    "duplicate_sighting_ids": """SELECT id, sum(c) AS n_filas, count(*) AS n_distintas, min(mn) AS primera_llegada,
          max(mx) AS ultima_llegada FROM (
          SELECT id, observed_on, time_observed_at, scientific_name, taxon_family_name, iconic_taxon_name,
            latitude, longitude, place_county_name, place_country_name, verificado, positional_accuracy,
            ingested_at, count(*) AS c, min(ingested_at) AS mn, max(ingested_at) AS mx
          FROM observaciones GROUP BY ALL) GROUP BY id HAVING sum(c) >= 2""",
    "species_first_records": """SELECT id_ccaa, id_especie, min(fecha) AS primera_fecha, year(min(fecha)) AS anio_primero,
        arg_min(id_avistamiento, (fecha, hora_utc IS NULL, hora_utc, id_avistamiento)) AS id_avistamiento,
        count(*) AS n_avistamientos
        FROM fact_region WHERE fecha IS NOT NULL GROUP BY 1, 2""",
    "abundance_diversity": """SELECT id_ccaa, anio, count(*) AS n_especies, sum(n) AS n_avistamientos_total,
        greatest(0.0, -sum((n / t) * ln(n / t))) AS shannon_h, 1 - sum((n / t) * (n / t)) AS simpson_d
        FROM (SELECT id_ccaa, anio, id_especie, CAST(count(*) AS DOUBLE) AS n,
                CAST(sum(count(*)) OVER (PARTITION BY id_ccaa, anio) AS DOUBLE) AS t
              FROM presence WHERE is_s = 1 GROUP BY 1, 2, 3) GROUP BY 1, 2""",
    "population_forecast": """SELECT id_especie, id_provincia, count(DISTINCT anio) AS n_anios, count(*) AS n_puntos,
        regr_slope(n_individuos_estimados, anio) AS pendiente,
        regr_intercept(n_individuos_estimados, anio) + regr_slope(n_individuos_estimados, anio) * 2027 AS prevision,
        CASE WHEN var_pop(n_individuos_estimados) = 0 THEN NULL ELSE regr_r2(n_individuos_estimados, anio) END AS r2
        FROM fact_annual_census
        WHERE id_especie IS NOT NULL AND id_provincia IS NOT NULL AND n_individuos_estimados IS NOT NULL
        GROUP BY 1, 2 HAVING count(DISTINCT anio) >= 3""",
    "source_freshness": """SELECT 'observaciones' AS tabla, max(ingested_at) AS ultima_carga,
        (epoch_us(TIMESTAMPTZ '2027-01-08 00:00:00+00') - epoch_us(max(ingested_at))) / 3600000000.0 AS horas,
        CASE WHEN max(ingested_at) IS NULL THEN 'error'
             WHEN (epoch_us(TIMESTAMPTZ '2027-01-08 00:00:00+00') - epoch_us(max(ingested_at))) / 3600000000.0 <= 24 THEN 'pass'
             WHEN (epoch_us(TIMESTAMPTZ '2027-01-08 00:00:00+00') - epoch_us(max(ingested_at))) / 3600000000.0 <= 50000 THEN 'warn'
             ELSE 'error' END AS estado
        FROM observaciones""",
    "area_sighting_density": """SELECT f.id_area_protegida, year(f.fecha) AS anio, count(*) AS n_avistamientos,
        count(DISTINCT f.id_especie) AS n_especies, max(a.superficie_ha) AS superficie_ha,
        count(*) * 1000.0 / max(a.superficie_ha) AS avistamientos_por_1000_ha
        FROM fact_sightings f LEFT JOIN (SELECT id_area_protegida,
            max(CASE WHEN superficie_ha > 0 THEN superficie_ha END) AS superficie_ha
            FROM protected_areas GROUP BY 1) a ON f.id_area_protegida = a.id_area_protegida
        WHERE f.id_area_protegida <> 'NO_AREA' GROUP BY 1, 2""",
    "sightings_as_of_landing": None,
    "sightings_incremental_load": None,
}

# Each model-level CTE name appears in the SQL that depends on it.
_NAME = re.compile(r"\b([a-z_]+)\b")


def _deps(sql: str) -> list[str]:
    return [n for n in dict.fromkeys(_NAME.findall(sql)) if n in CTES]


def assemble(final_sql: str, ctes: dict[str, str] | None = None) -> str:
    """The final SELECT preceded by every CTE it needs, dependencies first."""
    ctes = CTES if ctes is None else ctes
    order: list[str] = []

    def visit(name: str, seen: set[str]) -> None:
        if name in order:
            return
        for d in [n for n in dict.fromkeys(_NAME.findall(ctes[name])) if n in ctes and n != name]:
            if d not in seen:
                visit(d, seen | {name})
        order.append(name)

    for n in [n for n in dict.fromkeys(_NAME.findall(final_sql)) if n in ctes]:
        visit(n, set())
    if not order:
        return final_sql
    return "WITH " + ",\n".join(f"{n} AS ({ctes[n]})" for n in order) + "\n" + final_sql


def _kept_with(condition: str) -> dict[str, str]:
    """The CTEs with an extra condition on the landed rows before deduplication."""
    kept = CTES["clean_sightings_kept"].replace(
        "  WHERE upper(trim(iconic_taxon_name))", f"  WHERE {condition}\n    AND upper(trim(iconic_taxon_name))", 1)
    return dict(CTES, clean_sightings_kept=kept)


def _landing_as_of(ts: str) -> dict[str, str]:
    return _kept_with(f"ingested_at <= TIMESTAMPTZ '{ts}+00'")


def _incremental_sql(cutoff: str) -> str:
    """Two runs: a full refresh over rows landed before ``cutoff``, then the
    incremental run over all rows (watermark on the target's latest date)."""
    first = _kept_with(f"ingested_at < TIMESTAMPTZ '{cutoff}+00'")
    run1 = assemble("SELECT * FROM sightings", first)
    run2 = assemble("SELECT * FROM sightings")
    return f"""WITH target AS ({run1}),
    mark AS (SELECT coalesce(max(fecha), DATE '2020-01-01') AS m FROM target),
    everything AS ({run2}),
    batch AS (SELECT e.* FROM everything e, mark WHERE e.fecha >= mark.m)
    SELECT * FROM target WHERE id_avistamiento NOT IN (SELECT id_avistamiento FROM batch)
    UNION ALL SELECT * FROM batch"""


ORACLES: dict[str, str] = {}
for _name, _final in FINAL.items():
    if _final is not None:
        ORACLES[_name] = assemble(_final)
ORACLES["stream_monitoring_counts"] = ORACLES["monitoring_summary"]
ORACLES["sightings_as_of_landing"] = assemble("SELECT * FROM clean_sightings",
                                              _landing_as_of("2024-06-30 00:00:00"))
ORACLES["sightings_incremental_load"] = _incremental_sql("2025-01-01 00:00:00")


REJECTED_SIGHTINGS_SQL = r"""
SELECT id, ingested_at, motivo FROM (
  SELECT id, ingested_at,
    CASE WHEN upper(trim(iconic_taxon_name)) IS NULL
              OR upper(trim(iconic_taxon_name)) NOT IN ('MAMMALIA', 'AVES') THEN 'clase'
         WHEN latitude IS NULL OR longitude IS NULL THEN 'coordenadas'
         WHEN upper(trim(place_country_name)) IS NULL
              OR upper(trim(place_country_name)) NOT IN ('SPAIN', 'ESPAÑA', 'GIBRALTAR') THEN 'pais'
         WHEN rn > 1 THEN 'duplicado' END AS motivo
  FROM (
    SELECT o.*, row_number() OVER (PARTITION BY id, ok ORDER BY
        time_observed_at DESC NULLS LAST, ingested_at DESC NULLS LAST,
        observed_on ASC NULLS LAST, scientific_name ASC NULLS LAST, taxon_family_name ASC NULLS LAST,
        iconic_taxon_name ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST,
        place_county_name ASC NULLS LAST, place_country_name ASC NULLS LAST,
        verificado ASC NULLS LAST, positional_accuracy ASC NULLS LAST) AS rn
    FROM (SELECT *, coalesce(upper(trim(iconic_taxon_name)) IN ('MAMMALIA', 'AVES')
                             AND latitude IS NOT NULL AND longitude IS NOT NULL
                             AND upper(trim(place_country_name)) IN ('SPAIN', 'ESPAÑA', 'GIBRALTAR'),
                             false) AS ok
          FROM observaciones) o))
WHERE motivo IS NOT NULL
"""


def _check_sql(table: str, test: str, column: str, severity: str, values: tuple = ()) -> str:
    """One declared source check as a one-row SELECT (failure count and status)."""
    if test == "not_null":
        fails = f"(SELECT count(*) FROM {table} WHERE {column} IS NULL)"
    elif test == "unique":
        fails = (f"(SELECT count(*) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
                 f"GROUP BY {column} HAVING count(*) > 1))")
    else:
        allowed = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
        fails = (f"(SELECT count(DISTINCT {column}) FROM {table} WHERE {column} IS NOT NULL "
                 f"AND {column} NOT IN ({allowed}))")
    return (f"SELECT '{table}' AS tabla, '{test}' AS prueba, '{column}' AS columna, "
            f"'{severity}' AS severidad, {fails} AS fallos, "
            f"CASE WHEN {fails} = 0 THEN 'pass' ELSE '{severity}' END AS estado")


# The declared checks on the four raw sources: (table, test, column, severity, accepted values).
SOURCE_CHECK_LIST = (
    [("areas", "unique", "id_area", "error", ())]
    + [("areas", "not_null", c, "error", ()) for c in
       ("id_area", "nombre", "es_lic", "es_zepa", "es_parque_nacional")]
    + [("observaciones", "unique", "id", "warn", ())]
    + [("observaciones", "not_null", c, "error", ()) for c in ("id", "observed_on")]
    + [("catalogo", "unique", "nombre_cientifico", "error", ())]
    + [("catalogo", "not_null", c, "error", ()) for c in
       ("nombre_cientifico", "nombre_comun_es", "clase", "familia", "estado_iucn", "endemismo")]
    + [("catalogo", "accepted_values", "clase", "error", ("Mammalia", "Aves"))]
    + [("censos", "not_null", c, "error", ()) for c in
       ("especie_nombre_cientifico", "anio_censo", "provincia", "ccaa", "entidad_responsable")]
)

SOURCE_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_check_sql(*c) for c in SOURCE_CHECK_LIST)

ORACLES["rejected_sightings"] = REJECTED_SIGHTINGS_SQL
ORACLES["source_quality_report"] = SOURCE_QUALITY_REPORT_SQL


# The species history replayed over the catalogue deliveries, then the current
# catalogue: per-delivery cleaning and lookups, one version per change of the
# tracked columns.
REPLAY_CTES: dict[str, str] = {
    "deliveries": r"""
SELECT revisado_en AS run, nombre_cientifico, nombre_comun_es, nombre_comun_en, clase, familia, estado_iucn,
  estado_espana, endemismo, cites_apendice, tipo_migracion, amenaza FROM catalogo_revisiones
UNION ALL
SELECT TIMESTAMPTZ '2027-01-01 00:00:00+00', nombre_cientifico, nombre_comun_es, nombre_comun_en, clase, familia,
  estado_iucn, estado_espana, endemismo, cites_apendice, tipo_migracion, amenaza FROM catalogo
""",
    "run_catalog": r"""
SELECT run, trim(nombre_cientifico) AS nombre_cientifico,
  CASE WHEN nombre_comun_es IS NULL THEN NULL ELSE
    array_to_string(list_transform(range(1, length(lower(trim(nombre_comun_es))) + 1),
      lambda i: CASE WHEN i = 1 OR substr(lower(trim(nombre_comun_es)), i - 1, 1) IN (' ', '(', '-')
                THEN upper(substr(lower(trim(nombre_comun_es)), i, 1))
                ELSE substr(lower(trim(nombre_comun_es)), i, 1) END), '') END AS nombre_comun_es,
  trim(nombre_comun_en) AS nombre_comun_en, trim(clase) AS nombre_clase, trim(familia) AS nombre_familia,
  upper(replace(replace(estado_iucn, '.', ''), ' ', '')) AS estado_iucn,
  upper(CASE WHEN estado_espana IS NULL OR trim(estado_espana) = '' THEN 'NE' ELSE trim(estado_espana) END)
    AS estado_espana,
  coalesce(CASE WHEN lower(trim(endemismo)) IN ('true', 't', 'yes', 'on', '1') THEN true
                WHEN lower(trim(endemismo)) IN ('false', 'f', 'no', 'off', '0') THEN false END,
           false) AS endemismo,
  nullif(trim(tipo_migracion), '') AS tipo_migracion,
  CASE WHEN cites_apendice IS NULL OR trim(cites_apendice) IN ('', '-', '–')
            OR upper(trim(cites_apendice)) = 'N/A' THEN '–' ELSE trim(cites_apendice) END AS cites_apendice
FROM (
  SELECT d.*, row_number() OVER (PARTITION BY run, lower(trim(nombre_cientifico)) ORDER BY
    nombre_cientifico ASC NULLS LAST, nombre_comun_es ASC NULLS LAST, nombre_comun_en ASC NULLS LAST,
    clase ASC NULLS LAST, familia ASC NULLS LAST, estado_iucn ASC NULLS LAST, estado_espana ASC NULLS LAST,
    endemismo ASC NULLS LAST, cites_apendice ASC NULLS LAST, tipo_migracion ASC NULLS LAST,
    amenaza ASC NULLS LAST) AS rn
  FROM deliveries d) WHERE rn = 1
""",
    "run_classes": r"""
SELECT DISTINCT run, md5(nombre_clase) AS id_clase, nombre_clase FROM run_catalog WHERE nombre_clase IS NOT NULL
""",
    "run_families": r"""
SELECT f.run, md5(coalesce(f.nombre_familia, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(f.nombre_clase, '_dbt_utils_surrogate_key_null_')) AS id_familia, f.nombre_familia
FROM (SELECT DISTINCT run, nombre_familia, nombre_clase FROM run_catalog WHERE nombre_familia IS NOT NULL) f
LEFT JOIN run_classes c ON f.run = c.run AND lower(trim(f.nombre_clase)) = lower(trim(c.nombre_clase))
""",
    "run_migration": r"""
SELECT DISTINCT run, md5(tipo_migracion) AS id_tipo_migracion, tipo_migracion AS nombre
FROM run_catalog WHERE tipo_migracion IS NOT NULL
""",
    "run_species": r"""
SELECT c.run, md5(c.nombre_cientifico) AS id_especie, c.nombre_cientifico, c.nombre_comun_es, c.nombre_comun_en,
  f.id_familia, si.id_estado AS id_estado_iucn, se.id_estado AS id_estado_espana, c.endemismo,
  m.id_tipo_migracion,
  CASE c.cites_apendice WHEN 'I' THEN 1 WHEN 'II' THEN 2 WHEN 'III' THEN 3 WHEN '–' THEN 4 END AS id_cites
FROM run_catalog c
LEFT JOIN run_families f ON c.run = f.run AND lower(trim(c.nombre_familia)) = lower(trim(f.nombre_familia))
LEFT JOIN estado_conservacion si ON c.estado_iucn = si.codigo
LEFT JOIN estado_conservacion se ON c.estado_espana = se.codigo
LEFT JOIN run_migration m ON c.run = m.run AND lower(trim(c.tipo_migracion)) = lower(trim(m.nombre))
""",
    "run_flags": r"""
SELECT s.*, row_number() OVER w = 1
    OR (lag(id_estado_iucn) OVER w IS DISTINCT FROM id_estado_iucn)
    OR (lag(id_estado_espana) OVER w IS DISTINCT FROM id_estado_espana)
    OR (lag(endemismo) OVER w IS DISTINCT FROM endemismo)
    OR (lag(id_cites) OVER w IS DISTINCT FROM id_cites)
    OR (lag(id_tipo_migracion) OVER w IS DISTINCT FROM id_tipo_migracion) AS opens
FROM run_species s WINDOW w AS (PARTITION BY nombre_cientifico ORDER BY run)
""",
    "replayed_history": r"""
SELECT id_especie, nombre_cientifico, nombre_comun_es, nombre_comun_en, id_familia, id_estado_iucn,
  id_estado_espana, endemismo, id_tipo_migracion, id_cites, run AS valid_from,
  lead(run) OVER (PARTITION BY nombre_cientifico ORDER BY run) AS valid_to, run AS updated_at
FROM run_flags WHERE opens
""",
}

ALL_CTES = dict(CTES, **REPLAY_CTES)

ORACLES["sighting_status_as_of"] = assemble("""
SELECT f.id_avistamiento, f.fecha, f.id_especie, si.codigo AS estado_iucn, se.codigo AS estado_espana,
  h.endemismo
FROM fact_sightings f
LEFT JOIN replayed_history h ON f.id_especie = h.id_especie
  AND h.valid_from <= CAST(f.fecha AS TIMESTAMP) AT TIME ZONE 'UTC'
  AND (h.valid_to IS NULL OR CAST(f.fecha AS TIMESTAMP) AT TIME ZONE 'UTC' < h.valid_to)
LEFT JOIN conservation_statuses si ON h.id_estado_iucn = si.id_estado
LEFT JOIN conservation_statuses se ON h.id_estado_espana = se.id_estado
""", ALL_CTES)

ORACLES["species_dimension_as_of"] = assemble("""
SELECT h.id_especie, h.nombre_cientifico, h.nombre_comun_es, fa.nombre_familia, si.codigo AS estado_iucn,
  se.codigo AS estado_espana, h.endemismo, m.nombre IS NOT NULL AS es_migratoria, ct.apendice AS cites_apendice
FROM replayed_history h
LEFT JOIN taxon_families fa ON h.id_familia = fa.id_familia
LEFT JOIN conservation_statuses si ON h.id_estado_iucn = si.id_estado
LEFT JOIN conservation_statuses se ON h.id_estado_espana = se.id_estado
LEFT JOIN migration_types m ON h.id_tipo_migracion = m.id_tipo_migracion
LEFT JOIN cites_appendices ct ON h.id_cites = ct.id_cites
WHERE h.valid_from <= TIMESTAMPTZ '2023-06-30 00:00:00+00'
  AND (h.valid_to IS NULL OR TIMESTAMPTZ '2023-06-30 00:00:00+00' < h.valid_to)
""", ALL_CTES)

ORACLES["history_integrity_check"] = assemble("""
SELECT nombre_cientifico, 'abiertas' AS problema, count(*) AS n FROM replayed_history
WHERE valid_to IS NULL GROUP BY 1 HAVING count(*) > 1
UNION ALL
SELECT a.nombre_cientifico, 'solape', count(DISTINCT a.valid_from) FROM replayed_history a
JOIN replayed_history b ON a.nombre_cientifico = b.nombre_cientifico AND a.valid_from <> b.valid_from
  AND a.valid_from < coalesce(b.valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')
  AND b.valid_from < coalesce(a.valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')
  AND (a.valid_to IS NULL OR a.valid_to > a.valid_from) AND (b.valid_to IS NULL OR b.valid_to > b.valid_from)
GROUP BY 1
UNION ALL
SELECT nombre_cientifico, 'invertida', count(*) FROM replayed_history
WHERE valid_to IS NOT NULL AND valid_to <= valid_from GROUP BY 1
""", ALL_CTES)

ORACLES["species_status_changes"] = assemble("""
SELECT v.nombre_cientifico, v.ambito, v.valid_from AS cambiado_en, a.codigo AS estado_anterior, b.codigo AS estado_nuevo,
  CASE WHEN coalesce(a.nivel_riesgo, 0) = 0 OR coalesce(b.nivel_riesgo, 0) = 0 THEN 'sin_comparar'
    WHEN b.nivel_riesgo > a.nivel_riesgo THEN 'sube' WHEN b.nivel_riesgo < a.nivel_riesgo THEN 'baja' ELSE 'igual' END AS sentido
FROM (SELECT *, lag(estado) OVER w AS anterior, row_number() OVER w AS n FROM (
    SELECT nombre_cientifico, valid_from, 'iucn' AS ambito, id_estado_iucn AS estado FROM replayed_history
    UNION ALL SELECT nombre_cientifico, valid_from, 'espana', id_estado_espana FROM replayed_history)
  WINDOW w AS (PARTITION BY nombre_cientifico, ambito ORDER BY valid_from)) v
LEFT JOIN conservation_statuses a ON v.anterior = a.id_estado LEFT JOIN conservation_statuses b ON v.estado = b.id_estado
WHERE v.n > 1 AND v.anterior IS DISTINCT FROM v.estado
""", ALL_CTES)

ORACLES["name_repair_suggestions"] = assemble("""
FROM (WITH seen AS (SELECT campo, lower(trim(valor, ' ')) AS valor, count(*) AS n_filas FROM (
    SELECT 'especie' AS campo, nombre_cientifico AS valor FROM clean_sightings UNION ALL SELECT 'especie', nombre_cientifico FROM clean_census
    UNION ALL SELECT 'provincia', provincia_raw FROM clean_sightings UNION ALL SELECT 'provincia', provincia FROM clean_census)
  WHERE trim(valor, ' ') <> '' GROUP BY 1, 2),
valid AS (SELECT DISTINCT 'especie' AS campo, nombre_cientifico AS nombre FROM clean_catalog UNION SELECT 'provincia', nombre FROM provinces),
far AS (SELECT s.*, v.nombre, levenshtein(strip_accents(s.valor), strip_accents(lower(trim(v.nombre, ' ')))) AS d
  FROM seen s JOIN valid v USING (campo)
  WHERE NOT EXISTS (FROM valid x WHERE x.campo = s.campo AND lower(trim(x.nombre, ' ')) = s.valor))
SELECT campo, valor, nombre AS sugerencia, d::INT AS distancia, n_filas FROM far
WHERE d <= 2 QUALIFY d = min(d) OVER (PARTITION BY campo, valor))
""", ALL_CTES)
