"""Builders for small raw tables used by the tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from sightline.sources.io import RAW_SCHEMAS, SEED_SCHEMAS


def raw(spark, name: str, rows: list[dict]):
    schema = RAW_SCHEMAS.get(name) or SEED_SCHEMAS[name]
    cols = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def sighting(id, day="2024-03-10", time="2024-03-10 10:00:00 UTC", name="Lynx pardinus",
             lat="37.5", lon="-6.5", province="Peñabrava", landed=None, **kw) -> dict:
    """A made-up landed sighting row; keyword arguments override raw columns."""
    row = {"id": id, "observed_on": day, "time_observed_at": time, "scientific_name": name,
           "taxon_family_name": "Felidae", "iconic_taxon_name": "Mammalia", "latitude": lat,
           "longitude": lon, "place_county_name": province, "place_country_name": "España",
           "verificado": "true", "positional_accuracy": "5 m",
           "ingested_at": landed or dt.datetime(2024, 3, 11, 0, 0)}
    row.update(kw)
    return row


def species_row(name="Lynx pardinus", family="Felidae", cls="Mammalia", **kw) -> dict:
    """A made-up catalogue row."""
    row = {"nombre_cientifico": name, "nombre_comun_es": "lince ibérico", "nombre_comun_en": "Iberian Lynx",
           "clase": cls, "familia": family, "estado_iucn": "EN", "estado_espana": "EN",
           "endemismo": "true", "cites_apendice": "I", "tipo_migracion": "Residente",
           "amenaza": "Atropellos|Pérdida de hábitat"}
    row.update(kw)
    return row


STATUSES = [{"id_estado": i + 1, "codigo": c, "descripcion": c, "nivel_riesgo": r}
            for i, (c, r) in enumerate(zip(["LC", "NT", "VU", "EN", "CR", "EX", "NE", "EEI"],
                                           [1, 2, 3, 4, 5, 6, 0, 0]))]
THREATS = [{"id_tipo_amenaza": i + 1, "nombre": n, "descripcion": n} for i, n in enumerate(
    ["Pérdida de hábitat", "Caza/Furtivismo", "Atropellos", "Especies invasoras",
     "Pesticidas/Contaminación", "Cambio climático"])]
PROVINCES = [{"id_provincia": 1, "nombre": "Peñabrava", "ccaa": "Costavela"},
             {"id_provincia": 2, "nombre": "Valmorén", "ccaa": "Costavela"},
             {"id_provincia": 3, "nombre": "Albaluz", "ccaa": "Salinera"}]
