"""Cleaning, deduplication and the normalised model on made-up rows."""

from __future__ import annotations

import datetime as dt

from sightline.plans import cleaning, marts, model
from sightline.plans.build import Build
from tests.rows import PROVINCES, STATUSES, THREATS, raw, sighting, species_row


def test_latest_observation_wins(spark):
    rows = [sighting(1, time="2024-03-10 08:00:00 UTC", verificado="false"),
            sighting(1, time="2024-03-10 09:00:00 UTC", verificado="true"),
            sighting(1, time=None, verificado="false"),
            sighting(2, time="2024-03-10 09:00:00 UTC", iconic_taxon_name="Fungi"),
            sighting(2, time="2024-03-10 07:00:00 UTC")]
    out = cleaning.clean_sightings(raw(spark, "observaciones", rows)).orderBy("id_avistamiento").collect()
    assert [(r["id_avistamiento"], r["hora_utc"], r["verificado"]) for r in out] == [
        (1, "09:00:00", True), (2, "07:00:00", True)]


def test_every_landed_row_is_kept_or_quarantined(spark):
    rows = [sighting(1), sighting(1), sighting(1), sighting(2, latitude=None),
            sighting(3, place_country_name="Francia"), sighting(4, iconic_taxon_name=None),
            sighting(5, latitude=None, iconic_taxon_name="Insecta"), sighting(6, latitude="n/d")]
    df = raw(spark, "observaciones", rows)
    rej = {(r["id"], r["motivo"]) for r in cleaning.rejected_sightings(df).collect()}
    reasons = sorted(r["motivo"] for r in cleaning.rejected_sightings(df).collect())
    assert reasons == ["clase", "clase", "coordenadas", "duplicado", "duplicado", "pais"]
    assert (5, "clase") in rej
    kept = cleaning.clean_sightings(df)
    assert kept.count() + len(reasons) == len(rows)
    assert kept.where("id_avistamiento = 6").first()["latitud"] is None


def test_catalog_dedup_and_standardising(spark):
    rows = [species_row("lynx pardinus", estado_iucn="e. n."), species_row("Lynx pardinus", estado_iucn="VU"),
            species_row(" Lynx pardinus", estado_iucn="LC", estado_espana=" ", cites_apendice="n/a",
                        tipo_migracion=" ", nombre_comun_es="águila-azor")]
    out = cleaning.clean_catalog(raw(spark, "catalogo", rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["nombre_cientifico"], r["estado_iucn"], r["estado_espana"], r["cites_apendice"],
            r["tipo_migracion"], r["nombre_comun_es"]) == ("Lynx pardinus", "LC", "NE", "–", None, "Águila-Azor")


def _build(spark, sightings=None, catalog=None, census=None, areas=None):
    src = {
        "observaciones": raw(spark, "observaciones", sightings or [sighting(1)]),
        "areas": raw(spark, "areas", areas or []),
        "catalogo": raw(spark, "catalogo", catalog or [species_row()]),
        "catalogo_revisiones": raw(spark, "catalogo_revisiones", []),
        "censos": raw(spark, "censos", census or []),
        "provincia_ccaa": raw(spark, "provincia_ccaa", PROVINCES),
        "estado_conservacion": raw(spark, "estado_conservacion", STATUSES),
        "tipo_amenaza": raw(spark, "tipo_amenaza", THREATS),
    }
    return Build(spark, src)


def test_threat_bridge(spark):
    b = _build(spark, catalog=[species_row(amenaza="Atropellos| atropellos ||Otra")])
    assert [tuple(r) for r in b.species_threats().select("id_tipo_amenaza").collect()] == [(3,)]


def test_lookups_ignore_case_not_accents(spark):
    rows = [sighting(1, province=" peñabrava "), sighting(2, province="Valmoren"),
            sighting(3, name=" LYNX PARDINUS"), sighting(4, name="Felis silvestris")]
    b = _build(spark, sightings=rows)
    loc = {r["id_avistamiento"]: r["id_provincia"] for r in b.locations().collect()}
    assert loc == {1: 1, 2: None, 3: 1, 4: 1}
    cat = {r["id_avistamiento"]: r["es_catalogada"] for r in b.sightings().collect()}
    assert cat == {1: True, 2: True, 3: True, 4: False}


def test_unknown_area_member(spark):
    b = _build(spark)
    r = b.protected_areas().where("id_area_protegida = 'NO_AREA'").collect()
    assert len(r) == 1 and r[0]["nombre"] == model.NO_AREA_NAME
    assert (r[0]["es_lic"], r[0]["es_zepa"], r[0]["es_parque_nacional"]) == (False, False, False)


def test_fact_sightings_flags(spark):
    areas = [{"id_area": 10, "nombre": "A", "es_lic": True, "es_zepa": True, "es_parque_nacional": False,
              "lat_min": "36", "lat_max": "38", "lon_min": "-7", "lon_max": "-5"},
             {"id_area": 11, "nombre": "B", "es_lic": False, "es_zepa": False, "es_parque_nacional": True,
              "lat_min": "37", "lat_max": "38", "lon_min": "-7", "lon_max": "-6"}]
    rows = [sighting(1, lat="37.5", lon="-6.5"), sighting(2, lat="36", lon="-5"),
            sighting(3, lat="40", lon="-3"), sighting(4, lat="abc", lon="-3")]
    b = _build(spark, sightings=rows, areas=areas)
    out = {r["id_avistamiento"]: r for r in b.fact_sightings().collect()}
    md5 = {r["nombre"]: r["id_area_protegida"] for r in b.protected_areas().collect()}
    assert out[1]["id_area_protegida"] == md5["B"] and out[1]["es_parque_nacional"] is True
    assert out[2]["id_area_protegida"] == md5["A"] and (out[2]["es_lic"], out[2]["es_zepa"]) == (True, True)
    assert out[3]["id_area_protegida"] == "NO_AREA" and out[3]["es_lic"] is False
    assert out[4]["id_area_protegida"] == "NO_AREA" and out[4]["es_lic"] is None
    assert [out[i]["dentro_area_protegida"] for i in (1, 2, 3, 4)] == [True, True, False, False]


def test_diversity_example(spark):
    rows = [sighting(i, name=n) for i, n in enumerate(["Aa a", "Aa a", "Aa a", "Bb b"])]
    cat = [species_row(n) for n in ["Aa a", "Bb b", "Cc c"]]
    census = [{"especie_nombre_cientifico": n, "anio_censo": "2024", "provincia": "Peñabrava",
               "ccaa": "Costavela", "n_individuos_estimados": None, "entidad_responsable": "MITECO"}
              for n in ["Bb b", "Cc c"]]
    census.append({"especie_nombre_cientifico": "Aa a", "anio_censo": "2019.0", "provincia": "Albaluz",
                   "ccaa": "Salinera", "n_individuos_estimados": 3.0, "entidad_responsable": "MITECO"})
    b = _build(spark, sightings=rows, catalog=cat, census=census)
    out = {(r["anio"]): r for r in b.fact_diversity().collect()}
    r = out[2024]
    assert (r["n_especies"], r["n_avistamientos_total"]) == (3, 4)
    assert round(r["shannon_h"], 6) == 1.098612 and round(r["simpson_d"], 6) == 0.666667
    assert r["n_especies_en"] == 3
    r = out[2019]
    assert (r["n_especies"], r["n_avistamientos_total"], r["shannon_h"], r["simpson_d"]) == (1, None, 0.0, 0.0)


def test_dim_date_is_not_dense(spark):
    rows = [sighting(1, time=None, day="2031/05/02"), sighting(2, time="2024-01-07 10:00:00 UTC")]
    out = {r["fecha"]: r for r in marts.dim_date(_build(spark, sightings=rows).sightings()).collect()}
    assert set(out) == {dt.date(2031, 5, 2), dt.date(2024, 1, 7)}
    assert out[dt.date(2024, 1, 7)]["dia_semana"] == 0


def test_repartitioning_changes_nothing(spark, data_root):
    import os

    from sightline.sources.io import load_tables
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    shuffled = dict(t, observaciones=t["observaciones"].repartition(7, "scientific_name"),
                    censos=t["censos"].repartition(3))
    a, b = Build(spark, t), Build(spark, shuffled)
    for name in ("fact_sightings", "fact_diversity", "fact_annual_census"):
        x, y = getattr(a, name)(), getattr(b, name)()
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, name
