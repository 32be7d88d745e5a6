"""Name repair, CSV intake, drift, status changes and alerts, against plain versions. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

from pyspark.sql import functions as F

from sightline.operators.compare import differing_buckets, table_differences
from sightline.operators.similar_names import nearest_names
from sightline.operators.table_store import TableStore
from sightline.plans import model, reports
from sightline.sources.intake import take_in
from sightline.streaming.alerts import Alerts
from tests.rows import STATUSES, raw, sighting, species_row


def plain_key(text: str) -> str:
    parts = unicodedata.normalize("NFD", text.strip(" ").lower())
    return "".join(c for c in parts if not unicodedata.category(c).startswith("M"))


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_measuring_all_pairs(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices("abñé", k=rng.randint(0, 7))) for _ in range(60)] + ["Valmorén", "x" * 60, "A", "ab", "áb"]
    values = ["".join(rng.choices("abcnéÉ ", k=rng.randint(0, 8))) for _ in range(80)] + ["valmoren", "áb", "y" * 5000, "x" * 62, None]
    got = nearest_names(spark.createDataFrame([(v,) for v in values], "value string"),
                        spark.createDataFrame([(n,) for n in names] + [(None,)], "name string"))
    want = set()
    for v in {v for v in values if v is not None and len(v) < 100}:
        far = {n: edits(plain_key(v), plain_key(n)) for n in names}
        want |= {(v, n, d) for n, d in far.items() if d == min(far.values()) <= 2}
    found = [tuple(r) for r in got.collect()]
    assert set(found) == want and len(found) == len(want) and ("valmoren", "Valmorén", 0) in want


def test_suggestions_count_the_rows_they_would_repair(spark):
    clean = spark.createDataFrame([("Lynx pardinos", "Valmoren"), (" lynx PARDINOS", "Valmorén"), ("Lynx pardinus", None), ("Other", " ")],
                                  "nombre_cientifico string, provincia_raw string")
    census = spark.createDataFrame([("lynx pardinos", "valmoren")], "nombre_cientifico string, provincia string")
    catalog = spark.createDataFrame([("Lynx pardinus",), ("Lynx pardinas",)], "nombre_cientifico string")
    provinces = spark.createDataFrame([(1, "Valmorén")], "id_provincia int, nombre string")
    got = reports.name_repair_suggestions(clean, census, catalog, provinces)
    assert sorted(map(tuple, got.collect())) == [("especie", "lynx pardinos", "Lynx pardinas", 1, 3), ("especie", "lynx pardinos", "Lynx pardinus", 1, 3),
                                                 ("provincia", "valmoren", "Valmorén", 0, 2)]


def test_deliveries_keep_broken_records_apart(spark, tmp_path):
    (tmp_path / "in" / "estado_conservacion.csv").mkdir(parents=True)
    (tmp_path / "in" / "estado_conservacion.csv" / "a.csv").write_text(
        'id_estado,codigo,descripcion,nivel_riesgo\n1, LC ,"one, ""two""\nthree",1\n2,NT\n3,VU,,x9\n4,EN,"",4,5\n')
    (tmp_path / "in" / "estado_conservacion.csv" / "b.csv").write_text("id_estado,codigo,descripcion,nivel_riesgo\n5,CR,,\n")
    apart = take_in(spark, str(tmp_path / "in"), str(tmp_path / "store"))
    got = {(r["tabla"], r["motivo"], r["registro"].strip()) for r in apart.collect()}
    assert got == {("estado_conservacion", "campos", "2,NT"), ("estado_conservacion", "numero", "3,VU,,x9"),
                   ("estado_conservacion", "campos", '4,EN,"",4,5')}
    sound = TableStore(spark, str(tmp_path / "store")).current("estado_conservacion")
    assert sorted(map(tuple, sound.collect())) == [(1, " LC ", 'one, "two"\nthree', 1), (5, "CR", None, None)]


def test_differences_of_two_tables(spark):
    schema = "id_avistamiento long, fecha date, v string, w double"
    day = dt.date(2024, 1, 1)
    old = spark.createDataFrame([(i, day, "a", None) for i in range(500)], schema)
    new = old.where("id_avistamiento <> 7").withColumn("v", F.when(F.col("id_avistamiento") == 9, F.lit(None)).otherwise(F.col("v")))
    new = new.withColumn("w", F.when(F.col("id_avistamiento") == 9, 1.0)).union(spark.createDataFrame([(1000, None, "a", None)], schema))
    assert len(differing_buckets(old, new, "id_avistamiento")) == 3 and differing_buckets(old, old, "id_avistamiento") == []
    assert sorted(map(tuple, reports.sighting_drift(old, new).collect())) == [
        (7, "sobra", None, day), (9, "cambiada", "v,w", day), (1000, "falta", None, None)]
    assert table_differences(old, old, "id_avistamiento").isEmpty() and reports.sighting_drift(old, old).isEmpty()


def test_status_changes_of_a_species(spark):
    t = [dt.datetime(2020, m, 1) for m in range(1, 7)]
    rows = [("a", t[0], 5, 1), ("a", t[1], 4, 1), ("a", t[2], 3, None), ("a", t[3], 3, None), ("a", t[4], 7, 2), ("b", t[0], 1, 1)]
    history = spark.createDataFrame(rows, "nombre_cientifico string, valid_from timestamp, id_estado_iucn int, id_estado_espana int")
    got = reports.species_status_changes(history, model.conservation_statuses(raw(spark, "estado_conservacion", STATUSES)))
    assert sorted((r["cambiado_en"].month, r["ambito"], r["estado_anterior"], r["estado_nuevo"], r["sentido"]) for r in got.collect()) == [
        (2, "iucn", "CR", "EN", "baja"), (3, "espana", "LC", None, "sin_comparar"), (3, "iucn", "EN", "VU", "baja"),
        (5, "espana", None, "NT", "sin_comparar"), (5, "iucn", "VU", "NE", "sin_comparar")]


def test_alerts_are_raised_once(spark, tmp_path):
    from sightline.plans.cleaning import clean_catalog
    catalog = clean_catalog(raw(spark, "catalogo", [species_row(), species_row("Lynx lynx", estado_espana="cr"), species_row("Sus scrofa", estado_espana="LC")]))
    land = [dt.datetime(2024, 3, d) for d in range(1, 9)]
    batches = [[sighting(1, landed=land[1]), sighting(2, name="Sus scrofa"), sighting(3, name=" LYNX lynx", landed=land[1], lat="n/d"),
                sighting(4, landed=land[1], place_country_name="France")],
               [sighting(1, landed=land[2], verificado="false"), sighting(1, name="Lynx lynx", landed=land[3]), sighting(2, landed=land[4])],
               [sighting(3, name="Lynx lynx", landed=land[0])]]
    frames = [raw(spark, "observaciones", rows) for rows in batches]
    results = []
    for n, order in enumerate(([0, 1, 1, 2, 0], [2, 1, 0])):
        alerts = Alerts(spark, str(tmp_path / str(n)), catalog)
        assert alerts.current() is None
        for epoch, i in enumerate(order):
            alerts.apply(frames[i], epoch)
        results.append(sorted(map(tuple, alerts.current().collect())))
    assert results[0] == results[1]
    assert [(r[0], r[2], r[3], r[4]) for r in sorted(results[0], key=lambda r: (r[0], r[2]))] == [
        (1, "Lynx lynx", "CR", land[3]), (1, "Lynx pardinus", "EN", land[1]), (2, "Lynx pardinus", "EN", land[4]), (3, "Lynx lynx", "CR", land[0])]
