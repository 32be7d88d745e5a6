"""Each kind of check catches a planted fault; the report is complete."""

from __future__ import annotations

from sightline.operators.quality import Check, check_freshness, run_checks
from sightline.plans import checks


def test_each_check_kind_catches_a_fault(spark):
    child = spark.createDataFrame(
        [(1, "a", 5.0, 40.0, -3.0), (1, None, -1.0, 95.0, -3.0), (2, "zz", 0.0, 90.0, 180.0), (3, "a", None, None, 0.0)],
        "id int, code string, size double, lat double, lon double")
    parent = spark.createDataFrame([("a",)], "code string")
    spec = [Check("c", "not_null", "code"), Check("c", "unique", "id"),
            Check("c", "accepted_values", "code", values=("a",)),
            Check("c", "relationships", "code", "warn", parent="p", parent_column="code"),
            Check("c", "positive_values", "size"), Check("c", "valid_coordinates", "lat,lon")]
    out = {(r["prueba"]): (r["fallos"], r["estado"]) for r in
           run_checks(spark, {"c": child, "p": parent}, spec).collect()}
    assert out == {"not_null": (1, "error"), "unique": (1, "error"), "accepted_values": (1, "error"),
                   "relationships": (1, "warn"), "positive_values": (2, "error"),
                   "valid_coordinates": (1, "error")}


def test_declared_check_counts():
    assert len(checks.ALL_CHECKS) == 192
    assert sum(c.severity == "warn" for c in checks.ALL_CHECKS) == 11
    assert len({(c.table, c.test, c.column) for c in checks.ALL_CHECKS}) == 192


def test_freshness_grades(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.datetime(2027, 1, 7, 12),)], "t timestamp")
    r = check_freshness(df, "t", "2027-01-08 00:00:00", "x").first()
    assert (r["horas"], r["estado"]) == (12.0, "pass")
    r = check_freshness(df, "t", "2027-01-09 00:00:01", "x").first()
    assert r["estado"] == "warn"
    empty = spark.createDataFrame([], "t timestamp")
    assert check_freshness(empty, "t", "2027-01-08 00:00:00", "x").first()["estado"] == "error"
