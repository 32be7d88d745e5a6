"""Column functions on hand-made values, including awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sightline.functions import dates, keys, numbers, text
from sightline.plans import cleaning


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("v,out", [("e. n.", "EN"), ("lc", "LC"), (" VU ", "VU"), ("", "")])
def test_clean_code(spark, v, out):
    assert one(spark, text.clean_code, v) == out


@pytest.mark.parametrize("v,out", [(None, "–"), ("-", "–"), ("n/a", "–"), ("N/A", "–"), (" ", "–"),
                                   ("–", "–"), ("ii", "ii"), (" II ", "II")])
def test_unify_missing(spark, v, out):
    assert one(spark, text.unify_missing, v) == out


def test_blank_defaults(spark):
    assert one(spark, lambda c: F.upper(text.blank_to_default(c, "NE")), "  ") == "NE"
    assert one(spark, lambda c: text.blank_to_default(c, None), "") is None
    assert one(spark, lambda c: text.blank_to_default(c, None), " Estival ") == "Estival"


@pytest.mark.parametrize("v,out", [("águila-azor", "Águila-Azor"), ("  LINCE ibérico ", "Lince Ibérico"),
                                   ("búho (real)", "Búho (Real)"), ("", ""), (None, None)])
def test_title_case(spark, v, out):
    assert one(spark, text.title_case, v) == out


def test_canonical_names(spark):
    census = lambda c: text.canonical_name(c, cleaning.CENSUS_BODY_ALIASES)
    area = lambda c: text.canonical_name(c, cleaning.AREA_BODY_ALIASES)
    assert one(spark, census, "seo / birdlife") == "SEO/BirdLife"
    assert one(spark, area, "seo / birdlife") == "seo / birdlife"
    assert one(spark, area, " miteco ") == "MITECO"
    assert one(spark, census, "Fedenca") == "FEDENCA"


def test_region_repairs(spark):
    fix = lambda c: text.replace_many(c, cleaning.REGION_REPAIRS)
    assert one(spark, fix, " Aragon") == "Aragón"
    assert one(spark, fix, "ARAGON") == "ARAGON"


@pytest.mark.parametrize("v,out", [("40,5", 40.5), ("1.234,5", None), ("abc", None), ("40.5d", None), ("7F ", None), ("-3.25", -3.25),
                                   ("n/d", None), (None, None)])
def test_decimal_comma(spark, v, out):
    assert one(spark, numbers.parse_decimal_comma, v) == out


def test_hectares_and_years(spark):
    assert one(spark, lambda c: numbers.round_half_up(numbers.parse_decimal_comma(c)), "2,5") == 3
    assert one(spark, lambda c: numbers.round_half_up(numbers.parse_decimal_comma(c)), "-2,5") == -3
    assert one(spark, numbers.parse_rounded_int, "1998.0") == 1998
    assert one(spark, numbers.parse_rounded_int, "desconocido") is None


def test_strict_year_fails(spark):
    df = spark.createDataFrame([("dos mil",)], "v string")
    with pytest.raises(Exception):
        df.select(numbers.parse_rounded_int("v", strict=True)).collect()


@pytest.mark.parametrize("v,out", [("12.5 m", 13), ("-8", 8), ("abc", None), ("12,5 m", 12),
                                   ("3 m aprox.", 3), ("unos 4.4 metros o 9", 4), (None, None)])
def test_extract_number(spark, v, out):
    assert one(spark, numbers.extract_number, v) == out


@pytest.mark.parametrize("v,out", [("TRUE", True), (" off ", False), ("on", True), ("1", True),
                                   ("f", False), ("Yes", True), (None, False)])
def test_parse_boolean(spark, v, out):
    assert one(spark, lambda c: numbers.parse_boolean(c, False), v) == out


def test_parse_boolean_rejects_other_text(spark):
    df = spark.createDataFrame([("quizás",)], "v string")
    with pytest.raises(Exception):
        df.select(numbers.parse_boolean("v", False)).collect()


def test_surrogate_key(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    r = df.select(keys.surrogate_key("a").alias("k"), keys.surrogate_key("a", "b").alias("k2")).first()
    assert r["k"] == "c4ca4238a0b923820dcc509a6f75849b"
    import hashlib
    assert r["k2"] == hashlib.md5(b"1-" + keys.NULL_KEY_TOKEN.encode()).hexdigest()


@pytest.mark.parametrize("ts,day,out", [
    (None, "03/04/2024", dt.date(2024, 4, 3)), (None, "2024/04/03", dt.date(2024, 4, 3)),
    (None, "2024-04-03", dt.date(2024, 4, 3)), ("2024-07-01 22:30:00 UTC", "02/07/2024", dt.date(2024, 7, 1)),
    (None, "31/02/2024", None), ("2024-7-1 6:5:0 UTC", None, dt.date(2024, 7, 1)),
    ("2024-07-01 10:00:00+0200", "2024-07-03", dt.date(2024, 7, 3))])
def test_dates(spark, ts, day, out):
    df = spark.createDataFrame([(ts, day)], "ts string, d string")
    t = dates.parse_utc_timestamp("ts")
    assert df.select(dates.parse_date_multi(F.to_date(t), "d").alias("o")).first()["o"] == out


@pytest.mark.parametrize("day,time,hour,band", [
    ("2024-01-15", "06:00:00", 7, "Dia"), ("2024-07-01", "13:00:00", 15, "Tarde"),
    ("2024-07-01", "22:30:00", 0, "Noche"), ("2024-03-31", "05:30:00", 6, "Noche"),
    ("2024-10-28", "05:30:00", 7, "Dia"), ("2024-07-01", None, None, "Noche")])
def test_local_time(spark, day, time, hour, band):
    df = spark.createDataFrame([(dt.date.fromisoformat(day), time)], "fecha date, hora string")
    h = dates.local_hour("fecha", "hora")
    r = df.select(h.alias("h"), dates.time_band(h).alias("b")).first()
    assert (r["h"], r["b"]) == (hour, band)


def test_calendar_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 12, 1),)], "d date")
    out = df.select(dates.day_of_week("d"), dates.season("d"), dates.month_name("d")).collect()
    assert [tuple(r) for r in out] == [(0, "Invierno", "Enero"), (0, "Invierno", "Diciembre")]


def test_oversized_numbers_are_null(spark):
    from pyspark.sql import functions as F

    from sightline.functions import numbers
    row = spark.createDataFrame([("9" * 25 + " m", "19981998199")], "a string, y string").select(
        numbers.extract_number("a").alias("a"), numbers.parse_rounded_int("y").alias("y"), F.lit(1)).first()
    assert row["a"] is None and row["y"] is None
