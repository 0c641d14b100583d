"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from placelake.functions import bands
from placelake.functions.bands import band
from placelake.functions.clock import hours_between, parse_date, seconds_of_day, split_hms
from placelake.functions.geo import haversine_km, parse_point
from placelake.functions.parse import first_number, py_dict_to_map, reference_year, split_place
from placelake.functions.text import (break_sections, fold_ascii, markup_to_html, slugify,
                                      strip_parentheticals)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_fold_ascii(spark):
    got = one_col(spark, ["Málaga", "ﬁnca", "Straße", "Łódź", "東京", "  A-b ", "", None], fold_ascii)
    assert got == ["Malaga", "finca", "Strae", "odz", "", "  A-b ", "", None]


def test_fold_is_idempotent(spark):
    values = ["Ñoño", "ﬂor", "Ærø", "café au lait"]
    once = one_col(spark, values, fold_ascii)
    assert one_col(spark, once, fold_ascii) == once


@pytest.mark.parametrize("name,slug,label", [
    ("Milk (regular), (1 liter)", "milk", "Milk ,"),
    ("Shop: Tea (green), (1 box)", "shop_tea", "Shop: Tea ,"),
    ("Taxi 1km (Normal Tariff)", "taxi_1km", "Taxi 1km"),
    ("Apples / Pears - 1kg", "apples_pears_1kg", "Apples / Pears - 1kg"),
])
def test_slug_and_label(spark, name, slug, label):
    assert one_col(spark, [name], slugify) == [slug]
    assert one_col(spark, [name], strip_parentheticals) == [label]


def test_markup_to_html(spark):
    got = one_col(spark, ["a **b\nc** d", "**open", None, "x\ny"], markup_to_html)
    assert got == ["a <b>b<br/>c</b> d", "**open", None, "x<br/>y"]


def test_break_sections(spark):
    text = "Intro Información adicional: datos \U0001F3B6\U0001F3B6 fin Opiniones buenas \U0001F4AC"
    got = one_col(spark, [text], break_sections)[0]
    assert "\n\nInformación adicional:\n" in got
    assert "\n\U0001F3B6\U0001F3B6" in got
    assert got.count("\n\U0001F3B6") == 1
    assert "\n\nOpiniones buenas \n\U0001F4AC\n" in got


def test_band_bounds_and_null(spark):
    scale = bands.TEMPERATURE
    got = one_col(spark, [-0.01, 0.0, 9.99, 10.0, 30.0, None], lambda c: band(c, *scale), "double")
    assert got == ["very cold", "cold", "cold", "mild", "very hot", None]


def test_python_dict_text(spark):
    values = ["{'spa': 'Spanish language', 'xxx': None}", '{"k": "Anglo-Norman\'s"}', "{}", None, "junk"]
    got = one_col(spark, values, lambda c: py_dict_to_map(c))
    assert got[0] == {"spa": "Spanish language", "xxx": None}
    assert got[1] == {"k": "Anglo-Norman's"}
    assert got[2] == {}
    assert got[3] is None and got[4] is None


def test_reference_year_and_first_number(spark):
    assert one_col(spark, ["Dec/23", "Mar/24", "2023", None], reference_year) == [2023, 2024, None, None]
    got = one_col(spark, ["505992.3", "1.71E+07", "12345", "1234.56 km²", "approx. 1,234.5 square km", "none", None],
                  first_number)
    assert got == [505992.3, 17100000.0, 12345.0, 1234.56, 1.0, None, None]


def test_split_place(spark):
    df = spark.createDataFrame([("Lyon, France",), ("Perth, Western Australia, Australia",)], "p string")
    city, country = split_place(F.col("p"))
    assert [tuple(r) for r in df.select(city, country).collect()] == [
        ("Lyon", "France"), ("Perth", "Australia")]


def test_clock_parts(spark):
    df = spark.createDataFrame([("2023-01-01 06:30:15", "2023-01-02 00:30:15")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    row = df.select(seconds_of_day(F.col("a")), hours_between(F.col("a"), F.col("b")),
                    *split_hms(F.lit(23415.9))).first()
    assert row[0] == 6 * 3600 + 30 * 60 + 15
    assert row[1] == pytest.approx(18.0)
    assert tuple(row[2:]) == (6, 30, 15)


def test_parse_date_and_point(spark):
    assert [str(d) if d else None for d in one_col(spark, ["1/5/2024", "12/31/2023", "TBD", "", None], parse_date)] == [
        "2024-01-05", "2023-12-31", None, None, None]
    df = spark.createDataFrame([("(40.4;-3.7)",), ("(x;1)",), (None,)], "c string")
    lat, lon = parse_point(F.col("c"))
    assert [tuple(r) for r in df.select(lat, lon).collect()] == [(40.4, -3.7), (None, 1.0), (None, None)]


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(-3.7038, 40.4168, 2.1734, 41.3851)], "a double, b double, c double, d double")
    d = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert d == pytest.approx(505.0, abs=2.0)
