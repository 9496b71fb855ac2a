"""Column helpers on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridfold.functions import geo, parse
from gridfold.functions.text import label, person_name, status_label


def _one(spark, expr, values, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_visit_day_forms(spark):
    got = _one(spark, parse.visit_day("x"), [
        "2025-03-04", " 2025-03-04T00:00:00 ", "04/03/2025", "2025/03/04", "Mar 4, 2025",
        "mar 4, 2025", "45720", "2025-02-31", "N/A", "", None, "59", "60", "61", "1"])
    d = dt.date
    assert got == [d(2025, 3, 4)] * 7 + [None, None, None, None,
                                        d(1900, 2, 28), None, d(1900, 3, 1), d(1900, 1, 1)]


def test_serial_day_1904(spark):
    df = spark.createDataFrame([(0.0,), (43830.0,)], "n double")
    got = [r[0] for r in df.select(parse.serial_day(F.col("n"), True)).collect()]
    assert got == [dt.date(1904, 1, 1), dt.date(2024, 1, 1)]


def test_money(spark):
    from decimal import Decimal
    got = _one(spark, parse.money("x"), ["12.50", "$1,234.50", " 12.50 ", "USD 12.50", "-12.50",
                                         "12", "", "N/A", "see notes", None, "12.505"])
    assert got == [Decimal("12.50"), Decimal("1234.50"), Decimal("12.50"), Decimal("12.50"),
                   Decimal("-12.50"), Decimal("12.00"), None, None, None, None, Decimal("12.51")]


def test_strict_money(spark):
    from decimal import Decimal
    got = _one(spark, parse.strict_money("x"), [" $1,234.50 ", "USD 12", "-1,000,000.005", "12.5 USD", "1 2", "12,50",
                                                "1,2345", "12,", "$", None])
    assert got == [Decimal("1234.50"), Decimal("12.00"), Decimal("-1000000.01"), Decimal("12.50"), *[None] * 6]


def test_location_flags(spark):
    rows = spark.createDataFrame([(v,) for v in [
        "-16.5, 177.25", "(1.5, 2.5)", "1.5,2.5", " 91.2, 10.0 ", "n/a", "", None, "(1.5, 2.5",
        "10, 200"]], "x string").select(parse.location("x").alias("l")).collect()
    flags = [r.l.flag for r in rows]
    assert flags == ["ok", "ok", "ok", "out_of_range", "malformed", "missing", "missing",
                     "malformed", "out_of_range"]
    assert (rows[0].l.lat, rows[0].l.lon) == (-16.5, 177.25)
    assert rows[4].l.lat is None


def test_labels_and_names(spark):
    # made-up names for the test
    got = _one(spark, person_name("x"), ["  anna   MARIA\tlee ", "José ruiz", "   ", None])
    assert got == ["Anna Maria Lee", "José Ruiz", None, None]
    assert _one(spark, status_label("x"), ["In-Progress", " NEEDS  repair", ""]) == \
        ["in progress", "needs repair", None]
    assert _one(spark, label("x", unknown="unknown"), [None, " ", "Open"]) == ["unknown", "unknown", "open"]


def test_props_json(spark):
    df = spark.createDataFrame([(v,) for v in [
        '{"ph": 7.5, "photos": 3, "checklist": {"fence": true}}', '{"ph": "7.66", "photos": "3"}',
        "[1, 2]", "bad{", None, '{"ph": true}']], "p string")
    v = parse.props("p")
    rows = df.select(parse.json_number(v, "$.ph").alias("num"),
                     parse.json_number(v, "$.ph", numeric_text=True).alias("any"),
                     parse.json_integer(v, "$.photos").alias("photos"),
                     parse.json_boolean(v, "$.checklist.fence").alias("fence"),
                     (F.col("p").isNull() | parse.is_json_object(v)).alias("valid")).collect()
    assert [r.num for r in rows] == [7.5, None, None, None, None, None]
    assert [r.any for r in rows] == [7.5, 7.66, None, None, None, None]
    assert [r.photos for r in rows] == [3, None, None, None, None, None]
    assert [r.fence for r in rows] == [True, None, None, None, None, None]
    assert [r.valid for r in rows] == [True, True, False, False, True, True]


def test_tiles_and_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0), (89.9, 180.0), (-89.9, -180.0)], "lat double, lon double")
    x, y = geo.tile_xy("lat", "lon", 4)
    assert [(r[0], r[1]) for r in df.select(x, y).collect()] == [(8, 8), (15, 0), (0, 15)]
    d = spark.createDataFrame([(0.0, 179.999, 0.0, -179.999)], "a double, b double, c double, e double")
    km = d.select(geo.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("e"))).first()[0]
    assert abs(km - 0.2224) < 1e-3
