"""Edge vectors for the column expressions, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar.functions import (
    clean_card_number, clean_phone, flatten_address, is_junk_token, keep_digits, normalise_date,
    parse_time_of_day, repair_continent, sale_time, weight_to_kg, weight_to_kg_extended,
)


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("o")).collect()[0]["o"]


@pytest.mark.parametrize("text,expected", [
    ("2019-10-05", dt.date(2019, 10, 5)),
    ("2019-10-05 12:30:00", dt.date(2019, 10, 5)),
    ("2019/10/05", dt.date(2019, 10, 5)),
    ("2019 October 05", dt.date(2019, 10, 5)),
    ("October 2019 05", dt.date(2019, 10, 5)),
    ("2019-October-05", dt.date(2019, 10, 5)),
    ("2019-05-October", dt.date(2019, 10, 5)),
    ("2019-10-5", dt.date(2019, 10, 5)),
    ("2019-02-31", None),
    ("NULL", None),
    (None, None),
])
def test_normalise_date(spark, text, expected):
    assert one(spark, normalise_date, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("555.010.0199x42", "555-010-0199"),
    ("555.0100X42", "555-0100X42"),
    ("555 ext. 4", "555 e"),
    ("1.2x3\n4.5x6", "1-2\n4-5"),
    (None, None),
])
def test_clean_phone(spark, text, expected):
    assert one(spark, clean_phone, text) == expected


def test_text_repairs(spark):
    assert one(spark, flatten_address, "1 High St\nLeeds") == "1 High St Leeds"
    assert one(spark, clean_card_number, "4,000,123") == "4000123"
    assert one(spark, clean_card_number, "??4000123") == "??4000123"
    assert one(spark, clean_card_number, None) is None
    assert one(spark, repair_continent, "eeEurope") == "Europe"
    assert one(spark, repair_continent, "Greenland") == "Grnland"
    assert one(spark, keep_digits, "3n9") == "39"


@pytest.mark.parametrize("text,junk", [
    ("AB12CD34EF", True), ("Manchester", True), ("1234567890", True), ("AB12CD34EF\n", True),
    ("aB12CD34EF", False), ("AB12_D34EF", False), ("AB12CD34E", False), (None, False),
    ("AB12CD34EF\n\n", False), ("AB12CD34EF\r", False),
])
def test_junk_token(spark, text, junk):
    assert one(spark, is_junk_token, text) is junk


@pytest.mark.parametrize("text,kg", [
    ("1.6kg", 1.6), ("590g", 0.59), ("100 ml", 0.1), ("77g .", 0.077), ("16oz", 16.0),
    ("12 x 100g", 12.0), ("500G", 500.0), ("100", 10.0), ("5", None), ("1.2.3kg", None),
    (None, None),
])
def test_weight_to_kg(spark, text, kg):
    assert one(spark, weight_to_kg, text) == kg


@pytest.mark.parametrize("text,kg", [
    ("16oz", 0.4536), ("12 x 100g", 1.2), ("500G", 0.5), ("100", None), ("2L", 2.0),
    ("6 X 120g", 0.72), ("77g .", 0.077), ("3 furlongs", None), (None, None),
])
def test_weight_to_kg_extended(spark, text, kg):
    assert one(spark, weight_to_kg_extended, text) == kg


@pytest.mark.parametrize("text,expected", [
    ("7:5:3", "07:05:03"), ("23:59:59", "23:59:59"), ("25:00:00", None), ("24:00:00", None),
    ("12:60:00", None), ("noon", None), (None, None),
])
def test_parse_time_of_day(spark, text, expected):
    assert one(spark, parse_time_of_day, text) == expected


def test_sale_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(2020, 2, 29, "10:00:00"), (2021, 2, 29, "10:00:00")],
                               "y int, m int, d int, t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = df.select(F.unix_micros(sale_time("y", "m", "d", "t")).alias("u")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows[0]["u"] == int(dt.datetime(2020, 2, 29, 10, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert rows[1]["u"] is None


def test_percentages_round_once(spark):
    from decimal import Decimal as D
    from tillstar.functions.money import share_pct
    df = spark.createDataFrame([(D("1234499.97"), D("10000000.00"), D("12.34")), (D("-0.50"), D("400.00"), D("-0.13")),
                                (D("1.00"), D("3.00"), D("33.33")), (D("1.00"), D("0.00"), None), (None, D("1.00"), None)],
                               "part decimal(33,2), total decimal(33,2), want decimal(38,2)")
    assert all(r.got == r.want for r in df.withColumn("got", share_pct("part", "total")).collect())


def test_ounces_round_once(spark):
    from tillstar.functions.weights import weight_to_kg_extended
    df = spark.createDataFrame([("1oz", 0.0283), ("3 x 1oz", 0.085), ("16OZ", 0.4536), ("6 x 120g", 0.72)], "w string, want double")
    assert all(r.got == r.want for r in df.withColumn("got", weight_to_kg_extended("w")).collect())
