"""Cleaners on small hand-built raw rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from tillstar.operators.cleaning import (
    clean_date_events, clean_orders, clean_products, clean_stores, clean_users,
    current_store_records, tag_date_events,
)
from tillstar.schemas import (
    RAW_DATE_EVENTS, RAW_ORDERS, RAW_PRODUCTS, RAW_STORE_RESPONSES, RAW_USERS,
)


def test_clean_users_drops_null_sentinel_and_junk_keys(spark):
    base = [1, "Ann", "Lee", "1990 May 03", "Co", "a@b.c", "1 Road\nTown", "UK", "GB",
            "555.0101x12", "2001-02-03 00:00:00"]
    rows = [tuple(base + ["u-1"]), tuple([2] + base[1:] + [None]), tuple([3] + base[1:] + ["NULL"]),
            tuple([4] + base[1:] + ["AB12CD34EF"]), tuple(base + ["u-1"])]
    out = clean_users(spark.createDataFrame(rows, RAW_USERS)).collect()
    assert [r["index"] for r in out] == [1, 1]          # exact repeats are kept
    r = out[0]
    assert r["date_of_birth"] == dt.date(1990, 5, 3) and r["join_date"] == dt.date(2001, 2, 3)
    assert r["phone_number"] == "555-0101" and r["address"] == "1 Road Town"


def test_clean_orders_keeps_nulls_and_drops_junk_dates(spark):
    rows = [(1, 1, "d-1", "F", "L", "u", "4,000,1", "S", "P", None, 2),
            (2, 2, None, "F", "L", None, None, None, None, None, 1),
            (3, 3, "Q7xK2mPq9Z", "F", "L", "u", "1", "S", "P", None, 1)]
    out = clean_orders(spark.createDataFrame(rows, RAW_ORDERS)).collect()
    assert [r["index"] for r in out] == [1, 2]
    assert out[0]["card_number"] == "40001" and "first_name" not in out[0].asDict()


def test_clean_products_converts_weights_then_drops_incomplete(spark):
    rows = [(0, "Tea", "£1,299.99", "6 x 120g", "food", "1", "2019-10-05", "u1", "Removed", "P-1"),
            (1, "Tea", "£2", "N/A", "food", "1", "2019-10-05", "u2", "Removed", "P-2"),
            (2, "Tea", "2.50", "5", "food", "1", "2019-10-05", "u3", "Removed", "P-3"),
            (3, "Tea", "2.50", "5kg", "food", "1", "2019-10-05", "AB12CD34EF", "Removed", "P-4"),
            (4, "Tea", "2.50", "5kg", "food", "1", "2019-10-05", "u5", "Removed", "NULL")]
    out = clean_products(spark.createDataFrame(rows, RAW_PRODUCTS)).collect()
    assert [r["index"] for r in out] == [0]
    assert str(out[0]["product_price"]) == "1299.99" and out[0]["weight"] == 6.0


def test_date_events_rules_and_reasons(spark):
    rows = [("7:5:3", " 07", "2001", "31", "Morning", "a"),
            ("25:00:00", "2", "2001", "31", "Morning", "b"),      # bad time kept, 31 Feb passes
            ("10:00:00", "13", "2001", "1", "Morning", "c"),
            ("10:00:00", "July", "2001", "1", "Morning", "d"),
            ("10:00:00", "1", "1899", "1", "Morning", "e"),
            ("10:00:00", "1", "2001", "32", "Morning", "f"),
            ("10:00:00", "1", "-5", "1", "Morning", "g"),
            ("NULL", "1", "2001", "1", "Morning", "h"),
            ("10:00:00", "1", "2001", "1", "Q7xK2mPq9Z", "i"),
            ("10:00:00", "1", "9999", "1", "Morning", "j")]
    raw = spark.createDataFrame(rows, RAW_DATE_EVENTS)
    kept = {r["date_uuid"]: r for r in clean_date_events(raw, max_year=2030).collect()}
    assert set(kept) == {"a", "b"}
    assert kept["a"]["timestamp"] == "07:05:03" and kept["a"]["month"] == 7
    assert kept["b"]["timestamp"] is None
    reasons = {r["date_uuid"]: r["reject_reason"] for r in tag_date_events(raw, 2030).collect()}
    assert reasons == {"a": None, "b": None, "c": "bad_month", "d": "bad_month",
                       "e": "bad_year_range", "f": "bad_day_range", "g": "bad_year_digits",
                       "h": "any_null", "i": "junk", "j": "bad_year_range"}


def test_current_store_records_take_latest_success(spark):
    t = dt.datetime
    body = '{{"index": {i}, "address": "1 A\\nB", "longitude": "N/A", "lat": null, ' \
           '"locality": "X", "store_code": "S-{i}", "staff_numbers": "{s}", ' \
           '"opening_date": "2001-02-03", "store_type": "Local", "latitude": "51.5", ' \
           '"country_code": "{c}", "continent": "eeEurope"}}'
    rows = [(1, 200, t(2023, 1, 1), body.format(i=1, s="J78", c="GB")),
            (1, 200, t(2023, 1, 2), body.format(i=1, s="3n9", c="GB")),
            (1, 503, t(2023, 1, 3), None),
            (2, 404, t(2023, 1, 1), '{"message": "Store not found"}'),
            (3, 200, t(2023, 1, 1), body.format(i=3, s="", c="AB12CD34EF"))]
    records = current_store_records(spark.createDataFrame(rows, RAW_STORE_RESPONSES))
    assert sorted(r["store_id"] for r in records.collect()) == [1, 3]
    stores = clean_stores(records).collect()
    assert len(stores) == 1
    s = stores[0]
    assert s["staff_numbers"] == 39 and s["longitude"] is None and s["latitude"] == 51.5
    assert s["continent"] == "Europe" and s["address"] == "1 A B"
