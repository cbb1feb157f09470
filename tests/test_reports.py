"""Report semantics on small hand-built warehouses."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillstar.plans import reports
from tillstar.schemas import DIM_DATE_EVENTS, DIM_PRODUCTS, DIM_STORES, FACT_ORDERS


def orders(spark, rows):
    return spark.createDataFrame([(i, i, d, "u", "c", s, p, q) for i, (d, s, p, q) in
                                  enumerate(rows)], FACT_ORDERS)


def products(spark, prices):
    return spark.createDataFrame([(i, "n", Decimal(pr), 1.0, "cat", "e", None, "u", "x", code)
                                  for i, (code, pr) in enumerate(prices)], DIM_PRODUCTS)


def dates(spark, rows):
    return spark.createDataFrame([(t, m, y, d, "Morning", k) for k, y, m, d, t in rows],
                                 DIM_DATE_EVENTS)


def test_top_sales_months_totals_pool_years(spark):
    o = orders(spark, [("d1", "S", "P", 1), ("d2", "S", "P", 3)])
    p = products(spark, [("P", "10.00")])
    d = dates(spark, [("d1", 2001, 1, 5, "10:00:00"), ("d2", 2002, 1, 5, "10:00:00")])
    rows = reports.top_sales_months(o, p, d).collect()
    assert rows[0]["average_sales"] == Decimal("40.00") and rows[0]["month"] == 1


def test_online_vs_offline_counts_null_store_offline(spark):
    o = orders(spark, [("d", "WEB-1388012W", "P", 2), ("d", None, "P", 1), ("d", "S", "P", 1)])
    rows = {r["location"]: r for r in reports.online_vs_offline(o).collect()}
    assert rows["Offline"]["number_of_sales"] == 2 and rows["Web"]["total_product_quantity"] == 2


def test_sales_share_leaves_unknown_products_out(spark):
    stores = spark.createDataFrame([(1, 1, "a", 0.0, 0.0, "l", "S", 1, None, "Local", "GB", "E")],
                                   DIM_STORES)
    o = orders(spark, [("d", "S", "P", 1), ("d", "S", "UNKNOWN", 5)])
    p = products(spark, [("P", "2.50")])
    rows = reports.sales_share_by_store_type(o, p, stores).collect()
    assert rows[0]["total_sales"] == Decimal("2.50") and rows[0]["percentage_total"] == Decimal("100.00")


def test_top_year_months_may_repeat_a_year(spark):
    o = orders(spark, [("a", "S", "P", 5), ("b", "S", "P", 4), ("c", "S", "P", 1)])
    p = products(spark, [("P", "1.00")])
    d = dates(spark, [("a", 2001, 1, 1, "00:00:00"), ("b", 2001, 2, 1, "00:00:00"),
                      ("c", 2002, 1, 1, "00:00:00")])
    rows = reports.top_year_months(o, p, d, k=2).collect()
    assert [(r["year"], r["month"]) for r in rows] == [(2001, 1), (2001, 2)]


def test_mean_time_between_sales_counts_equal_times(spark):
    o = orders(spark, [("a", "S", "P", 1), ("b", "S", "P", 1), ("c", "S", "P", 1),
                       ("z", "S", "P", 1)])
    d = dates(spark, [("a", 2001, 1, 1, "00:00:00"), ("b", 2001, 1, 1, "00:00:00"),
                      ("c", 2001, 1, 1, "01:00:00"), ("z", 2002, 1, 1, "00:00:00")])
    rows = reports.mean_time_between_sales(o, d).collect()
    assert [(r["year"], r["actual_time_taken"]) for r in rows] == [(2001, dt.timedelta(minutes=30))]
