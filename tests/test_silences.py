"""Silent stores: any split and order of the order lines gives the same silences."""

from __future__ import annotations

import datetime as dt
import os
import random

from tillstar.schemas import RAW_ORDERS
from tillstar.streaming.silences import silences, watch_silent_stores

START = dt.datetime(2020, 1, 1)


def _line(n, store, day):
    return (n, n, str(day), "Ann", "Lee", "u", "1", store, "p", None, 1)


def test_late_sales_split_silences_across_restarts(spark, scratch):
    draw = random.Random(3)
    # One store with most sales, one whose gaps are exactly the limit, one with a single sale, and lines without a store.
    sales = [("busy", d) for d in range(0, 900) if not 200 <= d < 260 and not 400 <= d < 431] + [("even", d) for d in range(0, 300, 30)]
    sales += [("rare", draw.randrange(900)) for _ in range(12)] + [("once", 5), (None, 7), (None, 500), ("busy", 230), ("busy", 899)]
    draw.shuffle(sales)
    days = [START + dt.timedelta(d) for d in range(900)]
    dates = spark.createDataFrame([(str(i), d.year, d.month, d.day, "12:00:00", "Midday") for i, d in enumerate(days)],
                                  "date_uuid string, year int, month int, day int, timestamp string, time_period string")
    landing, target, checkpoint = (os.path.join(scratch, name) for name in ("landing", "target", "checkpoint"))
    for part in range(3):
        rows = [_line(n, *sale) for n, sale in enumerate(sales) if n % 3 == part or n % 50 == 0]
        spark.createDataFrame(rows, RAW_ORDERS).coalesce(1).write.parquet(os.path.join(landing, f"orders_table_{part}.parquet"))
        watch_silent_stores(spark, landing, dates, target, checkpoint)
    watch_silent_stores(spark, landing, dates, target, checkpoint)  # nothing new

    expected = set()
    for store in ("busy", "even", "rare", "once"):
        sold = sorted({d for s, d in sales if s == store})
        expected |= {(store, a, b) for a, b in zip(sold, sold[1:]) if b - a > 30}
    got = [(r["store_code"], r["silent_from"], r["silent_until"]) for r in silences(spark, target).selectExpr(
        "store_code", "datediff(silent_from, '2020-01-01') AS silent_from", "datediff(silent_until, '2020-01-01') AS silent_until").collect()]
    assert len(got) == len(set(got)) and set(got) == expected and ("busy", 399, 431) in expected


def test_no_order_lines_no_silences(spark, scratch):
    assert silences(spark, scratch).collect() == []
