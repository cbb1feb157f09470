"""Next sale times and late order lines: odd rows, and how their sale times are planned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillstar.operators.cleaning import clean_date_events
from tillstar.plans import analytics

# Made-up events: two share an id; "none" has no time of day, "never" an impossible date, and a null id matches nothing.
EVENTS = [("a", 2020, 1, 5, "10:00:00"), ("a", 2020, 1, 5, "10:00:00"), ("b", 2020, 6, 1, "09:30:00"), ("c", 2021, 2, 3, "00:00:01"),
          ("none", 2020, 3, 1, None), ("never", 2020, 2, 31, "10:00:00"), (None, 2020, 4, 1, "10:00:00")]
LINES = [(1, "b"), (1, "b"), (2, "a"), (3, "none"), (4, "never"), (5, None), (6, "c"), (7, "b"), (8, "x")]


def _tables(spark, lines=LINES):
    return (spark.createDataFrame(lines, "index bigint, date_uuid string"),
            spark.createDataFrame([(*e, "Morning") for e in EVENTS], "date_uuid string, year int, month int, day int, timestamp string, time_period string"))


def test_next_sale_gaps_of_odd_rows(spark):
    got = [(r["year"], str(r["t"]), r["gap_seconds"]) for r in
           analytics.next_sale_gaps(*_tables(spark)).withColumn("t", F.date_format("sale_time", "MM-dd HH:mm:ss")).collect()]
    between = (148 * 24 - 0.5) * 3600
    assert sorted(got, key=str) == sorted([(2020, "01-05 10:00:00", 0.0), (2020, "01-05 10:00:00", between), (2020, "06-01 09:30:00", 0.0),
                                           (2020, "06-01 09:30:00", 0.0), (2020, "06-01 09:30:00", None), (2021, "02-03 00:00:01", None)], key=str)
    assert analytics.next_sale_gaps(*_tables(spark, [])).count() == 0


def test_late_order_lines_of_odd_rows(spark):
    got = [(r["index"], r["lateness_seconds"]) for r in analytics.late_order_lines(*_tables(spark)).collect()]
    late = (148 * 24 * 60 - 30) * 60
    assert sorted(got) == [(2, late), (2, late), (7, (247 * 24 * 60 - 570) * 60 + 1)]
    assert analytics.late_order_lines(*_tables(spark, [])).count() == 0


@pytest.mark.parametrize("report", [analytics.next_sale_gaps, analytics.late_order_lines])
def test_sale_times_are_not_tested_in_the_scan_of_events(spark, monkeypatch, report):
    lines, _ = _tables(spark)
    raw = spark.createDataFrame([("10:00:00", "1", "2020", "5", "Morning", "a")], "timestamp string, month string, year string, day string, time_period string, date_uuid string")
    plans, kind = [], type(lines)
    keep = kind.checkpoint

    def checkpoint(self, *args, **options):
        plans.append(self._jdf.queryExecution().optimizedPlan().toString())
        return keep(self, *args, **options)

    monkeypatch.setattr(kind, "checkpoint", checkpoint)
    report(lines, clean_date_events(raw))
    filters = [line for plan in plans for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("gettimestamp" in line for line in filters)
