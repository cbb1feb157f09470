"""The prediction of returning customers, tested on the last year."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest

from tillstar.plans import jobs
from tillstar.plans.returning import predict_returning_customers

LAST = dt.date(2020, 12, 31)


def _warehouse(spark, sales):
    """Made-up sales as (customer, days before the last sale); None stands for an unknown date."""
    orders = spark.createDataFrame([(user, str(ago)) for user, ago in sales], "user_uuid string, date_uuid string")
    days = [(str(a), *(LAST - dt.timedelta(a)).timetuple()[:3], "08:00:00", "Morning") for a in {a for _, a in sales if a is not None}]
    dates = spark.createDataFrame(days, "date_uuid string, year int, month int, day int, timestamp string, time_period string")
    return SimpleNamespace(orders=orders, date_events=dates)


def _scores(spark, sales):
    return {r["user_uuid"]: tuple(r)[1:] for r in predict_returning_customers(_warehouse(spark, sales)).collect()}


def test_scores_come_from_what_was_known_at_the_time(spark):
    loyal = [(f"loyal{i}", ago) for i in range(20) for ago in range(i, 3000, 90)]
    lost = [(f"lost{i}", 2900 - i) for i in range(20)]
    rest = [("new", 364), ("edge", 365), ("new", 364), (None, 10), ("undated", None), ("lost1", 0)]
    found = _scores(spark, loyal + lost + rest)
    assert len(found) == 42
    assert found["new"][:2] == (None, None) and found["new"][2] is not None
    assert found["edge"][0] is False and found["lost1"][0] is True and found["loyal3"][0] is True
    assert found["loyal3"][1] > 0.8 > 0.2 > found["lost2"][1]
    assert all(0 <= score <= 1 for row in found.values() for score in row[1:] if score is not None)

    # What happens after the test's start changes no test score.
    before = _scores(spark, [(u, a) for u, a in loyal + lost + rest if a is None or a >= 365] + [("z", 0)])
    assert {u: row[1] for u, row in before.items() if u != "z"} == {u: pytest.approx(row[1]) for u, row in found.items() if row[1] is not None}


def test_no_sales_no_rows(spark):
    assert _scores(spark, [("a", None)]) == {}


def test_better_than_the_overall_rate_on_the_last_year(spark, data_root):
    rows = jobs.predict_returning_customers(spark, os.path.join(data_root, "sf0.1")).filter("test_score IS NOT NULL").collect()
    share = sum(r["bought_again"] for r in rows) / len(rows)
    error = sum((r["test_score"] - r["bought_again"]) ** 2 for r in rows) / len(rows)
    assert len(rows) > 1000 and error < 0.85 * share * (1 - share)
