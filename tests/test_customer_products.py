"""Co-purchases, approximate measures and customer scores against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from types import SimpleNamespace

import pytest

from tillstar.plans import analytics, quality


@pytest.mark.parametrize("k", [1, 5, 100])
def test_co_purchase_pairs_with_a_customer_who_bought_everything(spark, k):
    lines = [("all", f"p{i:02}") for i in range(40)] + [(None, "p00"), ("x", None)]
    lines += [(f"u{u}", f"p{u * step % (5 + u % 30):02}") for u in range(60) for step in (1, 2, 3, 3)]
    orders = spark.createDataFrame(lines, "user_uuid string, product_code string")
    baskets, pairs = defaultdict(set), Counter()
    for user, product in lines:
        if user and product:
            baskets[user].add(product)
    for products in baskets.values():
        pairs.update(combinations(sorted(products), 2))
    expected = sorted(((-n, *pair) for pair, n in pairs.items() if n > 1))[:k]
    got = quality.product_co_purchase_pairs(SimpleNamespace(orders=orders), k).collect()
    assert [(-r["customers"], r["product_a"], r["product_b"]) for r in got] == expected


def test_rare_products_form_no_pairs_where_markets_are_apart(spark, monkeypatch):
    """The most popular products of 30 markets have no customer in common."""
    lines = [(f"m{m} u{u}", f"m{m} p{p}") for m in range(30) for u in range(40) for p in (0, 1, 2)]
    lines += [(f"m{m} u{u}", f"m{m} rare{p}") for m in range(30) for u in range(2) for p in range(12)]
    orders = spark.createDataFrame(lines, "user_uuid string, product_code string")
    formed, top_k = [], quality.top_k

    def counted(df, *args):
        formed.append(df.count() if "customers" in df.columns else 0)
        return top_k(df, *args)

    monkeypatch.setattr(quality, "top_k", counted)
    got = quality.product_co_purchase_pairs(SimpleNamespace(orders=orders), 50).collect()
    expected = sorted((f"m{m} p{a}", f"m{m} p{b}", 40) for m in range(30) for a, b in ((0, 1), (0, 2), (1, 2)))[:50]
    assert [tuple(r) for r in got] == expected
    assert max(formed) == 90


def test_distinct_customers_stay_within_five_percent(spark):
    orders = spark.range(60_000).selectExpr("concat('s', id % 3) store_code", "concat('u', id % 30000) user_uuid")
    exact = {r["store_code"]: r["n"] for r in
             orders.distinct().groupBy("store_code").count().toDF("store_code", "n").collect()}
    got = analytics.approx_distinct_customers_per_store(orders).collect()
    assert len(got) == 3
    for row in got:
        assert row[1] == pytest.approx(exact[row["store_code"]], rel=0.05)
