"""Changed source rows are applied once, and stored totals follow them."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tillstar.plans import changes, monthly_totals
from tillstar.plans.analytics import monthly_revenue_by_store_type
from tillstar.plans.card_links import relink_order_cards
from tillstar.schemas import DIM_CARDS, DIM_DATE_EVENTS, DIM_STORES, FACT_ORDERS, RAW_ORDERS, RAW_PRODUCTS
from tillstar.sources import releases as module
from tillstar.sources.releases import Releases


def rows(spark, schema, given):
    """Rows with the given fields; the others are null."""
    return spark.createDataFrame([tuple(r.get(name) for name in schema.names) for r in given], schema)


def orders(spark, *given):
    names = ("index", "product_code", "product_quantity", "store_code", "date_uuid")
    return rows(spark, RAW_ORDERS, [dict(zip(names, g)) for g in given])


def products(spark, *given):
    fields = dict(weight="1kg", category="toys", EAN="1", date_added="2020-01-01", uuid="u-1", removed="Still_available", product_name="n")
    return rows(spark, RAW_PRODUCTS, [fields | dict(zip(("_c0", "product_code", "product_price"), g)) for g in given])


FIRST = [(1, "a", 1, "s", "d1"), (2, "a", 2, "s", "d2"), (3, "b", 1, "s", "d1"), (3, "b", 1, "s", "d1"), (4, "b", 5, "t", "d2"),
         (5, "a", 1, "s", "ABCDEFGHIJ"), (6, None, 1, None, None)]
# 1 changed, 2 gone, 3 has one copy more, 4 is dropped by the load, 5 no longer is, 7 is new.
SECOND = [(1, "a", 9, "s", "d1"), *[(3, "b", 1, "s", "d1")] * 3, (4, "b", 5, "t", "ABCDEFGHIJ"), (5, "a", 1, "s", "d1"),
          (6, None, 1, None, None), (7, "b", 2, "t", "d1")]


def test_only_changes_are_reported_and_the_table_equals_a_full_load(spark, scratch, monkeypatch):
    def refresh(given):
        return {(r.source_key, r.change) for r in changes.refresh_changed_rows(spark, {"orders_table": orders(spark, *given)}, scratch).collect()}

    def held(number=None):
        return sorted(Releases(spark, scratch).read("orders_table", number).select("index", "product_quantity").collect())

    assert refresh(FIRST) == {(n, "inserted") for n in (1, 2, 3, 4, 6)}
    first = held()
    with monkeypatch.context() as patch:
        patch.setattr(module, "rename", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            refresh(SECOND)
    assert held() == first
    assert refresh(SECOND) == {(1, "updated"), (2, "deleted"), (3, "updated"), (4, "deleted"), (5, "inserted"), (7, "inserted")}
    assert held() == [(1, 9), (3, 1), (3, 1), (3, 1), (5, 1), (6, 1), (7, 2)] and held(1) == first
    assert refresh(SECOND) == set() and Releases(spark, scratch).numbers() == [1, 2]
    assert refresh([]) == {(n, "deleted") for n in (1, 3, 5, 6, 7)} and held() == []


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    before, after = (changes.source_digests(spark.createDataFrame([row], "k long, a string, b string"), "k")
                     for row in ((1, "x", None), (1, None, "x")))
    assert changes.changed_keys(before, after).count() == 1 and changes.changed_keys(before, before).count() == 0


def test_changed_numbers_are_found_without_sorting(spark):
    before, after = (changes.source_digests(spark.createDataFrame(given, "k long, a string"), "k") for given in (
        [(1, "x"), (2, "x"), (3, "x"), (3, "x"), (None, "x")], [(1, "x"), (2, "y"), (3, "x"), (4, "x"), (None, "y")]))
    found = changes.changed_keys(before, after)
    assert {r.source_key for r in found.collect()} == {2, 3, 4, None}
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()


def test_restated_revenue_equals_a_computation_from_scratch(spark, scratch):
    stores = rows(spark, DIM_STORES, [{"store_code": "s", "store_type": "Local"}, {"store_code": "t"}])
    dates = rows(spark, DIM_DATE_EVENTS, [{"date_uuid": "d1", "year": 2020, "month": 1}, {"date_uuid": "d2", "year": 2020, "month": 2}])
    catalogues = [[(0, "a", "£2.00"), (1, "b", "£0.50")], [(0, "a", "£3.00"), (1, "b", "£0.50"), (2, "b", "£0.25")]]
    published = {}
    for given, catalogue in ((FIRST, catalogues[0]), (FIRST, catalogues[1]), (SECOND, catalogues[1]), (SECOND, catalogues[1])):
        sources = {"orders_table": orders(spark, *given), "product_catalog": products(spark, *catalogue)}
        report = monthly_totals.restate_monthly_revenue(spark, sources, stores, dates, scratch).collect()
        now = Releases(spark, scratch)
        scratch_rows = monthly_revenue_by_store_type(now.read("orders_table"), now.read("dim_products"), stores, dates).collect()
        restated = {tuple(r[:3]): r.restated_sales for r in report if r.restated_sales is not None}
        assert restated == {tuple(r[:3]): r.total_sales for r in scratch_rows}
        assert {tuple(r[:3]): r.published_sales for r in report if r.published_sales is not None} == published
        published = restated
    assert published[(2020, 1, "Local")] == Decimal("32.25")


def test_cards_are_linked_by_equal_numbers_then_by_digits(spark):
    cards = rows(spark, DIM_CARDS, [{"card_number": n} for n in ("?12", "0 34", "0 34", "5-6", "56?", "56", "???", "7 8", "78?")])
    expected = {"?12": "?12", "12": "?12", "034": "0 34", "34": None, "56": "56", "5 6": None, "???": "???", "??": None, "78": None, None: None}
    lines = rows(spark, FACT_ORDERS, [{"index": i, "card_number": n} for i, n in enumerate([*expected, "12", None])])
    got = relink_order_cards(lines, cards).select("given_card_number", "card_number").collect()
    assert len(got) == len(expected) + 2 and all(expected[r[0]] == r[1] for r in got)
