"""Cards used in two places against a comparison of all pairs, and an anonymous copy of the sales."""

from __future__ import annotations

import math
import os
import random
import re
from itertools import combinations
from types import SimpleNamespace

from pyspark.sql import functions as F

import oracle
from tillstar.operators.cleaning import clean_date_events
from tillstar.plans import anonymous, quality
from tillstar.plans.card_travel import cards_in_two_places
from tillstar.plans.warehouse import Warehouse
from tillstar.sources.releases import Releases

STORES = [(0, "A", 51.5, -0.1), (1, "B", 48.9, 2.3), (2, "C", -33.9, 151.2), (3, "D", 40.7, -74.0), (4, "E", None, 1.0), (5, "F", 95.0, 1.0)]


def _km(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in store[2:]] for store in (a, b))
    return 2 * 6371.0088 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_every_impossible_journey_is_found_once(spark):
    # Made-up card numbers; one of them is used far more often than the others.
    draw = random.Random(5)
    lines = [(draw.choice(["1", "1", "1", "2", "3", None]), draw.choice("ABCDEFX"), draw.randrange(96)) for _ in range(300)]
    orders = spark.createDataFrame([(c, s, str(h)) for c, s, h in lines], "card_number string, store_code string, date_uuid string")
    dates = spark.createDataFrame([(str(h), 2020, 2, 27 + h // 24 if h < 72 else None, f"{h % 24:02}:00:00", "x") for h in range(96)],
                                  "date_uuid string, year int, month int, day int, timestamp string, time_period string")
    stores = spark.createDataFrame(STORES, "store_id bigint, store_code string, latitude double, longitude double")
    found = cards_in_two_places(SimpleNamespace(orders=orders, date_events=dates, stores=stores))
    place = {s[1]: s for s in STORES[:4]}
    uses = sorted({(c, h, place[s][0], s) for c, s, h in lines if c and s in place and h < 72})
    expected = [(a[0], a[2], b[2], b[1] - a[1]) for a, b in combinations(uses, 2)
                if a[0] == b[0] and a[3] != b[3] and _km(place[a[3]], place[b[3]]) > 900 * (b[1] - a[1])]
    got = [(r["card_number"], r["first_store_id"], r["second_store_id"], round(r["hours_apart"])) for r in found.collect()]
    assert expected and sorted(got) == sorted(expected)


def _made_up(spark, lines, stores):
    orders = spark.createDataFrame(lines, "card_number string, store_code string, date_uuid string")
    dates = spark.createDataFrame([(str(h), 2020, 2, 27 if h < 20 else None, f"{h:02}:00:00", "x") for h in range(24)],
                                  "date_uuid string, year int, month int, day int, timestamp string, time_period string")
    return SimpleNamespace(orders=orders, date_events=dates, stores=spark.createDataFrame(
        stores, "store_id bigint, store_code string, latitude double, longitude double"))


def test_stores_with_repeated_or_missing_ids_and_codes(spark):
    # Made-up stores: one row comes twice, a code has two stores, an id has two codes, one store has no id and one no code.
    stores = [(0, "A", 51.5, -0.1), (0, "A", 51.5, -0.1), (1, "A", 50.5, -0.1), (2, "B", -33.9, 151.2), (2, "C", 40.7, -74.0), (None, "D", 35.7, 139.7), (6, None, 1.0, 1.0)]
    lines = [(c, s, str(h)) for c in ("1", None) for s in ("A", "B", "C", "D", None, "X") for h in (1, 1, 3, 21)]
    found = cards_in_two_places(_made_up(spark, lines, stores))
    uses = {("1", h, -1 if s[0] is None else s[0], s) for h in (1, 3) for s in stores if s[1]}
    expected = [(a[1:3], b[1:3]) for a in uses for b in uses
                if a[1:3] < b[1:3] and a[3][1] != b[3][1] and _km(a[3], b[3]) > 900 * (b[1] - a[1])]
    got = [((r["first_time"].hour, -1 if r["first_store_id"] is None else r["first_store_id"]),
            (r["second_time"].hour, -1 if r["second_store_id"] is None else r["second_store_id"])) for r in found.collect()]
    assert expected and sorted(got) == sorted(expected)
    assert cards_in_two_places(_made_up(spark, [], stores)).count() == 0


def test_lines_and_their_times_are_joined_once(spark, monkeypatch):
    w = _made_up(spark, [("1", "A", "1"), ("1", "C", "2")], STORES)
    w.date_events = clean_date_events(w.date_events.select(*(F.col(c).cast("string") for c in w.date_events.columns)))
    plans, kind = [], type(w.orders)
    keep = kind.checkpoint

    def checkpoint(self, *args, **options):
        plans.append(self._jdf.queryExecution().optimizedPlan().toString())
        return keep(self, *args, **options)

    monkeypatch.setattr(kind, "checkpoint", checkpoint)
    found = cards_in_two_places(w)
    assert found.count() == 1
    assert [plan.count("Join Inner, (date_uuid") for plan in plans] == [1]
    assert not any("Filter" in line and "gettimestamp" in line for line in plans[0].splitlines())
    assert "date_uuid" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_anonymous_copy_joins_as_before_and_names_nobody(spark, data_root, scratch):
    w = Warehouse.from_sources(spark, os.path.join(data_root, "odd"))
    lines = anonymous.publish_anonymous_sales(w, scratch)
    copy = {name: Releases(spark, scratch).read(name) for name in ("customers", "cards", "date_events")}
    assert lines.columns == ["customer_key", "card_key", "date_key", "store_code", "product_code", "product_quantity"]
    assert copy["customers"].columns == ["customer_key", "country"]
    assert copy["cards"].columns == ["card_key", "card_provider", "expiry_date"]
    for rows, key, table, column in ((w.users, "user_uuid", "customers", "customer_key"), (w.cards, "card_number", "cards", "card_key"),
                                     (w.date_events, "date_uuid", "date_events", "date_key")):
        assert copy[table].count() == rows.count()
        assert lines.join(copy[table], column).count() == w.orders.join(rows, key).count()
        sizes = [sorted(r["count"] for r in t.groupBy(F.col(c).alias("k")).count().collect())
                 for t, c in ((lines, column), (w.orders, key))]
        assert sizes[0] == sizes[1]
        assert lines.filter(F.col(column).isNull()).count() == w.orders.filter(F.col(key).isNull()).count()
        assert lines.join(w.orders, lines[column].contains(w.orders[key])).count() == 0


def test_another_secret_gives_other_keys(spark):
    rows = spark.createDataFrame([("a",), ("A",), ("a ",), (None,)], "user_uuid string")
    keys = [[r[0] for r in rows.select(anonymous.stand_in("user_uuid", s)).collect()] for s in ("one", "two", "one")]
    assert keys[0] == keys[2] and keys[0][3] is None
    assert len({*keys[0], *keys[1]}) == 7


def test_an_empty_table_has_a_profile(spark):
    profile = quality.profile_columns(spark.createDataFrame([], "a string, b int"), "t")
    assert oracle.normalised(profile.collect()) == oracle.normalised([("t", c, 0, 0, 0, 0, 0, None) for c in "ab"])
