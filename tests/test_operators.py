"""Distributed operators against brute-force answers on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillstar.operators.geo import pairs_within
from tillstar.operators.graph import bipartite_components, connected_components
from tillstar.operators.sequence import global_rank, max_before, next_within, rank_by_counts


def test_global_rank_matches_sql_rank(spark):
    rng = random.Random(7)
    values = [rng.choice([1, 2, 2, 3, 5, 8, 8, 8, 13]) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    for ascending in (True, False):
        got = {r["id"]: r["rank"] for r in global_rank(df, "v", ascending, num_ranges=5).collect()}
        want = {i: 1 + sum((w < v) if ascending else (w > v) for w in values)
                for i, v in enumerate(values)}
        assert got == want
        by_counts = {r["id"]: r["rank"] for r in rank_by_counts(df, "v", ascending).collect()}
        assert by_counts == want


def test_next_within_and_max_before(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([2001, 2002]), rng.randint(0, 40)) for i in range(200)]
    df = spark.createDataFrame(rows, "idx int, g int, t int")
    def key(row):
        return tuple((v is None, v or 0) for v in row)

    got = sorted(((r["g"], r["t"], r["nxt"]) for r in
                  next_within(df, "g", "t", "nxt", num_ranges=4).collect()), key=key)
    want = []
    for g in (2001, 2002):
        ts = sorted(t for _, gg, t in rows if gg == g)
        want += [(g, t, ts[i + 1] if i + 1 < len(ts) else None) for i, t in enumerate(ts)]
    assert got == sorted(want, key=key)
    mb = {r["idx"]: r["hw"] for r in max_before(df, "idx", "t", "hw", num_ranges=4).collect()}
    assert mb == {i: (max(t for j, _, t in rows if j < i) if i else None) for i, _, _ in rows}


def test_bipartite_components(spark):
    edges = [("u1", "c1"), ("u2", "c1"), ("u2", "c2"), ("u3", "c2"), ("u4", "c9"), ("u5", None)]
    df = spark.createDataFrame(edges, "u string, c string")
    got = {r["u"]: r["component"] for r in bipartite_components(df, "u", "c").collect()}
    assert got == {"u1": "u1", "u2": "u1", "u3": "u1", "u4": "u4"}


def test_pairs_within_matches_all_pairs(spark):
    rng = random.Random(11)
    pts = [(i, 51.0 + rng.random() * 0.5, -1.0 + rng.random() * 0.8) for i in range(60)]
    pts.append((99, 89.99, 10.0))
    pts.append((100, 89.99, -170.0))
    df = spark.createDataFrame(pts, "id int, lat double, lon double")
    got = {(r["id_a"], r["id_b"]) for r in pairs_within(df, "id", "lat", "lon", 10.0).collect()}
    import math

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        dp, dl = p2 - p1, math.radians(b[2] - a[2])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))

    want = {(a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and hav(a, b) <= 10.0}
    assert got == want and (99, 100) in want


def test_order_facts_written_by_year(spark, data_root, scratch):
    import os
    from tillstar.plans import jobs
    from tillstar.plans.analytics import write_order_facts
    wide = jobs.order_facts_enriched(spark, os.path.join(data_root, "sf0.001"))
    target = write_order_facts(wide, os.path.join(scratch, "order_facts"))
    years = {name for name in os.listdir(target) if name.startswith("year=")}
    assert "year=__HIVE_DEFAULT_PARTITION__" in years or len(years) > 1
    assert spark.read.parquet(target).count() == wide.count()


def test_components_of_a_long_chain(spark):
    """Each customer shares a card with the next one only."""
    edges = [(i, c) for i in range(300) for c in (i, i + 1)] + [(900, 900), (901, 900), (950, None)]
    got = bipartite_components(spark.createDataFrame(edges, "u long, c long"), "u", "c").collect()
    assert {r["u"]: r["component"] for r in got} == {**dict.fromkeys(range(300), 0), 900: 900, 901: 900}


@pytest.mark.parametrize("edges, components, tables", [
    ([(1, 2), (1, 3), (4, 5), (6, 6)], {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}, 1),  # stars around their smallest nodes
    ([(3, 1), (3, 2), (3, 4), (None, 7)], {1: 1, 2: 1, 3: 1, 4: 1}, 2),
    ([], {}, 1),
])
def test_components_end_once_they_are_stars(spark, monkeypatch, edges, components, tables):
    df, made = spark.createDataFrame(edges, "a long, b long"), []
    checkpoint = type(df).checkpoint
    monkeypatch.setattr(type(df), "checkpoint", lambda self, *a: made.append(1) or checkpoint(self, *a))
    assert {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()} == components
    assert len(made) == tables
