"""Best inner products against a full comparison."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tillstar.llm import vector_search
from tillstar.llm.vector_search import search

VECTORS = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, every):
    good = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, v in good:
        if q % every == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in good if i != q)[:10]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sample(sample, monkeypatch, name):
    monkeypatch.setattr(vector_search, "ROW_BLOCK", 200)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    table = sample(name, "embeddings")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got = search(table, F.col("vec_id") % 25 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 25)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]),
            (6, [float("inf"), 1.0]), (7, [-1.0]), (8, []), (10, [0.5, -0.5, 9.0])]
    got = search(spark.createDataFrame([(i, v, None) for i, v in rows], VECTORS), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)


def test_empty_table(spark):
    assert search(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
