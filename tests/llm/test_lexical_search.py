"""Rankings against a score of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tillstar.llm import lexical_search
from tillstar.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k=20):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        found = []
        for i, c, n in counted:
            m = 75 + 25 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0 and i is not None:
                found.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def pairs(table, name):
    return [(r[name], r.text) for r in table.select(name, "text").collect()]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sample(sample, monkeypatch, name):
    monkeypatch.setattr(lexical_search, "BLOCK", 150)
    monkeypatch.setattr(lexical_search, "QUERY_GROUP", 15)
    docs, items = sample(name), sample(name, "benchmark")
    got = rank_documents(docs, items)
    assert sorted(map(tuple, got.collect())) == brute_force(pairs(docs, "doc_id"), pairs(items, "item_id"))


def test_ties_repeats_and_odd_texts(spark, make_docs, monkeypatch):
    """Made-up words, many documents with one score, and texts without terms."""
    monkeypatch.setattr(lexical_search, "BLOCK", 9)
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(["one", "Two", "three", "été", "x9", "rare" + str(i % 50)], k=draw.randint(0, 9)))) for i in range(200)]
    rows += [(500 + i, "one two") for i in range(40)] + [(7, "one two"), (None, "one two rare1"), (-1, None), (-2, " .,- ")]
    rows.append((900, "one two three " * 20_000))
    items = [(1, "ONE two, one"), (2, None), (3, "unknown"), (4, "rare1 ÉTÉ été x9"), (5, "")]
    got = rank_documents(make_docs(*rows), spark.createDataFrame(items, "item_id bigint, text string"), k=7)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, items, 7)


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert rank_documents(make_docs((1, "a")).limit(0), items).count() == 0
    assert rank_documents(make_docs((1, "a")), items.limit(0)).count() == 0
