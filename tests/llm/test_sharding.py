"""Shards of even sizes that keep copies together."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tillstar.llm.sharding import best_fit_decreasing, fill_evenly, shard_documents


def plain_best_fit(sizes, capacity):
    rooms, where = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(room, s) for s, room in enumerate(rooms) if room >= sizes[i]]
        if not fits:
            rooms.append(capacity)
            fits = [(capacity, len(rooms) - 1)]
        where[i] = min(fits)[1]
        rooms[where[i]] -= sizes[i]
    return [where[i] for i in range(len(sizes))]


@pytest.mark.parametrize("seed", range(8))
def test_best_fit_matches_a_plain_search(seed):
    draw = random.Random(seed)
    sizes = [draw.randint(1, draw.choice([20, 100])) for _ in range(draw.choice([0, 1, 40, 1500]))]
    assert best_fit_decreasing(np.array(sizes, np.int64), 100).tolist() == plain_best_fit(sizes, 100)


def test_few_shards_suffice():
    sizes = np.array([6, 5, 4, 3, 2, 4, 6, 5, 5])
    assert best_fit_decreasing(sizes, 10).max() + 1 == 4


@pytest.mark.parametrize("sizes", [[], [7], [10**9, 1, 1, 1], [5] * 9, [0, 0], list(range(1, 3000))])
def test_no_shard_beyond_the_last(sizes):
    found = fill_evenly(np.array(sizes, np.int64), 4)
    assert len(found) == len(sizes) and set(found.tolist()) <= {0, 1, 2, 3}


def check(docs, got, shards):
    """What must hold for any table; returns the bytes of every shard."""
    given = sorted((r.doc_id is None, r.doc_id or 0, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode()))
                   for r in docs.collect())
    rows = got.collect()
    assert given == sorted((r.doc_id is None, r.doc_id or 0, r.size, r.text_crc32) for r in rows)
    slots, held = defaultdict(list), [0] * shards
    for r in rows:
        slots[r.shard].append(r.slot)
        held[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return held


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sample(sample, name):
    docs = sample(name)
    got = shard_documents(docs, 24)
    held = check(docs, got, 24)
    # One text can exceed an even share; the shards of all others are even.
    rest = sorted(held)[:-3]
    assert max(rest) <= 1.02 * min(rest)
    if max(held) <= 1.02 * min(held):
        shards_of = got.groupBy("text_crc32", "size").agg({"shard": "max", "slot": "count"})
        assert shards_of.count() == got.select("text_crc32", "size", "shard").distinct().count()


def test_a_group_larger_than_a_shard(make_docs):
    """Half of all rows share a text, a quarter share null (made-up words)."""
    rows = [(i, "the same words " * 3) for i in range(2000)] + [(None, None)] * 1000 \
        + [(7, f"text {i} " * (i % 9)) for i in range(1000)]
    docs = make_docs(*rows).repartition(7)
    held = check(docs, shard_documents(docs, 6), 6)
    assert max(held) <= 1.05 * min(held)


def test_clashing_names_and_empty_table(make_docs):
    odd = make_docs((1, "a"), (2, "b")).toDF("doc_id", "text", "shard", "row", "size")
    assert shard_documents(odd, 3).columns == ["doc_id", "size", "text_crc32", "shard", "slot"]
    assert shard_documents(make_docs((1, "a")).limit(0), 3).count() == 0
