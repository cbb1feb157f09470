"""Exact copies against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from tillstar.llm.exact_dedup import drop_exact_copies, exact_copies


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[fold(text)].append(doc_id)
    return sorted((i, max(g), len(g), i == max(g), hashlib.sha256(fold(t).encode()).hexdigest())
                  for i, t in rows for g in [groups[fold(t)]])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_matches_dictionary(sample, name):
    docs = sample(name)
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, exact_copies(docs).collect())) == expected(rows)


def test_odd_rows(make_docs):
    rows = [(1, None), (2, ""), (3, "Ärger A"), (4, "Ärger a"), (5, "ärger a"), (6, " a"), (7, "a"),
            (8, "x" * 300_000), (9, "X" * 300_000), (-3, "İ"), (0, "i̇")]
    assert sorted(map(tuple, exact_copies(make_docs(*rows)).collect())) == expected(rows)


def test_repeated_row_is_one_document(make_docs):
    got = exact_copies(make_docs((1, "a"), (1, "a"), (0, "A"))).collect()
    assert sorted((r.doc_id, r.kept, r.group_size) for r in got) == [(0, False, 3), (1, True, 3), (1, True, 3)]


def test_drop_keeps_columns_and_one_text(make_docs):
    docs = make_docs((1, "a", "en", "s"), (2, "A", "de", "s"), (3, None), (4, "b")).toDF("doc_id", "text", "digest", "salt", "id")
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def test_drop_keeps_one_of_repeated_rows(make_docs):
    docs = make_docs((1, "a"), (1, "a"), (0, "A"), (2, "b"), (2, "c"), (None, "d"), (None, "D"), (None, "e"), (None, None))
    kept = drop_exact_copies(docs.unionByName(docs)).collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept) == [
        (0, ""), (0, "d"), (0, "e"), (1, "a"), (2, "b"), (2, "c")]


def test_empty_table(make_docs):
    assert exact_copies(make_docs()).count() == 0
