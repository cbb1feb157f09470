"""Linked groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from tillstar.llm import ngram_join
from tillstar.llm.ngram_join import keep_one_of_similar, similar_documents


def brute_force(rows):
    sets, parent = {}, {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        parent[doc_id] = doc_id

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and sets[b] and 4 * len(sets[b]) <= 5 * len(sets[a]) and 4 * len(sets[a]) <= 5 * len(sets[b]):
                common = len(sets[a] & sets[b])
                if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                    a_, b_ = sorted((root(a), root(b)))
                    parent[b_] = a_
    return sorted((i, len(sets[i]), root(i)) for i in ids)


def test_sample(sample):
    docs = sample("odd")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, similar_documents(docs).collect())) == brute_force(rows)


def test_chains_and_large_groups(make_docs, monkeypatch):
    """Near copies of few bases, drifting apart, with a passage common to all (made-up words)."""
    monkeypatch.setattr(ngram_join, "_OFTEN", 2)
    draw = random.Random(5)
    common = [f"c{i}" for i in range(40)]
    rows = []
    for base in range(4):
        words = [f"w{base}_{i}" for i in range(120)]
        for _ in range(60):
            if draw.random() < 0.5:  # each step changes the last one, so ends of a chain differ
                words = list(words)
                words[draw.randrange(120)] = f"x{len(rows)}"
            rows.append((1000 - len(rows), " ".join(words + (common if base % 2 else []))))
    rows += [(2000 + i, " ".join([*common, *[f"u{i}_{k}" for k in range(i % 40)]])) for i in range(80)]
    rows += [(-1, None), (-2, ""), (-3, " \n"), (-4, "one"), (-5, "ONE"), (-6, "one two"), (-7, "É a b c d e"), (-8, "é a b c d e")]
    assert sorted(map(tuple, similar_documents(make_docs(*rows)).collect())) == brute_force(rows)


def test_one_stays(make_docs):
    text = " ".join(map(str, range(300)))
    docs = make_docs((5, text), (3, text + " x"), (9, "other"), (7, None)).toDF("doc_id", "text", "digest", "id", "n")
    kept = keep_one_of_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 9]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_link(make_docs, rows):
    assert [tuple(r) for r in similar_documents(make_docs(*rows)).collect()] == [(i, 0, i) for i, _ in rows]


def test_documents_without_an_id_are_compared_too(make_docs):
    # Made-up words.
    text, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    docs = make_docs((7, text), (None, f"{text} more"), (None, other), (None, f"{other} more"), (None, "short"), (None, None))
    kept = [(r.doc_id, (r.text or "")[:2]) for r in keep_one_of_similar(docs).collect()]
    assert sorted(kept, key=str) == [(7, "a0"), (None, ""), (None, "b0"), (None, "sh")]


def test_unrelated_documents_that_share_an_id_stay(make_docs):
    """Made-up words."""
    text, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    docs = make_docs((1, text), (1, other), (0, f"{text} more"), (2, "short one"), (2, f"{other} more"))
    assert sorted((r.doc_id, r.text[:2]) for r in keep_one_of_similar(docs).collect()) == [(0, "a0"), (1, "b0"), (2, "sh")]
    groups = sorted((r.doc_id, r.component_id) for r in similar_documents(docs).collect())
    assert groups == [(0, 0), (1, 0), (1, 1), (2, 1), (2, 2)]


def test_one_large_group_with_outliers(make_docs, monkeypatch):
    """Copies with so many changed words (made up) that many pairs lie about the threshold."""
    monkeypatch.setattr(ngram_join, "_LONG", 4)
    monkeypatch.setattr(ngram_join, "_STARS", 2)
    draw, rows = random.Random(8), []
    for i in range(260):
        words = [f"w{k}" for k in range(150)]
        for _ in range(draw.choice([1, 2, 3, 4, 5, 6])):
            at = draw.randrange(148)
            words[at:at + draw.choice([1, 2])] = draw.choice([[f"x{i}"], [], ["again"]])
        rows.append((i, " ".join(words)))
    assert sorted(map(tuple, similar_documents(make_docs(*rows)).collect())) == brute_force(rows)
