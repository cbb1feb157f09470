"""The mix meets its targets, whatever the partitioning."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillstar.llm import mixing
from tillstar.llm.mixing import MixRule, mix_documents, plan_mix, source_targets, with_copies


def test_targets_share_the_excess():
    # 150 % of 400 is 600; a (weight 5) and null (weight 5) stop at twice their size.
    sizes = {None: 10, "b": 100, "a": 50, "c": 240}
    got = source_targets(sizes, MixRule())
    assert got["a"] == 100 and got[None] == 20
    assert got["b"] == 200 and got["c"] == pytest.approx(280)


def test_share_above_limit_takes_everything_twice():
    assert source_targets({"a": 3, "b": 4}, MixRule(share=9)) == {"a": 6, "b": 8}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_taken_words_come_near_the_target(sample, name):
    docs = sample(name)
    rows = with_copies(docs, plan_mix(docs)).select("doc_id", "text", "source", "mix.*").collect()
    assert len(rows) == docs.count()
    taken, target, sizes, left_out = Counter(), {}, Counter(), {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert 0 <= r.copies <= 2
        taken[r.source] += r["size"] * r.copies
        sizes[r.source] += r["size"]
        target[r.source] = r.target
        if r["size"] and r.copies == int(r.target // r.source_size):
            left_out.setdefault(r.source, []).append(r["size"])
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, words in target.items():
        # Less is missing than any document left out would add.
        assert -1 <= words - taken[source] <= max(0.001 * words + 1, min(left_out.get(source, [0])))
        assert taken[source] == pytest.approx(words, rel=0.03)


def test_reruns_agree(sample):
    docs = sample("sf0.001")
    a, b = (sorted((r.doc_id, r.mix.copies) for r in with_copies(d, plan_mix(d)).collect())
            for d in (docs, docs.repartition(7)))
    assert a == b


def test_mixed_rows_repeat_whole_documents(make_docs):
    docs = make_docs((1, "a b", "en", "s"), (2, None, None, None), (3, "", "en", "t"))
    mixed = mix_documents(docs, MixRule(share=2))
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect())[1] == 2


def test_empty_table(make_docs):
    assert mix_documents(make_docs()).count() == 0

def test_large_ranges_are_refined_in_steps(sample, monkeypatch):
    docs = sample("sf0.01")
    taken = lambda: sorted((r.doc_id, r.mix.copies) for r in with_copies(docs, plan_mix(docs)).collect())
    at_once = taken()
    monkeypatch.setattr(mixing, "FEW_DOCS", 4)
    assert taken() == at_once


def test_columns_named_like_the_plan_stay(make_docs):
    docs = make_docs((1, "a b", "en", "s"), (2, "c", "en", "t")) \
        .withColumns({name: F.lit(7) for name in ("target", "whole", "ranges", "source_size", "size", "key", "place")})
    mixed = mix_documents(docs, MixRule(share=2))
    assert mixed.columns == docs.columns and mixed.filter("target = 7 and whole = 7").count() == 4


@pytest.mark.parametrize("shared", [None, 7])
def test_documents_that_share_an_id_are_taken_one_by_one(make_docs, shared):
    # Made-up texts of ten words.
    docs = make_docs(*((shared if i % 3 else i, f"t{i}" + " a" * 9, "en", "s") for i in range(300)))
    taken = [r["size"] * r.copies for r in with_copies(docs, plan_mix(docs)).select("mix.*").collect()]
    assert 4490 <= sum(taken) <= 4500


def test_repeated_rows_beyond_the_budget_are_passed_over(make_docs):
    # The repeats hold 600 words and never fit into the 575 that are left; the others hold 550.
    docs = make_docs(*[(1000, "x" + " a" * 9, "en", "s")] * 60, *((i, f"t{i}" + " a" * 9, "en", "s") for i in range(55)))
    taken = [r["size"] * r.copies for r in with_copies(docs, plan_mix(docs)).select("mix.*").collect()]
    assert sum(taken) == 1150 + 550


def test_the_plan_needs_no_python_workers(make_docs):
    plan = plan_mix(make_docs((1, "a b", None, "x"), (2, "c d e", None, None)))
    assert "ExistingRDD" not in plan._jdf.queryExecution().toString() and plan.count() == 2
    assert plan_mix(make_docs((1, "a", None, "x")).limit(0)).count() == 0
