"""Held-out accuracy, and code lengths against a plain context tree."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillstar.llm.language_id import _gram_counts, build_model, identify, keep_identified, train


def test_held_out_accuracy(sample):
    docs = sample("sf0.01")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs.filter(~held_out))
    got = identify(docs, model).join(docs.filter(held_out), "doc_id").select("lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in got) > 0.98 * len(got) > 250
    assert all(0 <= r.score <= 1 for r in got)


def plain_bits(train_text: bytes, text: bytes) -> float:
    seen = defaultdict(Counter)
    data = b"   " + train_text
    for i in range(3, len(data)):
        for k in range(4):
            seen[data[i - k:i]][data[i]] += 1
    bits, data = 0.0, b"   " + text
    for i in range(3, len(data)):
        for k in (3, 2, 1, 0):
            after = seen.get(data[i - k:i])
            if after and after[data[i]]:
                bits += math.log2((after.total() + len(after)) / after[data[i]])
                break
            if after:
                bits += math.log2((after.total() + len(after)) / len(after))
        else:
            bits += 8
    return bits


def test_code_lengths():
    import pyarrow as pa

    texts = {"a": b"the cat sat on the mat. the end", "b": b"le chat est sur le tapis; \xc3\xa9t\xc3\xa9"}
    grams = {}
    for name, text in texts.items():
        (batch,) = _gram_counts(iter([pa.RecordBatch.from_arrays([pa.array([name]), pa.array([text])], ["lang", "text"])]))
        grams[name] = batch.column(1).to_numpy(), batch.column(2).to_numpy()
    model = build_model(grams)
    asked = [b"the cat", b"chat zzz \xc3\xa9", b"q", b"tapis sat on"]
    want = [[plain_bits(texts[name], t) for name in model.languages] for t in asked]
    assert np.allclose(model.code_lengths(asked) / 1024, want, atol=0.02)


def test_texts_without_letters_and_odd_rows(make_docs):
    docs = make_docs((1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "fr"), (4, "", None),
                     (5, "12 34 ?!", "en"), (6, "the cat " * 40_000), (6, "the cat"), (7, "le chat", None))
    got = sorted((r.doc_id, r.lang_pred) for r in identify(docs, train(docs)).collect())
    assert got == [(1, "en"), (2, "fr"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "en"), (7, "fr")]


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_without_labels(make_docs, rows):
    docs = make_docs(*rows)
    assert [r.lang_pred for r in identify(docs, train(docs)).collect()] == ["und"] * len(rows)


def test_kept_documents_get_the_predicted_language(make_docs):
    docs = make_docs((1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, "le chat"), (4, "12 ?!", "en"),
                     (5, None, "fr"), (6, ""))
    kept = keep_identified(docs, train(docs))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, "en"), (2, "fr"), (3, "fr")]


def test_unlabelled_documents_are_kept(spark, make_docs):
    docs = make_docs((1, "the cat"), (2, "12 ?!"), (3, None), (4, "le chat"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, None), (4, None)]
