"""Every query runs on a sample and keeps one row per document where it promises so."""

from __future__ import annotations

import os

import pytest

from tillstar.llm import queries

PER_DOCUMENT = ["document_languages", "similar_document_groups", "exact_copy_decisions", "mixed_document_sizes",
                "stored_token_ids", "unigram_token_counts"]


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_row_per_document(spark, data_root, name):
    got = getattr(queries, name)(spark, os.path.join(data_root, "sf0.001"))
    assert got.count() == got.select("doc_id").distinct().count() == 200
