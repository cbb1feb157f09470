"""Helpers for the corpus operators' tests."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) or (id, text, lang, source)."""
    def make(*rows):
        full = [(*r, *(None,) * (4 - len(r)), len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCS)
    return make


@pytest.fixture(scope="session")
def sample(spark, data_root):
    """Documents with nulls and repeated texts, and the plain sample."""
    return lambda name, table="documents": spark.read.parquet(os.path.join(data_root, name, f"{table}.parquet"))
