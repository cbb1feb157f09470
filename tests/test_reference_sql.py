"""Every query with reference SQL agrees with DuckDB over the raw tables."""

from __future__ import annotations

import os

import pytest

import oracle
from tillstar.plans import jobs
from tillstar.plans.sql import available, reference_sql


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, data_root, sample, name):
    source = os.path.join(data_root, sample)
    got, expected = oracle.compare(getattr(jobs, name)(spark, source), reference_sql(name), source)
    assert got == expected
