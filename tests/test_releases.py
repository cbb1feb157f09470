"""Tables become current together or not at all."""

from __future__ import annotations

import os

import pytest

from tillstar.sources import releases as module
from tillstar.sources.catalog import base_tables, land_tables
from tillstar.sources.releases import Releases


def sizes(releases, number=None):
    return {table: releases.read(table, number).count() for table in releases.paths(number)}


def test_a_stop_at_any_step_leaves_the_last_release(spark, scratch, monkeypatch):
    releases = Releases(spark, scratch)
    assert releases.paths() == {} and releases.numbers() == []
    releases.publish({"a": releases.write("a", spark.range(1)), "b": releases.write("b", spark.range(2))})

    def stop(*_):
        raise RuntimeError("stopped")

    with pytest.raises(Exception):
        releases.write("a", spark.range(3).selectExpr("raise_error('stopped') AS id"))
    written = {"a": releases.write("a", spark.range(3)), "b": releases.write("b", spark.range(4))}
    with monkeypatch.context() as patch:
        patch.setattr(module, "rename", stop)  # the moment before the release exists
        with pytest.raises(RuntimeError):
            releases.publish(written)
    assert sizes(releases) == {"a": 1, "b": 2}
    assert releases.publish(written) == 2
    assert sizes(releases) == {"a": 3, "b": 4} and sizes(releases, 1) == {"a": 1, "b": 2}


def test_other_tables_stay_and_old_folders_are_listed(spark, scratch):
    releases = Releases(spark, scratch)
    first = releases.write("a", spark.range(1))
    releases.publish({"a": first, "b": releases.write("b", spark.range(2))})
    for n in (5, 6):
        releases.publish({"a": releases.write("a", spark.range(n))})
    assert sizes(releases) == {"a": 6, "b": 2}
    assert releases.unused(keep=2) == [first] and releases.unused(keep=3) == []


def test_unpublished_copies_are_taken_over_once(spark, scratch):
    releases = Releases(spark, scratch)
    left = releases.write("a", spark.range(1), "s1")
    assert releases.write("a", spark.range(1), "s1") == left != releases.write("a", spark.range(1), "s2")
    releases.publish({"a": left})
    assert releases.write("a", spark.range(1), "s1") != left


def test_only_base_tables_of_the_schema_land_once(spark, scratch):
    listing = [("public", "sales", "BASE TABLE"), ("public", "sales", "BASE TABLE"), ("public", "recent", "VIEW"),
               ("archive", "sales", "BASE TABLE"), ("archive", "old", "BASE TABLE"), ("public", "empty", "BASE TABLE")]
    names = base_tables(spark.createDataFrame(listing, "table_schema string, table_name string, table_type string"))
    assert names == ["empty", "sales"]
    rows = {"sales": spark.range(3).selectExpr("id", "'x' AS note").union(spark.sql("SELECT 1L, NULL")), "empty": spark.range(0)}
    landed = land_tables(spark, names, rows.__getitem__, scratch)
    assert sorted(map(tuple, landed.collect())) == [("empty", 1, 0), ("sales", 2, 4)]
    assert sorted(os.listdir(scratch)) == names
    assert land_tables(spark, [], rows.__getitem__, scratch).count() == 0
