"""Landing source files and refreshing the warehouse from them."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from tillstar.plans import pipelines
from tillstar.plans.pipelines import refresh_from_sources
from tillstar.plans.warehouse import Warehouse
from tillstar.schemas import RAW_DATE_EVENTS
from tillstar.sources.csv import read_product_catalog
from tillstar.sources.json_doc import read_json_table

HEADER = ",product_name,product_price,weight,category,EAN,date_added,uuid,removed,product_code\n"
# Made up for the test.
PRODUCT = "{0},Toy {0},£1.50,1kg,toys-and-games,123456789012{0},2020-01-0{0},1b2ca7b5-0000-4000-8000-00000000000{0},Still_avaliable,A{0}-123456b\n"
EVENT = '{"timestamp":"10:00:00","month":"1","year":"2020","day":"2","time_period":"Morning",' \
        '"date_uuid":"1b2ca7b5-0000-4000-8000-000000000009"}'


def _write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)


def test_broken_source_keeps_its_old_tables(spark, scratch):
    catalog, events = os.path.join(scratch, "catalog.csv"), os.path.join(scratch, "events.json")
    landed, warehouse = os.path.join(scratch, "landed"), os.path.join(scratch, "warehouse")

    def refresh():
        rows = refresh_from_sources(spark, {
            "date_times": lambda: read_json_table(spark, events, "records", RAW_DATE_EVENTS.names),
            "product_catalog": lambda: read_product_catalog(spark, catalog)}, landed, warehouse)
        return {r["source_name"]: (r["landed_rows"], r["loaded_rows"]) for r in rows.collect()}

    _write(catalog, HEADER + PRODUCT.format(1))
    _write(events, f"[{EVENT},{EVENT}]")
    first = refresh()
    assert first == {"product_catalog": (1, 1), "date_times": (2, first["date_times"][1])}
    assert refresh() == first

    _write(catalog, HEADER + PRODUCT.format(1) + PRODUCT.format(2))
    _write(events, f"[{EVENT},{EVENT[:40]}")
    with pytest.raises(ExceptionGroup) as failure:
        refresh()
    assert len(failure.value.exceptions) == 1
    assert spark.read.parquet(f"{landed}/date_times.parquet").count() == 2
    current = Warehouse.from_tables(spark, warehouse)
    assert current.date_events.count() == first["date_times"][1]
    assert current.products.count() == 2  # the sound source went ahead


def test_truncated_catalog_raises(spark, scratch):
    _write(os.path.join(scratch, "catalog.csv"), HEADER + PRODUCT.format(1) + PRODUCT.format(2)[:30])
    with pytest.raises(Exception, match="(?i)malformed"):
        read_product_catalog(spark, os.path.join(scratch, "catalog.csv")).collect()


def test_catalog_cut_in_its_last_cell_raises(spark, scratch):
    path = os.path.join(scratch, "catalog.csv")
    _write(path, HEADER + PRODUCT.format(1) + PRODUCT.format(2)[:-4])
    with pytest.raises(ValueError, match="malformed"):
        read_product_catalog(spark, path)


@pytest.mark.parametrize("layout, text", [
    ("records", '[{"a":"1"}]garbage{'), ("records", '[{"a":"1"}] more]'), ("columns", '{"a":{"0":"1"}} x'), ("lists", '{"a":["1"]}]')])
def test_text_after_a_document_raises(spark, scratch, layout, text):
    """The documents are damaged on purpose."""
    path = os.path.join(scratch, "damaged.json")
    _write(path, text)
    with pytest.raises(ValueError, match="malformed"):
        read_json_table(spark, path, layout, ["a"])


@pytest.mark.parametrize("layout, text", [("records", "[ ]\n"), ("columns", "{}"), ("columns", '{"a": {}}'), ("lists", '{"a":[]}')])
def test_empty_documents_are_sound(spark, scratch, layout, text):
    path = os.path.join(scratch, "empty.json")
    _write(path, text)
    assert read_json_table(spark, path, layout, ["a"]).count() == 0


def test_failed_load_leaves_the_landed_table(spark, scratch, monkeypatch):
    catalog, landed, warehouse = (os.path.join(scratch, n) for n in ("catalog.csv", "landed", "warehouse"))
    ask = (spark, {"product_catalog": lambda: read_product_catalog(spark, catalog)}, landed, warehouse)
    _write(catalog, HEADER + PRODUCT.format(1))
    refresh_from_sources(*ask)
    _write(catalog, HEADER + PRODUCT.format(1) + PRODUCT.format(2))
    with monkeypatch.context() as patch:
        patch.setattr(pipelines, "_frame", lambda w, table: w.products.selectExpr("raise_error('stopped') AS a"))
        with pytest.raises(ExceptionGroup):
            refresh_from_sources(*ask)
    assert spark.read.parquet(f"{landed}/product_catalog.parquet").count() == 1
    assert Warehouse.from_tables(spark, warehouse).products.count() == 1


@pytest.fixture()
def small_blocks(spark):
    """Files are read in blocks of 200 bytes."""
    sizes = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "0"}
    old = {name: spark.conf.get(name) for name in sizes}
    for name, size in sizes.items():
        spark.conf.set(name, size)
    yield
    for name, size in old.items():
        spark.conf.set(name, size)


RECORDS = [{"a": f"é\\ \"{n},[ {{"[:n % 9], "b": None if n % 5 else "x]"} for n in range(200)]


@pytest.mark.parametrize("indent", [None, 1])
def test_one_large_document_is_parsed_by_many_tasks(spark, scratch, small_blocks, indent):
    path = os.path.join(scratch, "large.json")
    _write(path, json.dumps(RECORDS, indent=indent, ensure_ascii=False))
    read = read_json_table(spark, path, "records", ["a", "b"])
    assert read.rdd.getNumPartitions() > 10
    assert Counter(map(tuple, read.collect())) == Counter((r["a"], r["b"]) for r in RECORDS)


@pytest.mark.parametrize("odd", [{"a": "}"}, {"a": "},{"}, {"a": "\\\"}, {\""}, {"a": {"c": "d"}}])
def test_braces_within_values_do_not_end_a_record(spark, scratch, small_blocks, odd):
    path = os.path.join(scratch, "braces.json")
    _write(path, json.dumps([*RECORDS, odd, *RECORDS], separators=(",", ":")))
    value = odd["a"] if isinstance(odd["a"], str) else '{"c":"d"}'
    read = read_json_table(spark, path, "records", ["a"]).collect()
    assert Counter(r["a"] for r in read) == Counter([value, *[r["a"] for r in RECORDS] * 2])


@pytest.mark.parametrize("text", ['[{"a":"1"}{"a":"2"}]', '[{"a":"1"},[{"a":"2"}]', ',{"a":"1"}]', '[{"a":"1"},{"a" "2"}]'])
def test_a_document_broken_between_its_ends_raises(spark, scratch, text):
    """The documents are damaged on purpose."""
    path = os.path.join(scratch, "damaged.json")
    _write(path, text)
    with pytest.raises(Exception, match="(?i)malformed"):
        read_json_table(spark, path, "records", ["a"]).collect()
