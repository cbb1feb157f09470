"""Jobs that write tables, and jobs over store responses and customers."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tillstar.plans import customers, jobs, quality, star_schema, stores
from tillstar.plans.pipelines import TABLES, refresh_warehouse
from tillstar.plans.warehouse import Warehouse
from tillstar.schemas import DIM_STORES, RAW_STORE_RESPONSES
from tillstar.sources.rest import land_store_responses, split_runs


def test_quarantine_keeps_raw_rows_and_adds_up(spark, data_root, scratch):
    w = Warehouse.from_sources(spark, os.path.join(data_root, "odd"))
    rows = quality.write_quarantine(w, scratch)
    counted = {(r["load_name"], r["reason"]): r["n"] for r in
               rows.groupBy("load_name", "reason").agg({"*": "count"}).toDF("load_name", "reason", "n").collect()}
    expected = {(r["load_name"], r["reason"]): r["row_count"] for r in quality.rejected_rows_by_reason(w).collect()
                if r["reason"] != "no_success"}
    assert counted == expected
    raw = {(r["index"], r["date_uuid"], r["card_number"]) for r in w.raw("orders_table").collect()}
    dropped = rows.filter("load_name = 'load_orders'").collect()
    assert {(r["source_key"], r["raw_text"][0], r["raw_text"][4]) for r in dropped} <= raw


def test_kept_order_lines_have_no_orphan_keys(spark, data_root, scratch):
    w = Warehouse.from_sources(spark, os.path.join(data_root, "odd"))
    fact = star_schema.build_star_schema(w, scratch)
    aside = spark.read.parquet(os.path.join(scratch, star_schema.SET_ASIDE))
    assert fact.count() + aside.count() == w.orders.count()
    built = Warehouse.from_tables(spark, scratch)
    assert quality.check_foreign_keys(built).filter("orphan_rows > 0").count() == 0


def test_store_versions_end_when_values_change(spark):
    def answer(hour: int, staff: str, country: str = "GB", status: int = 200):
        body = json.dumps({"index": 1, "staff_numbers": staff, "country_code": country})
        return 1, status, dt.datetime(2023, 1, 1, hour), body

    # A refused call, an unchanged record, a junk country code and a return to the first record.
    calls = [answer(1, "5"), answer(2, "5"), answer(3, "6", status=503), answer(4, "6"), answer(5, "6", "Q7xK2mPq9Z"), answer(6, "5")]
    found = stores.store_history(spark.createDataFrame(calls, RAW_STORE_RESPONSES)).orderBy("valid_from").collect()
    assert [(r["staff_numbers"], r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour) for r in found] == \
        [(5, 1, 4), (6, 4, 5), (5, 6, None)]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_current_versions_are_the_loaded_stores(spark, data_root, sample):
    source = os.path.join(data_root, sample)
    current = jobs.store_history(spark, source).filter("valid_to IS NULL").select(*DIM_STORES.names)
    loaded = jobs.load_stores(spark, source)
    assert current.exceptAll(loaded).count() == loaded.exceptAll(current).count() == 0


def test_people_are_linked_through_shared_ids(spark):
    """Made-up customers: a and b share an identity, b and c another one."""
    born = dt.date(1990, 1, 1)
    users = spark.createDataFrame(
        [("b", "Ann", "Lee", "x@y.z", born), ("a", " ann", "LEE", "X@y.z ", born), ("b", "Anna", "Lee", "x@y.z", born),
         ("c", "anna", "lee", "x@y.z", born), ("d", None, "Lee", "x@y.z", born), ("d", None, "Lee", "x@y.z", born)],
        "user_uuid string, first_name string, last_name string, email_address string, date_of_birth date")
    orders = spark.createDataFrame([("a", 2), ("c", 3), ("c", 3), (None, 9), ("x", 9)], "user_uuid string, product_quantity int")
    found = customers.orders_by_person(customers.person_ids(users), orders).collect()
    assert sorted(map(tuple, found)) == [("a", 3, 3, 8), ("d", 1, 0, 0)]


def test_refresh_redoes_tables_whose_source_changed(spark, data_root, scratch, monkeypatch):
    source, target = os.path.join(scratch, "raw"), os.path.join(scratch, "warehouse")
    w = Warehouse.from_sources(spark, os.path.join(data_root, "sf0.001"))
    for name in ("legacy_users", "card_details", "store_responses", "product_catalog", "orders_table", "date_times"):
        w.raw(name).write.parquet(os.path.join(source, f"{name}.parquet"))

    def stop(_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(quality, "check_primary_keys", stop)
        with pytest.raises(RuntimeError):
            refresh_warehouse(spark, source, target)
    w.raw("orders_table").write.mode("append").parquet(os.path.join(source, "orders_table.parquet"))
    refresh_warehouse(spark, source, target)
    assert Warehouse.from_tables(spark, target).orders.count() == 2 * w.orders.count()
    users = os.listdir(os.path.join(target, TABLES[0]))
    assert len(users) == 1  # its source is as before, so it was written once


def test_runs_are_cut_evenly():
    assert split_runs([(0, 3), (5, 9)], 4) == [[(0, 3), (5, 6)], [(6, 9)]]
    assert split_runs([], 0) == []


def test_stopped_fetch_keeps_landed_chunks(spark, scratch):
    """The made-up API breaks at store 3, whose record cannot be read as text."""
    os.makedirs(os.path.join(scratch, "api"))
    for i in range(5):
        with open(os.path.join(scratch, "api", f"{i}.json"), "wb") as fh:
            fh.write(b"\xff" if i == 3 else b"{}")
    ask = dict(store_url=f"file-api://{scratch}/api/store/{{store_id}}", landing_dir=os.path.join(scratch, "landed"),
               start=0, end=5, transport="fake_store_api:get", num_partitions=2, chunk_ids=2)
    with pytest.raises(Exception):
        land_store_responses(spark, **ask)
    with open(os.path.join(scratch, "api", "3.json"), "w") as fh:
        fh.write("{}")
    assert land_store_responses(spark, **ask) == 3
