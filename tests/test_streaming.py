"""Streams over landed files split into batches, with a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import oracle
from tillstar.plans import jobs
from tillstar.plans.warehouse import Warehouse
from tillstar.sources.raw import read_raw
from tillstar.streaming import orders as orders_stream
from tillstar.streaming import stores as stores_stream


def _land_in_parts(spark, source, name, landing, parts):
    raw = read_raw(spark, source, name).withColumn("__p", F.col(
        "index" if name == "orders_table" else "store_id") % parts)
    for p in range(parts):
        (raw.filter(F.col("__p") == p).drop("__p").coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(landing, f"stage_{p}")))
        staged = [f for f in os.listdir(os.path.join(landing, f"stage_{p}")) if f.endswith(".parquet")]
        os.rename(os.path.join(landing, f"stage_{p}", staged[0]),
                  os.path.join(landing, f"{name}_{p:03d}.parquet"))


def test_orders_ingest_dedupes_across_batches_and_restarts(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch, "landing")
    _land_in_parts(spark, source, "orders_table", landing, 4)
    fact, ck = os.path.join(scratch, "fact"), os.path.join(scratch, "ck")
    orders_stream.ingest_orders(spark, landing, fact, ck, max_files_per_trigger=1)
    orders_stream.ingest_orders(spark, landing, fact, ck, max_files_per_trigger=1)  # restart
    got = oracle.normalised(spark.read.parquet(fact).collect())
    want = oracle.normalised(jobs.dedupe_orders(spark, source).collect())
    assert got == want


def test_daily_revenue_and_channel_counts_match_batch(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch, "landing")
    _land_in_parts(spark, source, "orders_table", landing, 3)
    w = Warehouse.from_sources(spark, source)
    target, ck = os.path.join(scratch, "daily"), os.path.join(scratch, "ck1")
    orders_stream.maintain_daily_revenue(spark, landing, w.products, w.date_events, target, ck,
                                         max_files_per_trigger=1)
    daily = {r["sale_date"]: (r["order_lines"], r["total_sales"])
             for r in orders_stream.daily_revenue_table(spark, target).collect()}
    from tillstar.operators.joins import join_orders_dates, priced_orders, with_sale_time
    batch = (with_sale_time(join_orders_dates(priced_orders(w.orders, w.products), w.date_events))
             .filter(F.col("sale_date").isNotNull()).groupBy("sale_date")
             .agg(F.count(F.lit(1)).alias("n"), F.round(F.sum("revenue"), 2).alias("s")))
    assert daily == {r["sale_date"]: (r["n"], r["s"]) for r in batch.collect()}
    counts_target, ck2 = os.path.join(scratch, "channels"), os.path.join(scratch, "ck2")
    orders_stream.maintain_channel_counts(spark, landing, counts_target, ck2, max_files_per_trigger=1)
    orders_stream.maintain_channel_counts(spark, landing, counts_target, ck2)  # restart
    got = sorted(tuple(r) for r in spark.read.parquet(counts_target)
                 .select("number_of_sales", "total_product_quantity", "location").collect())
    want = sorted(tuple(r) for r in jobs.online_vs_offline(spark, source).collect())
    assert got == want


def test_store_upsert_equals_batch_load(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    landing = os.path.join(scratch, "landing")
    _land_in_parts(spark, source, "store_responses", landing, 3)
    records, ck = os.path.join(scratch, "records"), os.path.join(scratch, "ck")
    stores_stream.upsert_stores(spark, landing, records, ck, max_files_per_trigger=1)
    stores_stream.upsert_stores(spark, landing, records, ck)  # replay is a no-op
    got = oracle.normalised(stores_stream.store_dimension(spark, records).collect())
    want = oracle.normalised(jobs.load_stores(spark, source).collect())
    assert got == want


def test_tables_stored_as_folders_of_part_files(spark, data_root, scratch):
    source, landing = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "landing")
    for name in ("orders_table", "store_responses"):
        read_raw(spark, source, name).repartition(3).write.parquet(os.path.join(landing, f"{name}.parquet"))
    fact, records = os.path.join(scratch, "fact"), os.path.join(scratch, "records")
    orders_stream.ingest_orders(spark, landing, fact, os.path.join(scratch, "ck1"))
    stores_stream.upsert_stores(spark, landing, records, os.path.join(scratch, "ck2"))
    assert oracle.normalised(spark.read.parquet(fact).collect()) == oracle.normalised(jobs.dedupe_orders(spark, source).collect())
    assert oracle.normalised(stores_stream.store_dimension(spark, records).collect()) \
        == oracle.normalised(jobs.load_stores(spark, source).collect())
