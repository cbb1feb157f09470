"""Streams over landed order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstar.functions.money import line_revenue, round_money
from tillstar.functions.text import WEB_STORE_CODE, sales_channel
from tillstar.functions.dates import sale_date
from tillstar.operators.cleaning import clean_orders
from tillstar.operators.conform import conform_types
from tillstar.schemas import FACT_ORDERS, RAW_ORDERS
from tillstar.sources.sinks import path_exists, replace_table

# State lives in RocksDB on executor disk, so per-row and per-day state can
# exceed executor memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def read_order_stream(spark: SparkSession, landing_dir: str, file_glob: str = "orders_table*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed raw order files, or folders of part files, as a stream, cleaned and typed as the batch load does."""
    reader = spark.readStream.schema(RAW_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform_types(clean_orders(reader.parquet(f"{landing_dir.rstrip('/')}/{file_glob}")), FACT_ORDERS)


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer


def ingest_orders(spark: SparkSession, landing_dir: str, fact_dir: str, checkpoint: str,
                  file_glob: str = "orders_table*.parquet",
                  max_files_per_trigger: int | None = None, wait: bool = True):
    """Append newly landed order lines to the clean fact, dropping exact repeats.

    A row equal in every column to one already ingested (in this or an earlier
    batch) is dropped; the set of seen rows is streaming state in the
    checkpoint. The Parquet file sink commits each batch exactly once through
    its metadata log, so a replayed batch never doubles rows.
    """
    _use_rocksdb(spark)
    stream = read_order_stream(spark, landing_dir, file_glob, max_files_per_trigger)
    deduped = stream.dropDuplicates()
    query = _run(deduped.writeStream.format("parquet").outputMode("append"), checkpoint) \
        .start(fact_dir)
    if wait:
        query.awaitTermination()
    return query


def daily_revenue_stream(orders: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Per-day order lines and unrounded revenue of a stream of clean orders.

    Products and date events are static; there is no watermark, because every
    line counts however late it arrives (the state holds one row per day).
    """
    priced = orders.join(products.select("product_code", "product_price"), "product_code")
    dated = priced.join(dates.select("date_uuid", "year", "month", "day"), "date_uuid")
    return (dated.withColumn("sale_date", sale_date("year", "month", "day"))
            .filter(F.col("sale_date").isNotNull())
            .groupBy("sale_date")
            .agg(F.count(F.lit(1)).alias("order_lines"),
                 F.sum(line_revenue("product_quantity", "product_price")).alias("revenue")))


def _upsert_by_key(key: str, target: str):
    """foreachBatch function: replace the target's rows for the keys in the batch.

    Updated rows carry complete running values, so replaying a batch writes the
    same table again.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if path_exists(spark, target):
            current = spark.read.parquet(target)
            merged = current.join(batch.select(key), key, "left_anti").unionByName(batch)
        else:
            merged = batch
        # The merged rows read the current target, so they are materialised in
        # the checkpoint folder before the target is replaced.
        replace_table(merged.checkpoint(), target)
    return apply


def maintain_daily_revenue(spark: SparkSession, landing_dir: str, products: DataFrame,
                           dates: DataFrame, target: str, checkpoint: str,
                           file_glob: str = "orders_table*.parquet",
                           max_files_per_trigger: int | None = None, wait: bool = True):
    """Keep ``target`` (one row per sale date) current as order lines land."""
    _use_rocksdb(spark)
    stream = daily_revenue_stream(read_order_stream(spark, landing_dir, file_glob,
                                                    max_files_per_trigger), products, dates)
    query = _run(stream.writeStream.outputMode("update")
                 .foreachBatch(_upsert_by_key("sale_date", target)), checkpoint).start()
    if wait:
        query.awaitTermination()
    return query


def daily_revenue_table(spark: SparkSession, target: str) -> DataFrame:
    """The maintained per-day table with money rounded for reporting."""
    return spark.read.parquet(target).select(
        "sale_date", "order_lines", round_money(F.col("revenue")).alias("total_sales"))


def channel_counts_stream(orders: DataFrame, web_code: str = WEB_STORE_CODE) -> DataFrame:
    """Running order lines and units per channel over a stream of clean orders."""
    return (orders.groupBy(sales_channel("store_code", web_code).alias("location"))
            .agg(F.count(F.lit(1)).alias("number_of_sales"),
                 F.sum("product_quantity").cast("bigint").alias("total_product_quantity")))


def maintain_channel_counts(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                            file_glob: str = "orders_table*.parquet",
                            max_files_per_trigger: int | None = None, wait: bool = True):
    """Keep ``target`` (one row per channel) current as order lines land."""
    _use_rocksdb(spark)
    stream = channel_counts_stream(read_order_stream(spark, landing_dir, file_glob,
                                                     max_files_per_trigger))
    query = _run(stream.writeStream.outputMode("update")
                 .foreachBatch(_upsert_by_key("location", target)), checkpoint).start()
    if wait:
        query.awaitTermination()
    return query
