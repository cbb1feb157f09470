"""Periods in which a store sold nothing, kept current as order lines arrive.

What is stored per store are its active periods: runs of sales with no long gap between
neighbours. A silence is the time between two of them. A sale that arrives late lands in
an active period, extends one, joins two, or splits a silence with a new one. Merging
periods gives the same result in any order and however often a batch is repeated, so a
restart needs nothing but the last published table and the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillstar.operators.joins import join_orders_dates, with_sale_time
from tillstar.sources.releases import Releases
from tillstar.streaming.orders import read_order_stream

PERIODS = "active_periods"
_SCHEMA = "store_code string, active_from timestamp, active_until timestamp, next_active timestamp"


def _micros(days: float) -> int:
    return int(days * 86_400_000_000)


def sale_periods(sales: DataFrame, days: float) -> DataFrame:
    """First and last sale of each store in each stretch of ``days``.

    Sales of one stretch are never too far apart, so this leaves few rows per store,
    a store with most of the sales included, before anything is ordered.
    """
    stretch = F.floor(F.unix_micros("sale_time") / _micros(days))
    return sales.dropna(subset=["store_code", "sale_time"]).groupBy("store_code", stretch.alias("stretch")) \
        .agg(F.min("sale_time").alias("active_from"), F.max("sale_time").alias("active_until")).drop("stretch")


def merge_periods(periods: DataFrame, days: float) -> DataFrame:
    """Join periods of a store that overlap or lie at most ``days`` apart, and add when the next one begins."""
    in_order = Window.partitionBy("store_code").orderBy("active_from", "active_until")
    before = F.max("active_until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("active_from") - F.unix_micros(before) > _micros(days)
    numbered = periods.withColumn("opens", F.coalesce(apart, F.lit(False)).cast("int")) \
        .withColumn("period", F.sum("opens").over(in_order))
    merged = numbered.groupBy("store_code", "period").agg(F.min("active_from").alias("active_from"), F.max("active_until").alias("active_until"))
    following = F.lead("active_from").over(Window.partitionBy("store_code").orderBy("active_from"))
    return merged.select("store_code", "active_from", "active_until", following.alias("next_active"))


def watch_silent_stores(spark: SparkSession, landing_dir: str, dates: DataFrame, target: str, checkpoint: str, days: float = 30,
                        file_glob: str = "orders_table*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Bring the active periods below ``target`` up to date with all order lines that have landed.

    Keep ``days`` the same for one ``target``.
    """
    releases = Releases(spark, target)

    def update(batch: DataFrame, batch_id: int) -> None:
        periods = sale_periods(batch, days)
        if releases.numbers():
            periods = periods.unionByName(releases.read(PERIODS).drop("next_active"))
        releases.publish({PERIODS: releases.write(PERIODS, merge_periods(periods, days))})

    orders = read_order_stream(spark, landing_dir, file_glob, max_files_per_trigger)
    sales = with_sale_time(join_orders_dates(orders, dates)).select("store_code", "sale_time")
    sales.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def silences(spark: SparkSession, target: str) -> DataFrame:
    """Every silence of every store; the time before its first and after its last sale is none."""
    releases = Releases(spark, target)
    periods = releases.read(PERIODS) if releases.numbers() else spark.createDataFrame([], _SCHEMA)
    return periods.filter("next_active IS NOT NULL") \
        .select("store_code", F.col("active_until").alias("silent_from"), F.col("next_active").alias("silent_until"))
