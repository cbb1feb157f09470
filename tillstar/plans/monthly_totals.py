"""Monthly revenue that is kept current as orders and prices change.

What is stored is not money but the units sold per month, store type and product. A
changed order adds or takes away units; a changed price changes no stored row, since
revenue is the stored units at today's prices. So neither kind of change reads the
orders again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstar.functions.money import round_money
from tillstar.plans.changes import stage_changes
from tillstar.sources.releases import Releases

GROUP = ["year", "month", "store_type"]
UNITS = "monthly_units"


def monthly_units(orders: DataFrame, stores: DataFrame, dates: DataFrame) -> DataFrame:
    """Order lines and units per month, store type and product; ``added`` = -1 takes a line away."""
    # Lines are summed per sale event, store and product first, so hot stores shrink before they are joined.
    sold = orders.groupBy("date_uuid", "store_code", "product_code").agg(
        F.sum("added").alias("lines"), F.sum(F.col("added") * F.col("product_quantity").cast("bigint")).alias("units"))
    return _summed(sold.join(stores.select("store_code", "store_type"), "store_code")
                   .join(dates.select("date_uuid", "year", "month"), "date_uuid"))


def _summed(parts: DataFrame) -> DataFrame:
    sums = parts.groupBy(*GROUP, "product_code").agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))
    return sums.filter("lines != 0 OR units != 0")


def revenue_of(units: DataFrame, products: DataFrame) -> DataFrame:
    """Unrounded revenue per month and store type. Repeated product rows count their orders again."""
    prices = products.groupBy("product_code").agg(F.sum("product_price").alias("price"))
    worth = F.col("units").cast("decimal(18,0)") * F.col("price").cast("decimal(18,2)")
    return units.join(prices, "product_code").groupBy(*GROUP).agg(F.sum(worth).alias("revenue"))


def restate_monthly_revenue(spark: SparkSession, sources: Mapping[str, DataFrame], stores: DataFrame, dates: DataFrame,
                            warehouse_dir: str) -> DataFrame:
    """Apply new extracts of orders and products, and show each month's revenue before and after.

    The units are published in one release with the tables that they were counted from,
    so a set of changes is never counted twice. Stores and date events must be those that
    the first units were counted with; start a new folder when they change. Months
    without joined rows before or after have a null there. The first call has nothing
    to compare with, so ``published_sales`` is null throughout.
    """
    releases, read = Releases(spark, warehouse_dir), spark.read.parquet
    before = releases.paths()
    written, changes = stage_changes(sources, releases)
    if "orders_table" in changes:
        units = monthly_units(changes["orders_table"], stores, dates)
        if UNITS in before:
            units = _summed(read(before[UNITS]).unionByName(units))
        written[UNITS] = releases.write(UNITS, units)
    if written:
        releases.publish(written)
    versions = {"restated_sales": before | written} | ({"published_sales": before} if UNITS in before else {})
    parts = [revenue_of(read(paths[UNITS]), read(paths["dim_products"])).withColumn("version", F.lit(name))
             for name, paths in versions.items()]
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    sales = [round_money(F.max(F.when(F.col("version") == name, F.col("revenue")))).alias(name)
             for name in ("published_sales", "restated_sales")]
    return both.groupBy(*GROUP).agg(*sales)
