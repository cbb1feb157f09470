"""A star schema whose keys hold.

Parquet tables have no constraints, so the build enforces them: every dimension
has one row per key, and order lines that name a key without a dimension row are
set aside together with the names of the keys that failed.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tillstar.plans.warehouse import Warehouse
from tillstar.schemas import FACT_ORDERS
from tillstar.sources.sinks import replace_table

FACT, SET_ASIDE = "orders_table", "orders_set_aside"


def failing_keys(orders: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Add ``failing_keys``: the key columns whose value no dimension row holds. Null keys pass.

    ``dimensions`` maps each key column to a table with one row per key.
    """
    def look_up(rows: DataFrame, key: str) -> DataFrame:
        held = dimensions[key].select(key, F.lit(True).alias(f"{key}_held"))
        return rows.join(held, key, "left")

    failed = [F.when(F.col(key).isNotNull() & F.col(f"{key}_held").isNull(), F.lit(key)) for key in dimensions]
    return reduce(look_up, dimensions, orders).select(*orders.columns, F.array_compact(F.array(*failed)).alias("failing_keys"))


def build_star_schema(w: Warehouse, target_dir: str) -> DataFrame:
    """Write the dimensions, the fact and the order lines set aside; returns the fact."""
    spark, dimensions = w.spark, {}
    for table, rows, key in (("dim_users_table", w.users, "user_uuid"), ("dim_card_details", w.cards, "card_number"),
                             ("dim_store_details", w.stores, "store_code"), ("dim_products", w.products, "product_code"),
                             ("dim_date_times", w.date_events, "date_uuid")):
        path = replace_table(rows.dropna(subset=[key]).dropDuplicates([key]), posixpath.join(target_dir, table))
        dimensions[key] = spark.read.parquet(path)
    checked = failing_keys(w.orders, dimensions).checkpoint()
    replace_table(checked.filter(F.size("failing_keys") > 0), posixpath.join(target_dir, SET_ASIDE))
    fact = checked.filter(F.size("failing_keys") == 0).select(*FACT_ORDERS.names)
    return spark.read.parquet(replace_table(fact, posixpath.join(target_dir, FACT)))
