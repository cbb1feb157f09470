"""Star joins from the order fact to its dimensions.

Every join is an inner equi-join unless stated: orphan orders drop out and a
repeated dimension key multiplies its orders. No join forces a strategy:
Spark's size check (``spark.sql.autoBroadcastJoinThreshold`` at planning and
its adaptive counterpart at run time) broadcasts a side only when its measured
size is under the threshold and falls back to a sort-merge join otherwise.
Stores and products stay small as the business grows, so they are broadcast
and the fact is never shuffled for them; the date dimension has one row per
sale and grows with the fact, so it is left to the size check and joins by
sort-merge at scale. Null keys never match, so they are filtered before any
exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillstar.functions.dates import sale_date, sale_time
from tillstar.functions.money import line_revenue


def priced_orders(orders: DataFrame, products: DataFrame, extra_product_cols=()) -> DataFrame:
    """Orders paired with every product row of equal code, with ``revenue``."""
    prod = products.select("product_code", "product_price", *extra_product_cols)
    return (orders.join(prod, "product_code", "inner")
            .withColumn("revenue", line_revenue("product_quantity", "product_price")))


def join_orders_dates(orders: DataFrame, dates: DataFrame, how: str = "inner") -> DataFrame:
    """Attach each order's sale-time event."""
    d = dates.select("date_uuid", "year", "month", "day", "timestamp", "time_period")
    return orders.join(d, "date_uuid", how)


def join_orders_products_dates(orders: DataFrame, products: DataFrame,
                               dates: DataFrame) -> DataFrame:
    """Star join for price and calendar."""
    return join_orders_dates(priced_orders(orders, products), dates)


def join_orders_products_stores(orders: DataFrame, products: DataFrame, stores: DataFrame,
                                store_cols=("store_type", "country_code")) -> DataFrame:
    """Star join for price and store attributes."""
    s = stores.select("store_code", *store_cols)
    return priced_orders(orders, products).join(s, "store_code", "inner")


def with_sale_time(df: DataFrame) -> DataFrame:
    """Add ``sale_time`` (UTC instant) and ``sale_date`` from the date parts."""
    return (df.withColumn("sale_time", sale_time("year", "month", "day", "timestamp"))
              .withColumn("sale_date", sale_date("year", "month", "day")))
