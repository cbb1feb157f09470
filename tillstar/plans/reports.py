"""The nine business reports of the retail star schema.

Each report is a function of typed warehouse DataFrames. Money is summed
exactly in decimal and rounded half away from zero to 2 places only at the
end. Where a report ranks and cuts, ties at the cut are broken by the group
columns ascending so the answer is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillstar.functions.money import round_money
from tillstar.functions.text import WEB_STORE_CODE, sales_channel
from tillstar.operators.joins import (
    join_orders_dates, join_orders_products_dates, join_orders_products_stores, with_sale_time,
)
from tillstar.operators.measures import top_k, with_share_of_total


def stores_by_country(stores: DataFrame) -> DataFrame:
    """Store count per country code (null is a group), most stores first."""
    return (stores.groupBy("country_code").agg(F.count(F.lit(1)).alias("total_no_stores"))
            .orderBy(F.desc("total_no_stores"), F.asc_nulls_last("country_code")))


def top_store_localities(stores: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` localities with the most stores."""
    counts = stores.groupBy("locality").agg(F.count(F.lit(1)).alias("total_no_stores"))
    return top_k(counts, k, [F.desc("total_no_stores"), F.asc_nulls_last("locality")]) \
        .select("locality", "total_no_stores")


def top_sales_months(orders: DataFrame, products: DataFrame, dates: DataFrame,
                     k: int = 6) -> DataFrame:
    """The ``k`` calendar months with the most revenue, all years pooled.

    ``average_sales`` averages the single monthly total, so it is that total.
    """
    monthly = (join_orders_products_dates(orders, products, dates)
               .groupBy("month").agg(F.sum("revenue").alias("total")))
    out = monthly.select(round_money(F.col("total")).alias("average_sales"), "month")
    return top_k(out, k, [F.desc("average_sales"), F.asc_nulls_last("month")])


def online_vs_offline(orders: DataFrame, web_code: str = WEB_STORE_CODE) -> DataFrame:
    """Order lines and units sold online versus offline, fewest lines first."""
    return (orders.groupBy(sales_channel("store_code", web_code).alias("location"))
            .agg(F.count(F.lit(1)).alias("number_of_sales"),
                 F.sum("product_quantity").cast("bigint").alias("total_product_quantity"))
            .select("number_of_sales", "total_product_quantity", "location")
            .orderBy(F.asc("number_of_sales"), F.asc("location")))


def sales_share_by_store_type(orders: DataFrame, products: DataFrame,
                              stores: DataFrame) -> DataFrame:
    """Revenue and percentage share of revenue per store type, largest first."""
    by_type = (join_orders_products_stores(orders, products, stores, ("store_type",))
               .groupBy("store_type").agg(F.sum("revenue").alias("revenue")))
    shared = with_share_of_total(by_type, "revenue")
    return (shared.select("store_type", round_money(F.col("revenue")).alias("total_sales"),
                          "percentage_total")
            .orderBy(F.desc("total_sales"), F.asc_nulls_last("store_type")))


def top_year_months(orders: DataFrame, products: DataFrame, dates: DataFrame,
                    k: int = 10) -> DataFrame:
    """The ``k`` (year, month) pairs with the most revenue; a year may repeat."""
    monthly = (join_orders_products_dates(orders, products, dates)
               .groupBy("year", "month").agg(F.sum("revenue").alias("total")))
    out = monthly.select(round_money(F.col("total")).alias("total_sales"), "year", "month")
    return top_k(out, k, [F.desc("total_sales"), F.asc_nulls_last("year"),
                          F.asc_nulls_last("month")])


def staff_by_country(stores: DataFrame) -> DataFrame:
    """Total staff per country code, largest first with null totals first."""
    return (stores.groupBy("country_code")
            .agg(F.sum("staff_numbers").cast("bigint").alias("total_staff_numbers"))
            .select("total_staff_numbers", "country_code")
            .orderBy(F.desc_nulls_first("total_staff_numbers"), F.asc_nulls_last("country_code")))


def store_type_sales_in_country(orders: DataFrame, products: DataFrame, stores: DataFrame,
                                country_code: str = "DE") -> DataFrame:
    """Revenue of every store type in one country, largest first, no limit.

    The country filter applies to the store dimension before the join, so only
    that country's stores are broadcast and probed.
    """
    local = stores.filter(F.col("country_code") == F.lit(country_code))
    by_type = (join_orders_products_stores(orders, products, local, ("store_type",))
               .groupBy("store_type").agg(F.sum("revenue").alias("revenue")))
    return (by_type.select(round_money(F.col("revenue")).alias("total_sales"), "store_type",
                           F.lit(country_code).alias("country_code"))
            .orderBy(F.desc("total_sales"), F.asc_nulls_last("store_type")))


def sale_times(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Every joined order row's year and UTC sale time, null times left out."""
    return (with_sale_time(join_orders_dates(orders, dates))
            .filter(F.col("sale_time").isNotNull())
            .select("year", "sale_time"))


def mean_time_between_sales(orders: DataFrame, dates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` years with the longest mean gap between consecutive sales.

    Consecutive gaps within a year telescope, so their mean is
    ``(max - min) / (n - 1)``: one hash aggregate per year with map-side
    combine, instead of sorting a whole year of sales in one task.
    """
    micros = F.unix_micros("sale_time")
    per_year = (sale_times(orders, dates).groupBy("year")
                .agg(F.count(F.lit(1)).alias("n"), F.min(micros).alias("lo"),
                     F.max(micros).alias("hi"))
                .filter(F.col("n") > 1))
    mean_micros = F.round((F.col("hi") - F.col("lo")).cast("decimal(38,0)")
                          / (F.col("n") - 1).cast("decimal(38,0)"), 0)
    out = per_year.select(
        "year",
        F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                           (mean_micros / F.lit(1_000_000)).cast("decimal(18,6)"))
        .alias("actual_time_taken"))
    return top_k(out, k, [F.desc("actual_time_taken"), F.asc("year")])
