"""Runnable jobs: each takes ``(spark, source_dir)``, where ``source_dir`` holds
the landed raw tables, and returns the job's result as a DataFrame.

Loads and reports build one lazy plan from the raw scans; nothing runs until
the caller acts on the result.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import analytics, anonymous, card_links, card_travel, customers, pipelines, quality, reports, returning, star_schema, stores
from tillstar.session import shared_dir
from tillstar.sources.catalog import base_tables, land_tables
from tillstar.sources.raw import table_path
from tillstar.sources.sinks import replace_table
from tillstar.streaming import orders as orders_stream
from tillstar.streaming import silences
from tillstar.streaming import stores as stores_stream
from tillstar.plans.warehouse import Warehouse


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.from_sources(spark, source_dir)


# ---- loads (cleaned, typed rows of each warehouse table) ----
def load_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).users


def load_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).cards


def current_store_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).store_records


def load_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).stores


def load_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).products


def load_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).orders


def load_date_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).date_events


# ---- the nine business reports ----
def stores_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stores_by_country(_wh(spark, source_dir).stores)


def top_store_localities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_store_localities(_wh(spark, source_dir).stores)


def top_sales_months(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.top_sales_months(w.orders, w.products, w.date_events)


def online_vs_offline(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.online_vs_offline(_wh(spark, source_dir).orders)


def sales_share_by_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.sales_share_by_store_type(w.orders, w.products, w.stores)


def top_year_months(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.top_year_months(w.orders, w.products, w.date_events)


def staff_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.staff_by_country(_wh(spark, source_dir).stores)


def store_type_sales_in_country(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.store_type_sales_in_country(w.orders, w.products, w.stores)


def mean_time_between_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return reports.mean_time_between_sales(w.orders, w.date_events)


# ---- analytics ----
def revenue_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.revenue_by_store(w.orders, w.products, w.stores)


def revenue_per_staff_member(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.revenue_per_staff_member(w.orders, w.products, w.stores)


def revenue_rollup_country_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.revenue_rollup_country_store_type(w.orders, w.products, w.stores)


def store_rank_in_country(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.store_rank_in_country(w.orders, w.products, w.stores)


def revenue_by_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.revenue_by_continent(w.orders, w.products, w.stores)


def monthly_revenue_by_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.monthly_revenue_by_store_type(w.orders, w.products, w.stores, w.date_events)


def store_type_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.store_type_revenue_trend(w.orders, w.products, w.stores, w.date_events)


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.top_products_by_revenue(w.orders, w.products)


def category_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.category_revenue_share(w.orders, w.products)


def removed_products_still_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.removed_products_still_sold(w.orders, w.products)


def product_weights_extended(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_weights_extended(_wh(spark, source_dir).raw("product_catalog"))


def best_month_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.best_month_per_year(w.orders, w.products, w.date_events)


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.month_over_month_growth(w.orders, w.products, w.date_events)


def running_revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.running_revenue_by_year(w.orders, w.products, w.date_events)


def sales_by_time_period(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.sales_by_time_period(w.orders, w.products, w.date_events)


def sales_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.sales_by_weekday_hour(w.orders, w.products, w.date_events)


def channel_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.channel_share_by_year(w.orders, w.products, w.date_events)


def order_facts_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.order_facts_enriched(w.orders, w.products, w.stores, w.date_events)


def card_provider_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.card_provider_sales(w.orders, w.products, w.cards)


def revenue_by_customer_country(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.revenue_by_customer_country(w.orders, w.products, w.users)


def revenue_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.revenue_by_age_band(w.orders, w.products, w.users, w.date_events)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.customer_lifetime_value(w.orders, w.products, w.date_events)


def new_customers_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.new_customers_per_month(w.orders, w.date_events)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.cohort_retention(w.orders, w.date_events)


def customer_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.customer_purchase_gaps(w.orders, w.date_events)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.customer_rfm_scores(w.orders, w.products, w.date_events)


def orders_on_expired_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.orders_on_expired_cards(w.orders, w.cards, w.date_events)


def next_sale_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.next_sale_gaps(w.orders, w.date_events)


def late_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.late_order_lines(w.orders, w.date_events)


def staff_by_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.staff_by_store_type(_wh(spark, source_dir).stores)


def stores_opened_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.stores_opened_per_year(_wh(spark, source_dir).stores)


def stores_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.stores_without_sales(w.orders, w.stores)


def approx_distinct_customers_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers_per_store(_wh(spark, source_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.approx_order_value_quantiles(w.orders, w.products, w.stores)


def approx_top_products_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_top_products_by_units(_wh(spark, source_dir).orders)


def forecast_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.forecast_monthly_revenue(w.orders, w.products, w.stores, w.date_events)


def revenue_overstated_by_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return analytics.revenue_overstated_by_repeats(w.orders, w.products, w.date_events)


def store_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return stores.store_history(_wh(spark, source_dir).raw("store_responses"))


def store_fetch_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return stores.store_fetch_gaps(w.raw("store_counts"), w.raw("store_responses"))


# ---- data quality ----
def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_primary_keys(_wh(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_wh(spark, source_dir))


def rejected_rows_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.rejected_rows_by_reason(_wh(spark, source_dir))


def profile_raw_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_raw_columns(_wh(spark, source_dir))


def dedupe_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dedupe_orders(_wh(spark, source_dir))


def near_duplicate_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.near_duplicate_users(_wh(spark, source_dir))


def card_sharing_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.card_sharing_groups(_wh(spark, source_dir))


def product_co_purchase_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.product_co_purchase_pairs(_wh(spark, source_dir))


def nearby_store_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.nearby_store_pairs(_wh(spark, source_dir))


def cards_in_two_places(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_travel.cards_in_two_places(_wh(spark, source_dir))


def predict_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return returning.predict_returning_customers(_wh(spark, source_dir))


# ---- landing the operational database ----
def ingest_source_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every base table that the database's own listing names for its public schema."""
    names = base_tables(spark.read.parquet(table_path(source_dir, "source_catalog")))
    return land_tables(spark, names, lambda name: spark.read.parquet(table_path(source_dir, name)),
                       _state_dir(spark, "source_schema", source_dir))


# ---- jobs that persist tables or streaming state below the shared folder ----
def _state_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return posixpath.join(shared_dir(spark), "tillstar", job, digest)


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipelines.load_warehouse(spark, source_dir,
                                    _state_dir(spark, "warehouse", source_dir))


def build_keyed_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema.build_star_schema(_wh(spark, source_dir), _state_dir(spark, "star_schema", source_dir))


def quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.write_quarantine(_wh(spark, source_dir), _state_dir(spark, "quarantine", source_dir))


def unify_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    w, target = _wh(spark, source_dir), posixpath.join(_state_dir(spark, "persons", source_dir), "person_ids")
    persons = spark.read.parquet(replace_table(customers.person_ids(w.users), target))
    return customers.orders_by_person(persons, w.orders)


def relink_order_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    w, target = _wh(spark, source_dir), posixpath.join(_state_dir(spark, "linked_orders", source_dir), "orders_table")
    fact = spark.read.parquet(replace_table(card_links.relink_order_cards(w.orders, w.cards), target))
    return fact.selectExpr("index", "given_card_number AS card_number", "card_number AS linked_card_number")


def publish_anonymous_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return anonymous.publish_anonymous_sales(_wh(spark, source_dir), _state_dir(spark, "anonymous_sales", source_dir))


def stream_silent_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    base = _state_dir(spark, "silent_stores", source_dir)
    silences.watch_silent_stores(spark, source_dir, _wh(spark, source_dir).date_events, base, posixpath.join(base, "checkpoint"))
    return silences.silences(spark, base)


def stream_orders_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    base = _state_dir(spark, "orders_ingest", source_dir)
    fact = posixpath.join(base, "orders_table")
    orders_stream.ingest_orders(spark, source_dir, fact, posixpath.join(base, "checkpoint"))
    return spark.read.parquet(fact)


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    base = _state_dir(spark, "daily_revenue", source_dir)
    target = posixpath.join(base, "daily_revenue")
    orders_stream.maintain_daily_revenue(spark, source_dir, w.products, w.date_events, target,
                                         posixpath.join(base, "checkpoint"))
    return orders_stream.daily_revenue_table(spark, target)


def stream_channel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    base = _state_dir(spark, "channel_counts", source_dir)
    target = posixpath.join(base, "channel_counts")
    orders_stream.maintain_channel_counts(spark, source_dir, target,
                                          posixpath.join(base, "checkpoint"))
    return spark.read.parquet(target).select("number_of_sales", "total_product_quantity",
                                             "location")


def upsert_store_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    base = _state_dir(spark, "store_dimension", source_dir)
    records = posixpath.join(base, "store_records")
    stores_stream.upsert_stores(spark, source_dir, records, posixpath.join(base, "checkpoint"))
    return stores_stream.store_dimension(spark, records)
