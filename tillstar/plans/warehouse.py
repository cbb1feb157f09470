"""The star schema as a set of lazily built DataFrames.

``Warehouse.from_sources`` cleans and types the landed raw tables on the fly,
so a report over it is one plan from the raw scans to the answer and reads only
the tables and columns it needs. ``Warehouse.from_tables`` reads the typed
tables that ``load_warehouse`` wrote.
"""

from __future__ import annotations

import posixpath
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.cleaning import (
    clean_cards, clean_date_events, clean_orders, clean_products, clean_stores, clean_users,
    current_store_records,
)
from tillstar.operators.conform import conform_types
from tillstar.schemas import (
    DIM_CARDS, DIM_DATE_EVENTS, DIM_PRODUCTS, DIM_STORES, DIM_USERS, FACT_ORDERS,
)
from tillstar.sources.raw import read_raw
from tillstar.sources.releases import Releases


class Warehouse:
    """Users, cards, stores, products, orders and date events, typed."""

    def __init__(self, spark: SparkSession, source_dir: str | None = None,
                 tables_dir: str | None = None, max_year: int | None = None, paths: dict[str, str] | None = None,
                 raw_paths: dict[str, str] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.tables_dir = tables_dir
        self.max_year = max_year
        self.paths = paths or {}
        self.raw_paths = raw_paths or {}

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str,
                     max_year: int | None = None) -> "Warehouse":
        return cls(spark, source_dir=source_dir, max_year=max_year)

    @classmethod
    def from_files(cls, spark: SparkSession, raw_paths: dict[str, str]) -> "Warehouse":
        """Loads of single raw tables, wherever they lie."""
        return cls(spark, source_dir="", raw_paths=raw_paths)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "Warehouse":
        """The tables of the current release, or plain folders where nothing was released.

        The release is looked up once, so all tables belong to the same one.
        """
        return cls(spark, tables_dir=tables_dir, paths=Releases(spark, tables_dir).paths())

    def raw(self, name: str) -> DataFrame:
        if self.source_dir is None:
            raise ValueError("this warehouse reads written tables, not raw sources")
        return read_raw(self.spark, self.source_dir, name, self.raw_paths.get(name))

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths.get(name) or posixpath.join(self.tables_dir, name))

    @cached_property
    def users(self) -> DataFrame:
        if self.tables_dir:
            return self._table("dim_users_table")
        return conform_types(clean_users(self.raw("legacy_users")), DIM_USERS)

    @cached_property
    def cards(self) -> DataFrame:
        if self.tables_dir:
            return self._table("dim_card_details")
        return conform_types(clean_cards(self.raw("card_details")), DIM_CARDS)

    @cached_property
    def store_records(self) -> DataFrame:
        return current_store_records(self.raw("store_responses"))

    @cached_property
    def stores(self) -> DataFrame:
        if self.tables_dir:
            return self._table("dim_store_details")
        return conform_types(clean_stores(self.store_records), DIM_STORES)

    @cached_property
    def products(self) -> DataFrame:
        if self.tables_dir:
            return self._table("dim_products")
        return conform_types(clean_products(self.raw("product_catalog")), DIM_PRODUCTS)

    @cached_property
    def orders(self) -> DataFrame:
        if self.tables_dir:
            return self._table("orders_table")
        return conform_types(clean_orders(self.raw("orders_table")), FACT_ORDERS)

    @cached_property
    def date_events(self) -> DataFrame:
        if self.tables_dir:
            return self._table("dim_date_times")
        return conform_types(clean_date_events(self.raw("date_times"), self.max_year),
                             DIM_DATE_EVENTS)
