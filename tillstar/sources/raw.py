"""Landed raw tables.

Extract jobs land each source unchanged as a Parquet table named after it
(``legacy_users``, ``card_details``, ``store_responses``, ``product_catalog``,
``orders_table``, ``date_times``). Reading them with the declared raw schema
keeps every text column a string and lets Spark prune columns and push filters
into the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    """Location of a landed table: ``<root>/<name>.parquet`` (a file or a folder)."""
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_raw(spark: SparkSession, root: str, name: str, path: str | None = None) -> DataFrame:
    """Read one landed raw table with its declared schema, from its place below ``root`` or from ``path``."""
    if name not in RAW_TABLES:
        raise KeyError(f"unknown raw table {name!r}; expected one of {sorted(RAW_TABLES)}")
    return spark.read.schema(RAW_TABLES[name]).parquet(path or table_path(root, name))
