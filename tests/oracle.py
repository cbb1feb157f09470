"""Helpers that run reference SQL in DuckDB over the raw tables and compare
its rows with a Spark DataFrame's rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("legacy_users", "card_details", "store_responses", "product_catalog",
              "orders_table", "date_times", "store_counts")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.timedelta):
        return round(v.total_seconds(), 6)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0)
                 for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, sql: str, source_dir: str) -> tuple[list, list]:
    """Rows of Spark and of DuckDB, normalised and sorted."""
    con = duck(source_dir)
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    return normalised(got), normalised(expected)
