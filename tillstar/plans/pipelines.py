"""The warehouse refresh: six loads published as one release.

Each table is cleaned, conformed to its typed schema and written to a new folder. Key
audits run over the written tables, then all of them become current at once. A
refresh that stops leaves the last release as it was; the next call takes over the
tables it had written, except those whose source files have changed since.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstar.operators.measures import with_global
from tillstar.operators.rows import union_by_name
from tillstar.plans import quality
from tillstar.plans.warehouse import Warehouse
from tillstar.schemas import RAW_TABLES
from tillstar.sources.raw import table_path
from tillstar.sources.releases import Releases
from tillstar.sources.sinks import _fs, stage_table, swap_table

#: Warehouse tables and the raw tables that they come from.
SOURCES = {"dim_users_table": "legacy_users", "dim_card_details": "card_details",
           "dim_store_details": "store_responses", "dim_products": "product_catalog",
           "orders_table": "orders_table", "dim_date_times": "date_times"}
TABLES = tuple(SOURCES)


def _frame(w: Warehouse, table: str) -> DataFrame:
    return {
        "dim_users_table": lambda: w.users,
        "dim_card_details": lambda: w.cards,
        "dim_store_details": lambda: w.stores,
        "dim_products": lambda: w.products,
        "orders_table": lambda: w.orders,
        "dim_date_times": lambda: w.date_events,
    }[table]()


def _source_state(spark: SparkSession, source_dir: str, name: str, max_year: int | None) -> str:
    """A digest of the files that hold a raw table: names, sizes and times."""
    fs, path, _ = _fs(spark, table_path(source_dir, name))
    found, files = fs.listFiles(path, True), []
    while found.hasNext():
        status = found.next()
        files.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr((sorted(files), max_year)).encode()).hexdigest()[:16]


def refresh_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str,
                      max_year: int | None = None) -> dict[str, str]:
    """Replace all six warehouse tables from the raw sources; returns their paths."""
    if posixpath.normpath(source_dir) == posixpath.normpath(warehouse_dir):
        raise ValueError("refusing to overwrite the tables being read")
    w, releases = Warehouse.from_sources(spark, source_dir, max_year=max_year), Releases(spark, warehouse_dir)
    written = {table: releases.write(table, _frame(w, table), _source_state(spark, source_dir, SOURCES[table], max_year))
               for table in TABLES}
    done = Warehouse(spark, tables_dir=warehouse_dir, paths=written)
    audits = {"audit_primary_keys": releases.write("audit_primary_keys", quality.check_primary_keys(done)),
              "audit_foreign_keys": releases.write("audit_foreign_keys", quality.check_foreign_keys(done))}
    releases.publish(written | audits)
    return written


def table_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rows held by each warehouse table."""
    w = Warehouse.from_tables(spark, warehouse_dir)
    return union_by_name([_frame(w, t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
                          for t in TABLES])


def load_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str,
                   max_year: int | None = None) -> DataFrame:
    """Run the refresh and report each written table's row count."""
    refresh_warehouse(spark, source_dir, warehouse_dir, max_year)
    return table_counts(spark, warehouse_dir)


def refresh_from_sources(spark: SparkSession, sources: Mapping[str, Callable[[], DataFrame]],
                         landed_dir: str, warehouse_dir: str) -> DataFrame:
    """Land sources as raw tables and replace the warehouse tables made from them.

    ``sources`` maps names of raw tables to functions that read their source,
    such as ``lambda: read_product_catalog(spark, address)``. Returns per source
    the rows, null cells and characters landed, and the rows its warehouse table
    then holds. A source that can't be read keeps its old tables; the others are
    refreshed first, then the failures are raised together.
    """
    target_of, releases = {raw: table for table, raw in SOURCES.items()}, Releases(spark, warehouse_dir)
    done, failed = [], []
    for name, read in sources.items():
        table, target = target_of[name], table_path(landed_dir, name)
        try:
            staged = stage_table(read().select(*RAW_TABLES[name].names), target)
            # The table is loaded from what is about to land, so a failure leaves both as they were.
            w = Warehouse.from_files(spark, {name: staged})
            written = releases.write(table, _frame(w, table))
            swap_table(spark, staged, target)
            releases.publish({table: written})
        except Exception as error:
            error.add_note(f"while refreshing {name}")
            failed.append(error)
            continue
        loaded = spark.read.parquet(written).agg(F.count(F.lit(1)).alias("loaded_rows"))
        done.append(with_global(_landed_content(Warehouse.from_sources(spark, landed_dir).raw(name), name), loaded))
    if failed:
        raise ExceptionGroup("some sources could not be refreshed", failed)
    return union_by_name(done)


def _landed_content(raw: DataFrame, name: str) -> DataFrame:
    nulls = sum((F.col(c).isNull().cast("bigint") for c in raw.columns), F.lit(0))
    texts = [c for c, kind in raw.dtypes if kind == "string"]
    characters = sum((F.coalesce(F.length(c), F.lit(0)).cast("bigint") for c in texts), F.lit(0))
    return raw.agg(F.count(F.lit(1)).alias("landed_rows"), F.coalesce(F.sum(nulls), F.lit(0)).alias("landed_nulls"),
                   F.coalesce(F.sum(characters), F.lit(0)).alias("landed_characters")) \
        .select(F.lit(name).alias("source_name"), "*")
