"""Landing every table that a database lists for one schema."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstar.operators.rows import union_by_name
from tillstar.sources.sinks import replace_table


def base_tables(catalog: DataFrame, schema: str = "public") -> list[str]:
    """Names of the base tables of ``schema``, each once however often they are listed."""
    listed = catalog.filter((F.col("table_schema") == schema) & (F.col("table_type") == "BASE TABLE"))
    return sorted(r["table_name"] for r in listed.select("table_name").distinct().collect())


def land_tables(spark: SparkSession, names: Iterable[str], read: Callable[[str], DataFrame], target_dir: str) -> DataFrame:
    """Land each table unchanged in ``<target_dir>/<name>``.

    Returns ``(table_name, column_count, row_count)``, counted in the landed copies.
    A table that can't be read raises an error.
    """
    landed = []
    for name in names:
        rows = spark.read.parquet(replace_table(read(name), posixpath.join(target_dir, name)))
        landed.append(rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(len(rows.columns)).alias("column_count"), "row_count"))
    return union_by_name(landed) if landed else spark.createDataFrame([], "table_name string, column_count int, row_count bigint")
