"""Key audits for the star schema: primary-key and foreign-key violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from tillstar.operators.rows import union_by_name


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are null or held by more than one row, with their row counts."""
    counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return (counts.filter(F.col("key_value").isNull() | (F.col("row_count") > 1))
            .select(F.lit(table_name).alias("table_name"), "key_value", "row_count"))


def check_primary_keys(dims: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Union of ``check_primary_key`` over named dimensions ``{name: (df, key)}``."""
    return union_by_name([check_primary_key(df, key, name) for name, (df, key) in dims.items()])


def check_foreign_key(fact: DataFrame, column: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Non-null fact values that no dimension row carries, with their fact row counts.

    The fact is aggregated to one row per value before the anti join, and the
    dimension is reduced to its distinct keys, so neither side is shuffled whole.
    """
    per_value = (fact.filter(F.col(column).isNotNull())
                 .groupBy(F.col(column).alias("key_value"))
                 .agg(F.count(F.lit(1)).alias("orphan_rows")))
    keys = dim.select(F.col(dim_key).alias("key_value")).filter(
        F.col("key_value").isNotNull()).distinct()
    return (per_value.join(keys, "key_value", "left_anti")
            .select(F.lit(column).alias("fact_column"), "key_value", "orphan_rows"))


def check_foreign_keys(fact: DataFrame, links: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Union of ``check_foreign_key`` over ``{fact_column: (dim, dim_key)}``."""
    return union_by_name([check_foreign_key(fact, col, dim, key)
                          for col, (dim, key) in links.items()])
