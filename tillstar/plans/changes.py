"""Refresh warehouse tables from only the source rows that changed.

Extracts of the operational tables come whole, but few of their rows differ from the
last time. Beside each table the warehouse keeps what every numbered source row held:
how many copies and a digest of them. A new extract is compared with that, only rows
whose digests differ are cleaned and loaded again, and everything else is carried over.

All changed tables become current as one release, together with the new digests, so
each set of changes is applied once however often a run stops and starts again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillstar.operators.cleaning import clean_orders, clean_products, clean_users
from tillstar.operators.conform import conform_types
from tillstar.operators.rows import union_by_name
from tillstar.schemas import WAREHOUSE_TABLES
from tillstar.sources.releases import Releases

#: Raw tables with numbered rows: the warehouse table, the column with the number and the cleaner.
#: The loaded rows carry the number as ``index``.
NUMBERED = {"legacy_users": ("dim_users_table", "index", clean_users),
            "product_catalog": ("dim_products", "_c0", clean_products),
            "orders_table": ("orders_table", "index", clean_orders)}


def _content(columns: list[str], times: Column) -> list[Column]:
    """Aggregates that are equal for equal rows in any order, counting each row ``times`` times."""
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    first, second = F.xxhash64(text), F.xxhash64(F.lit("second"), text)
    return [F.sum(times).alias("copies"), F.sum(times * first.cast("decimal(20,0)")).alias("first"),
            F.sum(times * second.cast("decimal(20,0)")).alias("second")]


def source_digests(raw: DataFrame, key: str) -> DataFrame:
    """What the rows with each number hold."""
    return raw.groupBy(F.col(key).alias("source_key")).agg(*_content(raw.columns, F.lit(1)))


def changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Numbers whose rows differ between two sets of digests, or are in one only."""
    # Sums of numbers are hashed, while the least and greatest of structs would sort all rows.
    held = ["copies", "first", "second"]
    both = before.unionByName(after.select("source_key", *[(-F.col(c)).alias(c) for c in held]))
    return (both.groupBy("source_key").agg(*[F.sum(c).alias(c) for c in held])
            .filter("copies != 0 OR first != 0 OR second != 0").select("source_key"))


def _of(rows: DataFrame, key: str, keys: DataFrame, how: str) -> DataFrame:
    return rows.join(keys, rows[key].eqNullSafe(keys["source_key"]), how)


def stage_changes(sources: Mapping[str, DataFrame], releases: Releases) -> tuple[dict[str, str], dict[str, DataFrame]]:
    """Write the new versions of the tables whose source rows changed, without publishing them.

    Returns their folders and, per table, the loaded rows taken away (``added`` = -1)
    and put in their place (``added`` = 1). A table's first load adds all its rows.
    """
    read, current, written, changes = releases.spark.read.parquet, releases.paths(), {}, {}
    for name, raw in sources.items():
        table, key, clean = NUMBERED[name]
        schema, seen = WAREHOUSE_TABLES[table][0], f"{table}_source_digests"
        digests = releases.write(seen, source_digests(raw, key))
        if table not in current or seen not in current:
            written |= {seen: digests, table: releases.write(table, conform_types(clean(raw), schema))}
            changes[table] = read(written[table]).withColumn("added", F.lit(1))
            continue
        keys = read(releases.write(f"{table}_changed_keys", changed_keys(read(current[seen]), read(digests))))
        if keys.isEmpty():
            continue
        before = read(current[table])
        gone = _of(before, "index", keys, "left_semi").withColumn("added", F.lit(-1))
        come = conform_types(clean(_of(raw, key, keys, "left_semi")), schema).withColumn("added", F.lit(1))
        changed = releases.write(f"{table}_changes", gone.unionByName(come))
        changes[table] = read(changed)
        kept = _of(before, "index", keys, "left_anti")
        merged = kept.unionByName(changes[table].filter("added = 1").drop("added"))
        written |= {seen: digests, f"{table}_changes": changed, table: releases.write(table, merged)}
    return written, changes


def describe_changes(changes: DataFrame, table: str) -> DataFrame:
    """``(table_name, source_key, change)`` for each row number whose loaded rows differ."""
    columns = [c for c in changes.columns if c != "added"]
    per_key = changes.groupBy(F.col("index").alias("source_key")).agg(
        F.min("added").alias("least"), F.max("added").alias("most"), *_content(columns, F.col("added")))
    change = F.when(F.col("least") == 1, "inserted").when(F.col("most") == -1, "deleted").otherwise("updated")
    return per_key.filter("copies != 0 OR first != 0 OR second != 0").select(
        F.lit(table).alias("table_name"), "source_key", change.alias("change"))


def refresh_changed_rows(spark: SparkSession, sources: Mapping[str, DataFrame], warehouse_dir: str) -> DataFrame:
    """Bring tables up to date with new extracts and report every change.

    ``sources`` maps names of ``NUMBERED`` to raw rows. Each table then holds what a full
    load of its extract gives, repeated rows included. Source rows that the load drops
    count as absent, repeats give one change, and an extract that was applied before
    gives none.
    """
    releases = Releases(spark, warehouse_dir)
    written, changes = stage_changes(sources, releases)
    if written:
        releases.publish(written)
    if not changes:
        return spark.createDataFrame([], "table_name string, source_key bigint, change string")
    return union_by_name([describe_changes(rows, table) for table, rows in changes.items()])
