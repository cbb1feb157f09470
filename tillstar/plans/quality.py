"""Data-quality jobs: key audits, rejected rows, raw-column profiles and
duplicate detection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from tillstar.functions.text import SENTINEL, is_junk_token
from tillstar.operators import audits
from tillstar.operators.cleaning import (
    REASON, current_store_records, latest_store_responses, parse_store_bodies, tag_cards,
    tag_date_events, tag_orders, tag_products, tag_stores, tag_users,
)
from tillstar.operators.graph import bipartite_components
from tillstar.operators.geo import pairs_within
from tillstar.operators.rows import trimmed, union_by_name
from tillstar.operators.measures import top_k
from tillstar.plans.warehouse import Warehouse
from tillstar.sources.raw import read_raw
from tillstar.sources.sinks import replace_table

RAW_NAMES = ("legacy_users", "card_details", "store_responses", "product_catalog",
             "orders_table", "date_times")


def check_primary_keys(w: Warehouse) -> DataFrame:
    """Null or repeated natural keys in each dimension."""
    return audits.check_primary_keys({
        "dim_users_table": (w.users, "user_uuid"),
        "dim_card_details": (w.cards, "card_number"),
        "dim_store_details": (w.stores, "store_code"),
        "dim_products": (w.products, "product_code"),
        "dim_date_times": (w.date_events, "date_uuid"),
    })


def check_foreign_keys(w: Warehouse) -> DataFrame:
    """Fact key values that no dimension row carries."""
    return audits.check_foreign_keys(w.orders, {
        "user_uuid": (w.users, "user_uuid"),
        "card_number": (w.cards, "card_number"),
        "store_code": (w.stores, "store_code"),
        "product_code": (w.products, "product_code"),
        "date_uuid": (w.date_events, "date_uuid"),
    })


def tagged_sources(w: Warehouse) -> dict[str, DataFrame]:
    """Every raw row of each load with ``reject_reason`` (null when it survives).

    For the stores, responses that do not become the current record of their id
    (failures, 404s and superseded refreshes) are ``no_success``.
    """
    responses = w.raw("store_responses")
    current = current_store_records(responses)
    chosen = current.select("store_id", "fetched_at")
    superseded = (responses.join(chosen, ["store_id", "fetched_at"], "left_anti")
                  .select("store_id", "fetched_at", F.lit("no_success").alias(REASON)))
    stores = tag_stores(current).select("store_id", "fetched_at", REASON)
    return {
        "load_users": tag_users(w.raw("legacy_users")),
        "load_cards": tag_cards(w.raw("card_details")),
        "load_stores": union_by_name([superseded, stores]),
        "load_products": tag_products(w.raw("product_catalog")),
        "load_orders": tag_orders(w.raw("orders_table")),
        "load_date_events": tag_date_events(w.raw("date_times"), w.max_year),
    }


def rejected_rows_by_reason(w: Warehouse) -> DataFrame:
    """Rows each load drops, counted by the first rule that rejects them."""
    parts = [tagged.filter(F.col(REASON).isNotNull()).groupBy(REASON)
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(load).alias("load_name"), F.col(REASON).alias("reason"), "row_count")
             for load, tagged in tagged_sources(w).items()]
    return union_by_name(parts)


def dropped_rows(w: Warehouse) -> dict[str, DataFrame]:
    """Per load the source rows that it drops, untouched.

    Columns: ``load_name``; ``reason``, the first rule that drops the row;
    ``source_key``, the source's row number or store id where it has one; and
    ``raw_text``, the row's text cells in the source's column order.
    """
    def untouched(df: DataFrame) -> DataFrame:
        cells = [F.col(f"`{f.name}`") for f in df.schema.fields if f.dataType.simpleString() == "string"]
        return df.withColumn("raw_text", F.array(*cells))

    current = untouched(latest_store_responses(w.raw("store_responses")))
    tagged = {
        "load_users": (tag_users(untouched(w.raw("legacy_users"))), F.col("index")),
        "load_cards": (tag_cards(untouched(w.raw("card_details"))), F.lit(None)),
        "load_stores": (tag_stores(parse_store_bodies(current)), F.col("store_id")),
        "load_products": (tag_products(untouched(w.raw("product_catalog"))), F.col("index")),
        "load_orders": (tag_orders(untouched(w.raw("orders_table"))), F.col("index")),
        "load_date_events": (tag_date_events(untouched(w.raw("date_times")), w.max_year), F.lit(None)),
    }
    return {load: rows.filter(F.col(REASON).isNotNull()).select(
        F.lit(load).alias("load_name"), F.col(REASON).alias("reason"), key.cast("bigint").alias("source_key"), "raw_text")
        for load, (rows, key) in tagged.items()}


def write_quarantine(w: Warehouse, target_dir: str) -> DataFrame:
    """Write each load's dropped rows to ``<target_dir>/<load>`` and return them all.

    Raises if a load's dropped and loaded rows do not add up to its input.
    """
    flows = {
        "load_users": (w.raw("legacy_users"), w.users),
        "load_cards": (w.raw("card_details"), w.cards),
        "load_stores": (w.store_records, w.stores),
        "load_products": (w.raw("product_catalog"), w.products),
        "load_orders": (w.raw("orders_table"), w.orders),
        "load_date_events": (w.raw("date_times"), w.date_events),
    }
    written = []
    for load, dropped in dropped_rows(w).items():
        path = replace_table(dropped, f"{target_dir.rstrip('/')}/{load}")
        kept_back = w.spark.read.parquet(path)
        source, loaded = flows[load]
        if kept_back.count() + loaded.count() != source.count():
            raise ValueError(f"{load}: dropped and loaded rows do not add up to the input")
        written.append(kept_back)
    return union_by_name(written)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, sentinels, junk tokens, distinct values and max length.

    The table is unpivoted to (column, value) and aggregated twice: first per
    distinct value (map-side combined, so a hot value costs one row per task),
    then per column. No per-column distinct count multiplies the input.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v"))
        for c in df.columns])).alias("cell")).select("cell.column_name", "cell.v")
    # No value of any column, so that an empty table has its rows too.
    none = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, df.columns))).alias("column_name"),
                                           F.lit(None).cast("string").alias("v"), F.lit(0).cast("bigint").alias("n"))
    per_value = cells.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n")).unionByName(none)
    n = F.col("n")
    return (per_value.groupBy("column_name").agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), n)), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("v") == SENTINEL, n)), F.lit(0)).cast("bigint")
        .alias("sentinels"),
        F.coalesce(F.sum(F.when(is_junk_token(F.col("v")), n)), F.lit(0)).cast("bigint")
        .alias("junk"),
        F.count("v").cast("bigint").alias("distinct_values"),
        F.max(F.char_length("v")).cast("int").alias("max_length"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls",
                "sentinels", "junk", "distinct_values", "max_length"))


def profile_raw_columns(w: Warehouse) -> DataFrame:
    """Profiles of every column of every raw table."""
    return union_by_name([profile_columns(w.raw(name), name) for name in RAW_NAMES])


def dedupe_orders(w: Warehouse) -> DataFrame:
    """The clean fact with exact repeated rows removed."""
    return w.orders.distinct()


def folded(c) -> F.Column:
    """Trim white space and fold case (``ß`` folds to ``ss``)."""
    return F.replace(F.lower(trimmed(c)), F.lit("ß"), F.lit("ss"))


def near_duplicate_users(w: Warehouse) -> DataFrame:
    """Pairs of distinct user ids with the same folded name, birth date and email.

    Rows are first reduced to distinct (identity, uuid) pairs, so repeated rows
    never multiply the self-join; only genuinely different ids meet.
    """
    ident = (w.users.filter(F.col("date_of_birth").isNotNull() & F.col("email_address").isNotNull()
                            & F.col("user_uuid").isNotNull())
             .select(folded(F.col("first_name")).alias("fn"), folded(F.col("last_name")).alias("ln"),
                     "date_of_birth", folded(F.col("email_address")).alias("em"), "user_uuid")
             .filter(F.col("fn").isNotNull() & F.col("ln").isNotNull())
             .distinct())
    keys = ["fn", "ln", "date_of_birth", "em"]
    a = ident.withColumnRenamed("user_uuid", "user_uuid_a")
    b = ident.withColumnRenamed("user_uuid", "user_uuid_b")
    return (a.join(b, keys).filter(F.col("user_uuid_a") < F.col("user_uuid_b"))
            .select("user_uuid_a", "user_uuid_b").distinct())


def card_sharing_groups(w: Warehouse) -> DataFrame:
    """Users linked, directly or through others, by paying with the same card."""
    edges = w.orders.select("user_uuid", "card_number")
    comps = bipartite_components(edges, "user_uuid", "card_number")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes, "component").filter(F.col("group_size") >= 2)
            .select("user_uuid", F.col("component").alias("group_id"), "group_size"))


def product_co_purchase_pairs(w: Warehouse, k: int = 100) -> DataFrame:
    """The ``k`` product pairs bought by the most customers (two or more).

    Baskets are reduced to distinct (customer, product) pairs first. A pair has
    at most as many customers as each of its products, so pairs are formed of
    the products with most customers first. Less popular ones join in until they
    have fewer customers than the ``k``-th best pair: these can't be in the answer.
    """
    baskets = (w.orders.filter(F.col("user_uuid").isNotNull() & F.col("product_code").isNotNull())
               .select("user_uuid", "product_code").distinct().checkpoint())
    buyers = baskets.groupBy("product_code").agg(F.count(F.lit(1)).alias("buyers")).checkpoint()

    def best_pairs(floor: int, least: int) -> DataFrame:
        some = baskets.join(buyers.filter(F.col("buyers") >= floor).select("product_code"), "product_code", "left_semi")
        a, b = (some.select("user_uuid", F.col("product_code").alias(c)) for c in ("product_a", "product_b"))
        pairs = (a.join(b, "user_uuid").filter(F.col("product_a") < F.col("product_b"))
                 .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers"))
                 .filter(F.col("customers") >= least))
        return top_k(pairs, k, [F.desc("customers"), F.asc("product_a"), F.asc("product_b")]).checkpoint()

    # The fewest products that can form ``k`` pairs.
    popular = top_k(buyers, math.isqrt(2 * k) + 2, [F.desc("buyers"), F.asc("product_code")])
    floor, least = popular.agg(F.min("buyers")).first()[0] or 0, 2
    while True:
        best = best_pairs(floor, least)
        found = best.agg(F.count(F.lit(1)).alias("n"), F.min("customers").alias("least")).first()
        least = found["least"] if found["n"] == k else least
        if floor <= least:
            return best
        floor = max(least, floor // 2)


def located_stores(w: Warehouse) -> DataFrame:
    """Id, code and coordinates of the stores whose coordinates are valid."""
    return w.stores.filter(
        F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
        & ~F.isnan("latitude") & ~F.isnan("longitude")).select("store_id", "store_code", "latitude", "longitude")


def nearby_store_pairs(w: Warehouse, threshold_km: float = 10.0) -> DataFrame:
    """Pairs of stores with valid coordinates within ``threshold_km`` of each other."""
    pairs = pairs_within(located_stores(w).withColumnRenamed("store_id", "id"), "id", "latitude", "longitude", threshold_km)
    return pairs.select(F.col("id_a").alias("store_id_a"), F.col("id_b").alias("store_id_b"),
                        "store_code_a", "store_code_b", "distance_km")


__all__ = [
    "card_sharing_groups", "check_foreign_keys", "check_primary_keys", "dedupe_orders",
    "dropped_rows", "folded", "located_stores", "near_duplicate_users", "nearby_store_pairs", "product_co_purchase_pairs",
    "profile_columns", "profile_raw_columns", "read_raw", "rejected_rows_by_reason",
    "tagged_sources", "write_quarantine",
]
