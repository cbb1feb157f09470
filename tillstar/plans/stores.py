"""Jobs over the store API and its landed responses: the refresh, past versions and missing records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillstar.operators.cleaning import (
    REASON, clean_stores, current_store_records, parse_store_bodies, successful_store_responses, tag_stores,
)
from tillstar.operators.conform import conform_types
from tillstar.schemas import DIM_STORES
from tillstar.sources.releases import Releases
from tillstar.sources.rest import LANDED_RESPONSES, count_stores, land_store_responses


def merged_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Half-open ranges without overlaps; empty ones go."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(r for r in ranges if r[0] < r[1]):
        if merged and start <= merged[-1][1]:
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def refresh_stores_from_api(spark: SparkSession, count_urls: Mapping[int, str], store_url: str, landing_dir: str,
                            warehouse_dir: str, transport: str = "tillstar.sources.rest:http_get",
                            headers: dict | None = None, **fetch) -> DataFrame:
    """Count the stores, fetch each, land the answers, then clean them and replace the store dimension.

    ``count_urls`` maps the first id of each range of stores to the address that counts
    it. Ids that are landed in ``landing_dir`` aren't called again, so a job that stopped
    goes on and a later one fetches only newly counted ids; take a new folder to fetch
    all anew. If a store still fails after its retries, this raises and the dimension
    stays as it was. ``fetch`` holds further options of ``land_store_responses``.

    Returns the new dimension with the number of calls that each store took.
    """
    counted = [(first, first + count_stores(url, headers or {}, transport)) for first, url in count_urls.items()]
    for start, end in merged_ranges(counted):
        land_store_responses(spark, store_url, landing_dir, start, end, headers, transport=transport, **fetch)
    landed = spark.read.schema(LANDED_RESPONSES).parquet(landing_dir)
    releases = Releases(spark, warehouse_dir)
    stores = conform_types(clean_stores(current_store_records(landed)), DIM_STORES)
    releases.publish({"dim_store_details": releases.write("dim_store_details", stores)})
    calls = landed.groupBy("store_id").agg(F.sum("calls").alias("calls"))
    return releases.read("dim_store_details").join(calls, "store_id")


def store_history(responses: DataFrame) -> DataFrame:
    """Every version of each store's cleaned record with the time span in which it was current.

    Neighbouring responses with equal cleaned values are one version. ``valid_to``
    is null for the current one. A version that the store load would drop gives
    no row, but it ends the one before it.
    """
    answers = tag_stores(parse_store_bodies(successful_store_responses(responses)).drop("body"))
    in_order = Window.partitionBy("store_id").orderBy("fetched_at")
    values = F.struct(*[c for c in DIM_STORES.names if c != "store_id"])
    first = answers.withColumn("before", F.lag(values).over(in_order)).filter(~values.eqNullSafe(F.col("before")))
    spans = first.withColumn("valid_to", F.lead("fetched_at").over(in_order))
    return spans.filter(F.col(REASON).isNull()).select(
        *DIM_STORES.names, F.col("fetched_at").alias("valid_from"), "valid_to")


def store_fetch_gaps(counts: DataFrame, responses: DataFrame) -> DataFrame:
    """Store ids that exist by the API's own count but have no usable record.

    The latest good count holds for each range of ids. Returns each missing id
    with its number of calls and the status of the last one.
    """
    answers = counts.filter("status = 200").select(
        "first_store_id", "fetched_at", F.from_json("body", "number_stores bigint")["number_stores"].alias("stores"))
    ranges = answers.filter(F.col("stores").isNotNull()).groupBy("first_store_id") \
        .agg(F.max_by("stores", "fetched_at").alias("stores")).filter("stores > 0")
    ids = ranges.select(F.explode(F.sequence(
        "first_store_id", F.col("first_store_id") + F.col("stores") - 1)).alias("store_id")).distinct()
    usable = (F.col("status") == 200) & F.col("body").isNotNull()
    called = responses.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("calls"), F.max_by("status", "fetched_at").alias("last_status"),
        F.max(usable).alias("usable"))
    return ids.join(called, "store_id", "left").filter(~F.coalesce("usable", F.lit(False))).select(
        "store_id", F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"), "last_status")
