"""Merge store API responses into the store dimension as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstar.operators.cleaning import clean_stores, current_store_records
from tillstar.operators.conform import conform_types
from tillstar.schemas import DIM_STORES, RAW_STORE_RESPONSES
from tillstar.sources.sinks import path_exists, replace_table


def merge_responses(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Latest successful raw record per store id across the held records and a batch.

    Records are kept raw (with ``fetched_at``), so a later response always wins
    and an older replayed one never does; cleaning happens on read.
    """
    fresh = current_store_records(batch)
    if current is None:
        return fresh
    both = current.unionByName(fresh)
    latest = both.groupBy("store_id").agg(F.max("fetched_at").alias("fetched_at"))
    return both.join(latest, ["store_id", "fetched_at"]).dropDuplicates(["store_id"])


def upsert_stores(spark: SparkSession, landing_dir: str, records_dir: str, checkpoint: str,
                  file_glob: str = "store_responses*.parquet",
                  max_files_per_trigger: int | None = None, wait: bool = True):
    """Merge each landed batch of responses into ``records_dir`` by store id."""
    reader = spark.readStream.schema(RAW_STORE_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    responses = reader.parquet(f"{landing_dir.rstrip('/')}/{file_glob}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        current = session.read.parquet(records_dir) if path_exists(session, records_dir) else None
        # Materialise before replacing the table the merge reads from.
        replace_table(merge_responses(current, batch).checkpoint(), records_dir)

    query = (responses.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def store_dimension(spark: SparkSession, records_dir: str) -> DataFrame:
    """The typed store dimension over the merged raw records."""
    return conform_types(clean_stores(spark.read.parquet(records_dir)), DIM_STORES)
