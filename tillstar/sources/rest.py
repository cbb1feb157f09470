"""The store API as a Spark data source, landed once before parsing.

One GET per store id, spread over Spark tasks by id range (the partition count
caps concurrency against the API). Each call is retried a bounded number of
times on 429 and 5xx; a 404 is recorded and not retried. Every final response is
a row ``(store_id, status, fetched_at, body)``, and the rows are landed as
Parquet before anything parses them, because Spark would otherwise call the API
again on every action and task retry. A landing that stops is resumed by
fetching only the ids not yet landed.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.request
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tillstar.operators.sequence import global_rank
from tillstar.schemas import RAW_STORE_RESPONSES
from tillstar.sources.sinks import path_exists

#: Landed responses also tell how many calls each took.
LANDED_RESPONSES = T.StructType([*RAW_STORE_RESPONSES.fields, T.StructField("calls", T.IntegerType())])

RETRY_STATUSES = (429, 500, 502, 503, 504)


def http_get(url: str, headers: dict, timeout: float) -> tuple[int, str | None]:
    """Plain HTTP GET returning (status, body text)."""
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", "replace") if err.fp else None
        return err.code, body


def _load_transport(spec: str):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def fetch_with_retries(transport, url: str, headers: dict, timeout: float, retries: int,
                       backoff: float) -> tuple[int, str | None]:
    status, body = 0, None
    for attempt in range(retries + 1):
        try:
            status, body = transport(url, headers, timeout)
        except (OSError, TimeoutError) as exc:
            status, body = 599, json.dumps({"error": str(exc)})
        if status not in RETRY_STATUSES and status != 599:
            return status, body
        if attempt < retries:
            time.sleep(backoff * (2 ** attempt))
    return status, body


def split_runs(runs: list, size: int) -> list[list]:
    """Cut half-open id runs into lists of runs with ``size`` ids each; the last may hold fewer."""
    out, room = [], 0
    for lo, hi in runs:
        while lo < hi:
            if not room:
                out.append([])
                room = size
            end = min(hi, lo + room)
            out[-1].append((lo, end))
            room, lo = room - (end - lo), end
    return out


class IdRuns(InputPartition):
    def __init__(self, runs: list):
        self.runs = runs


class StoreApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        runs = json.loads(self.options["id_runs"])
        parts = max(1, int(self.options.get("num_partitions", "8")))
        ids = sum(hi - lo for lo, hi in runs)
        return [IdRuns(some) for some in split_runs(runs, -(-ids // parts))] or [IdRuns([])]

    def read(self, partition: IdRuns):
        transport = _load_transport(self.options.get("transport", "tillstar.sources.rest:http_get"))
        headers = json.loads(self.options.get("headers", "{}"))
        timeout = float(self.options.get("timeout", "10"))
        retries = int(self.options.get("retries", "3"))
        backoff = float(self.options.get("backoff", "0.5"))
        template = self.options["store_url"]
        for store_id in chain.from_iterable(range(lo, hi) for lo, hi in partition.runs):
            calls = []

            def call(*request):
                calls.append(request)
                return transport(*request)

            status, body = fetch_with_retries(call, template.format(store_id=store_id),
                                              headers, timeout, retries, backoff)
            yield (store_id, status, dt.datetime.now(dt.timezone.utc), body, len(calls))


class StoreApiDataSource(DataSource):
    """``spark.read.format("store_api")`` with options ``store_url`` (a template
    with ``{store_id}``), ``id_runs`` (JSON list of half-open ``[start, end)``
    runs), ``headers`` (JSON), ``num_partitions``, ``retries``, ``timeout``,
    ``backoff`` and ``transport`` (``module:function``)."""

    @classmethod
    def name(cls):
        return "store_api"

    def schema(self):
        return LANDED_RESPONSES

    def reader(self, schema):
        return StoreApiReader(self.options)


def count_stores(count_url: str, headers: dict, transport_spec: str = "tillstar.sources.rest:http_get",
                 timeout: float = 10.0, retries: int = 3, field: str = "number_stores") -> int:
    """The store count from the API's count endpoint (one call on the driver)."""
    status, body = fetch_with_retries(_load_transport(transport_spec), count_url, headers,
                                      timeout, retries, 0.5)
    if status != 200 or body is None:
        raise RuntimeError(f"store count endpoint answered {status}")
    return int(json.loads(body)[field])


def missing_id_runs(spark: SparkSession, landing_dir: str, start: int, end: int) -> list:
    """Half-open runs of ids in ``[start, end)`` with no final response landed yet.

    Ids answered 200 or 404 count as landed; computed by Spark, and only the
    run boundaries (one pair per gap) reach the driver.
    """
    ids = spark.range(start, end).withColumnRenamed("id", "store_id")
    if path_exists(spark, landing_dir):
        done = (spark.read.schema(RAW_STORE_RESPONSES).parquet(landing_dir)
                .filter(F.col("status").isin(200, 404)).select("store_id").distinct())
        ids = ids.join(done, "store_id", "left_anti")
    # Gaps and islands: ids in one run share (id - dense position). The
    # position comes from a distributed rank, not a single-task window.
    grouped = global_rank(ids, "store_id", out="pos").withColumn(
        "run", F.col("store_id") - F.col("pos"))
    runs = grouped.groupBy("run").agg(F.min("store_id").alias("lo"),
                                      (F.max("store_id") + 1).alias("hi")).orderBy("lo")
    return [(r["lo"], r["hi"]) for r in runs.collect()]


def land_store_responses(spark: SparkSession, store_url: str, landing_dir: str, start: int,
                         end: int, headers: dict | None = None, num_partitions: int = 8,
                         retries: int = 3, timeout: float = 10.0,
                         transport: str = "tillstar.sources.rest:http_get",
                         fail_on_error: bool = True, chunk_ids: int = 10_000, backoff: float = 0.5) -> int:
    """Fetch ids ``[start, end)`` not yet landed and append their responses.

    Every ``chunk_ids`` ids are committed on their own, so a fetch that stops
    loses one chunk at most. At most ``num_partitions`` calls run at a time.

    Returns the number of responses landed by this call. With ``fail_on_error``
    (the default) a response that is still failing after its retries raises after
    the landing, so an outage can never stand in for a complete fetch.
    """
    spark.dataSource.register(StoreApiDataSource)
    runs = missing_id_runs(spark, landing_dir, start, end)
    if not runs:
        return 0
    for chunk in split_runs(runs, chunk_ids):
        fetched = (spark.read.format("store_api").option("store_url", store_url)
                   .option("id_runs", json.dumps(chunk)).option("headers", json.dumps(headers or {}))
                   .option("num_partitions", str(num_partitions)).option("retries", str(retries))
                   .option("timeout", str(timeout)).option("backoff", str(backoff)).option("transport", transport).load())
        fetched.write.mode("append").parquet(landing_dir)
    landed = spark.read.schema(RAW_STORE_RESPONSES).parquet(landing_dir)
    if fail_on_error:
        failed = (landed.groupBy("store_id")
                  .agg(F.max(F.col("status").isin(200, 404).cast("int")).alias("ok"))
                  .filter(F.col("ok") == 0).limit(1).count())
        if failed:
            raise RuntimeError("some store ids still fail after retries; rerun to resume")
    return sum(hi - lo for lo, hi in runs)


def read_landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.schema(RAW_STORE_RESPONSES).parquet(landing_dir)
