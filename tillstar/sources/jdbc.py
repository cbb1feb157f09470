"""Operational-database tables over JDBC.

Tables are read in parallel ranges of a numeric column (``index`` for the
order and user extracts), with bounds from one small min/max query; the
schema's tables are discovered from the database catalog and each is landed
unchanged as its own Parquet folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.catalog import land_tables


def _reader(spark: SparkSession, url: str, properties: dict | None):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = "index",
               num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read every row and column of ``table``, split into ``num_partitions`` ranges."""
    if partition_column is None:
        return _reader(spark, url, properties).option("dbtable", table).load()
    bounds = (_reader(spark, url, properties)
              .option("query", f'SELECT MIN("{partition_column}") AS lo, '
                               f'MAX("{partition_column}") AS hi FROM {table}')
              .load().collect()[0])
    if bounds["lo"] is None:
        return _reader(spark, url, properties).option("dbtable", table).load()
    return (_reader(spark, url, properties).option("dbtable", table)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds["lo"])).option("upperBound", str(bounds["hi"] + 1))
            .option("numPartitions", str(num_partitions)).load())


def list_tables(spark: SparkSession, url: str, schema: str = "public",
                properties: dict | None = None) -> list[str]:
    """Names of the base tables in ``schema``, from the standard information schema."""
    query = ("SELECT table_name FROM information_schema.tables "
             f"WHERE table_schema = '{schema}' AND table_type = 'BASE TABLE'")
    rows = _reader(spark, url, properties).option("query", query).load().collect()
    return sorted(r[0] for r in rows)


def ingest_schema(spark: SparkSession, url: str, target_dir: str, schema: str = "public",
                  properties: dict | None = None, partition_column: str | None = None,
                  num_partitions: int = 8) -> DataFrame:
    """Land every table of ``schema`` unchanged under ``<target_dir>/<table>``.

    Returns one row per table: ``table_name, column_count, row_count`` (counted
    from the landed copies).
    """
    def read(table: str) -> DataFrame:
        return read_table(spark, url, f"{schema}.{table}" if schema else table, partition_column, num_partitions, properties)

    return land_tables(spark, list_tables(spark, url, schema, properties), read, target_dir)


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                source: tuple[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Replace ``table`` with ``df`` over JDBC.

    ``source`` names the (url, table) the rows were read from; overwriting the
    table being read is refused, because the lazy read would see a truncated
    table. JDBC overwrite is not atomic: stage the rows in a file table first
    (``replace_table``) and write from there.
    """
    if source is not None and (source[0], source[1].lower()) == (url, table.lower()):
        raise ValueError(f"refusing to overwrite {table}, the table being read")
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size)).mode("overwrite")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
