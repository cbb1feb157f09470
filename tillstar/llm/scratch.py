"""Intermediate tables in the session's shared folder.

A table written there is read back by later steps, whatever becomes of the
executors that wrote it, and takes less room than a checkpoint of the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import shared_dir


class Scratch:
    """A folder of its own below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder = spark, f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
        self.made: list[str] = []

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back."""
        path = f"{self.folder}/{len(self.made)}"
        df.write.parquet(path)
        self.made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        """Remove the tables that this object wrote."""
        for path in self.made:
            where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
        self.made = []
