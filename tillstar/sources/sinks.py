"""Whole-table replacement that never leaves a partial target.

The cleaned rows are first written to a staging folder next to the target. Only
after that write commits is the target swapped for it with file-system renames,
so a failure while reading or cleaning the sources leaves the old table intact.
The previous table is kept beside the target as a retired copy (named with the
time of the swap) for the operator's retention policy; a stop between the two
renames is repaired by the next run, which puts the newest retired copy back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

RETIRED = ".__retired_"
STAGING = ".__staging_"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a folder, or raise."""
    fs, hsrc, jvm = _fs(spark, src)
    if not fs.rename(hsrc, jvm.org.apache.hadoop.fs.Path(dst)):
        raise IOError(f"could not rename {src} to {dst}")


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run created."""
    fs, hpath, _ = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def retired_copies(spark: SparkSession, target: str) -> list[str]:
    """Retired copies of a table, oldest first."""
    fs, _, jvm = _fs(spark, target)
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(target + RETIRED + "*")) or []
    return sorted(str(s.getPath().toString()) for s in statuses)


def recover_table(spark: SparkSession, target: str) -> None:
    """Finish a swap that stopped between its renames: if the target is missing
    but a retired copy exists, the newest retired copy is put back."""
    if path_exists(spark, target):
        return
    copies = retired_copies(spark, target)
    if copies:
        rename(spark, copies[-1], target)


def stage_table(df: DataFrame, target: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` beside ``target`` and return its place there.

    Rows flow from the executors straight to storage; nothing is collected.
    """
    staging = f"{target.rstrip('/')}{STAGING}{_stamp()}_{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.save(staging)
    except Exception:
        _delete_own(df.sparkSession, staging)
        raise
    return staging


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def swap_table(spark: SparkSession, staging: str, target: str) -> None:
    """Put a staged table in the place of ``target``."""
    recover_table(spark, target)
    if path_exists(spark, target):
        rename(spark, target, f"{target}{RETIRED}{_stamp()}")
    rename(spark, staging, target)


def replace_table(df: DataFrame, target: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` to ``target``, replacing any previous table whole.

    Returns the target path.
    """
    target = target.rstrip("/")
    recover_table(df.sparkSession, target)
    swap_table(df.sparkSession, stage_table(df, target, partition_by, fmt), target)
    return target
