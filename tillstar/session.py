"""Session helpers: a tuned SparkSession for local runs and the shared folder.

On a cluster the session comes from the platform; these settings are the ones
the jobs rely on (UTC session zone, adaptive execution, skew handling).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes. Adaptive execution re-plans joins and shuffle
# partition counts from runtime sizes; skew-join splitting protects joins on a
# hot key (the web store carries a tenth of all order lines).
ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # The cleaners fuse many text rules into one filter. A generated method
    # past HotSpot's 8000-byte JIT limit would run interpreted; above this size
    # Spark falls back to per-operator code for that stage only.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str = "local[*]", app_name: str = "tillstar",
                  shuffle_partitions: int = 8, extra_conf: dict | None = None) -> SparkSession:
    """Build (or get) a session with the engine settings applied."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**ENGINE_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in ENGINE_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must persist state between runs (warehouse tables, streaming
    checkpoints, landed API responses) write below this folder. It is read from
    the session, never invented, so every executor sees the same storage.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that persist tables or streaming state")
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Set the checkpoint folder only when the session has none (local runs, tests)."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()
