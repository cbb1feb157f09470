"""Order-dependent operators that stay distributed.

A window with no partition, or one partitioned by a coarse key such as a year,
puts a whole group in one task. These operators instead cut the ordering key
into contiguous ranges at approximate quantiles, do the order-dependent work
inside each range in parallel, and stitch neighbouring ranges together with a
per-range summary. The range of a row is a pure function of its key, so equal
keys share a range and every plan that recomputes it agrees. The summaries have
one row per range (or per range and group), so they are small and Spark can broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

BUCKET = "__range"
_NUM = "__order_num"


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    return num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_range(df: DataFrame, order_col: str, num_ranges: int | None = None) -> DataFrame:
    """Add ``__range``: the number of quantile cut points at or below the row's key.

    Cut points come from ``approxQuantile`` (one small job returning at most
    ``num_ranges - 1`` numbers), so ranges are roughly equal in size.
    """
    n = _num_ranges(df, num_ranges)
    numeric = df.withColumn(_NUM, F.col(order_col).cast("double"))
    if dict(df.dtypes)[order_col] == "timestamp":
        numeric = df.withColumn(_NUM, F.unix_micros(F.col(order_col)).cast("double"))
    cuts = sorted(set(numeric.approxQuantile(_NUM, [i / n for i in range(1, n)], 0.001))) \
        if n > 1 else []
    if not cuts:
        return numeric.withColumn(BUCKET, F.lit(0)).drop(_NUM)
    bucket = F.aggregate(F.array(*[F.lit(c) for c in cuts]), F.lit(0),
                         lambda acc, c: acc + F.when(F.col(_NUM) >= c, 1).otherwise(0))
    return numeric.withColumn(BUCKET, F.coalesce(bucket, F.lit(0))).drop(_NUM)


def global_rank(df: DataFrame, order_col: str, ascending: bool = True, out: str = "rank",
                num_ranges: int | None = None) -> DataFrame:
    """``1 +`` the number of rows strictly before each row in the order (SQL ``RANK``)."""
    ranged = with_range(df, order_col, num_ranges)
    key = F.col(order_col).asc_nulls_first() if ascending else F.col(order_col).desc_nulls_last()
    local = ranged.withColumn("__local", F.rank().over(Window.partitionBy(BUCKET).orderBy(key)))
    sizes = ranged.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    before = F.col(BUCKET).asc() if ascending else F.col(BUCKET).desc()
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(
        Window.orderBy(before).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per range: bounded by the range count.
    return (local.join(F.broadcast(offsets.select(BUCKET, "__offset")), BUCKET)
            .withColumn(out, (F.col("__offset") + F.col("__local")).cast("bigint"))
            .drop(BUCKET, "__local", "__offset"))


def next_within(df: DataFrame, group: str, order_col: str, out: str,
                num_ranges: int | None = None) -> DataFrame:
    """Add the next ``order_col`` value within ``group`` (null for the last row).

    Ties count as neighbours, so the multiset of (value, next) pairs is fixed.
    """
    ranged = with_range(df, order_col, num_ranges)
    local = ranged.withColumn(out, F.lead(order_col).over(
        Window.partitionBy(BUCKET, group).orderBy(order_col)))
    firsts = ranged.groupBy(BUCKET, group).agg(F.min(order_col).alias("__first"))
    carry = firsts.withColumn("__carry", F.lead("__first").over(
        Window.partitionBy(group).orderBy(BUCKET)))
    return (local.join(carry.select(BUCKET, group, "__carry"),
                       [BUCKET, group], "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("__carry")))
            .drop(BUCKET, "__carry"))


def max_before(df: DataFrame, order_col: str, value_col: str, out: str,
               num_ranges: int | None = None) -> DataFrame:
    """Add the largest ``value_col`` among rows with a strictly smaller integer
    ``order_col`` (null when there is none)."""
    ranged = with_range(df, order_col, num_ranges)
    local = ranged.withColumn("__local", F.max(value_col).over(
        Window.partitionBy(BUCKET).orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)))
    tops = ranged.groupBy(BUCKET).agg(F.max(value_col).alias("__top"))
    carry = tops.withColumn("__carry", F.max("__top").over(
        Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)))
    # One row per range: bounded by the range count.
    return (local.join(F.broadcast(carry.select(BUCKET, "__carry")), BUCKET, "left")
            .withColumn(out, F.greatest(F.col("__local"), F.col("__carry")))
            .drop(BUCKET, "__local", "__carry"))


def rank_by_counts(df: DataFrame, order_col: str, ascending: bool = True,
                   out: str = "rank") -> DataFrame:
    """SQL ``RANK`` for a column with few distinct values (days, counts).

    Rows are counted per distinct value (map-side combined), the counts are
    accumulated over the distinct values, and the result is joined back on the
    value. Use it only where the distinct values are bounded by the domain, such
    as day counts within a calendar span; ``global_rank`` handles the rest.
    """
    counts = df.groupBy(order_col).agg(F.count(F.lit(1)).alias("__n"))
    key = F.col(order_col).asc() if ascending else F.col(order_col).desc()
    before = counts.withColumn(out, (F.coalesce(F.sum("__n").over(
        Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("bigint")).drop("__n")
    return df.join(before, order_col)
