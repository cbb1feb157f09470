"""Aggregation, window and ordering helpers used by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillstar.functions.money import round_money, share_pct


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a bounded top-k
    (``TakeOrderedAndProject``), so no full sort of the input."""
    return df.orderBy(*order).limit(k)


def with_share_of_total(df: DataFrame, value: str, out: str = "percentage_total") -> DataFrame:
    """Each row's percentage of the column's grand total.

    Use it only after aggregation, on one row per group: the grand total is a
    window over all rows, which Spark evaluates in one partition, so it must
    never see unaggregated data.
    """
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(out, share_pct(F.col(value), total))


def with_running_total(df: DataFrame, value: str, partition: list[str], order: list[str],
                       out: str) -> DataFrame:
    """Cumulative sum of ``value`` within ``partition`` in ``order`` (on aggregated rows)."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.sum(value).over(w))


def money(c: str) -> Column:
    return round_money(F.col(c))


def with_global(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate to every row.

    The aggregate has exactly one row, so it is broadcast and joined on a
    constant key: each row meets exactly one partner and the fact is not
    shuffled.
    """
    key = "__global_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
            .drop(key))
