"""Which customers will buy again within a year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillstar.operators.joins import join_orders_dates, with_sale_time
from tillstar.plans.warehouse import Warehouse

YEAR = 365
#: A group's return rate counts as much as so many customers who return like all others do.
PRIOR = 5


def _kind(days: Column, since: Column) -> Column:
    """Customers of a kind have about as many days with a purchase, and about as long since the last."""
    return F.struct(F.least(F.floor(F.log2(days) * 2), F.lit(24)).alias("often"),
                    F.least(F.floor(F.log2(since / 30 + 1)), F.lit(5)).alias("recent"))


def _scores(known: DataFrame, back: int, years: int) -> DataFrame:
    """``(user_uuid, score)`` for customers known ``back`` years before the last sale.

    The score is the share of customers of the same kind who bought again within a year,
    counted in the ``years`` years before that moment, each from what was known at its start.
    """
    past = known.filter(F.col("back").between(back + 1, back + years))
    rates = past.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("returned").cast("int")).alias("returned"))
    overall = F.lit(rates.agg(F.coalesce(F.sum("returned") / F.sum("n"), F.lit(0.5))).first()[0])
    n, returned = F.coalesce("n", F.lit(0)), F.coalesce("returned", F.lit(0))
    return known.filter(F.col("back") == back).select("user_uuid", "kind").join(rates, "kind", "left") \
        .select("user_uuid", ((returned + PRIOR * overall) / (n + PRIOR)).alias("score"))


def predict_returning_customers(w: Warehouse, years: int = 3) -> DataFrame:
    """For each customer the chance of a purchase in the year after the last sale, and a test of the method.

    ``next_score`` is that chance. ``test_score`` is what the same method gave a year
    earlier, from older sales only, and ``bought_again`` what then happened; both are null
    for customers who came later.
    """
    sales = with_sale_time(join_orders_dates(w.orders.select("user_uuid", "date_uuid"), w.date_events))
    bought = sales.select("user_uuid", "sale_date").dropna().distinct().checkpoint()
    last = F.lit(bought.agg(F.max("sale_date")).first()[0]).cast("date")

    # One row per customer and year's end at which they were known already.
    ends = range(years + 2)
    ago = F.datediff(last, "sale_date")
    at_end = [F.struct(F.lit(back).alias("back"), F.count(F.when(ago >= back * YEAR, 1)).alias("days"),
                       (F.min(F.when(ago >= back * YEAR, ago)) - back * YEAR).alias("since"),
                       F.coalesce(F.bool_or(ago.between((back - 1) * YEAR, back * YEAR - 1)), F.lit(False)).alias("returned"))
              for back in ends]
    known = bought.groupBy("user_uuid").agg(F.array(*at_end).alias("ends")).select("user_uuid", F.inline("ends")) \
        .filter("days > 0").withColumn("kind", _kind(F.col("days"), F.col("since"))).checkpoint()

    tested = known.filter("back = 1").select("user_uuid", F.col("returned").alias("bought_again")) \
        .join(_scores(known, 1, years).withColumnRenamed("score", "test_score"), "user_uuid")
    return _scores(known, 0, years).withColumnRenamed("score", "next_score").join(tested, "user_uuid", "left") \
        .select("user_uuid", "bought_again", "test_score", "next_score")
