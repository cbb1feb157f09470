"""Link order lines to payment cards whose numbers were written down differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillstar.functions.text import keep_digits


def card_links(orders: DataFrame, cards: DataFrame) -> DataFrame:
    """``(given_number, linked_number)`` for each different card number of the orders that has a card.

    An equal number wins. Failing that, the card with the same digits in the same order
    is taken, unless cards with several different numbers have them.
    """
    numbers = cards.select("card_number").filter("card_number IS NOT NULL").distinct()
    given = orders.select(F.col("card_number").alias("given_number")).filter("given_number IS NOT NULL").distinct()
    # Numbers without any digit have nothing but equality to go by.
    digits = keep_digits("number")
    under = F.when(digits != "", digits)
    exact = given.join(numbers, F.col("given_number") == F.col("card_number"), "left") \
        .withColumnRenamed("card_number", "equal").withColumn("number", F.col("given_number")).withColumn("digits", under)
    by_digits = numbers.withColumnRenamed("card_number", "number").groupBy(under.alias("digits")) \
        .agg(F.min("number").alias("one"), F.max("number").alias("last")).filter("digits IS NOT NULL AND one = last")
    linked = F.coalesce("equal", "one")
    return exact.join(by_digits, "digits", "left").select("given_number", linked.alias("linked_number")).filter("linked_number IS NOT NULL")


def relink_order_cards(orders: DataFrame, cards: DataFrame) -> DataFrame:
    """The order lines with the number of their card as ``card_number``, and the number they came with as ``given_card_number``.

    Lines without a card, or with more than one that fits, have a null ``card_number``.
    Every line stays, repeats included.
    """
    lines = orders.withColumnRenamed("card_number", "given_card_number")
    links = card_links(orders, cards)
    linked = lines.filter("given_card_number IS NOT NULL").join(links, F.col("given_card_number") == F.col("given_number"), "left")
    # Lines without a number stay out of the join, where all of them would meet in one task.
    bare = lines.filter("given_card_number IS NULL").withColumn("linked_number", F.lit(None).cast("string"))
    columns = [F.col("linked_number").alias(c) if c == "card_number" else F.col(c) for c in orders.columns] + ["given_card_number"]
    return linked.select(*columns).unionByName(bare.select(*columns))
