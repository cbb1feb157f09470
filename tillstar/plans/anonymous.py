"""A copy of the sales data that names no person or card.

Keys are replaced by a keyed digest: equal values get equal keys, so joins match the same
rows as before, and without the secret nobody can compute the key of a known user id or
card number. The secret is part of the Spark plans that use it, so keep the event logs of
these jobs as private as the source tables.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, functions as F

from tillstar.plans.warehouse import Warehouse
from tillstar.sources.releases import Releases


def stand_in(value: str, secret: str) -> Column:
    """The key that stands in for a column's values; null stays null.

    The inner digest has a fixed length, so no key can be extended to that of a longer value.
    """
    inner = F.sha2(F.concat(F.lit(f"{secret}:{value}:"), F.col(value)).cast("binary"), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:"), inner).cast("binary"), 256)


def publish_anonymous_sales(w: Warehouse, target_dir: str, secret: str | None = None) -> DataFrame:
    """Publish customers, cards, date events and order lines together; returns the order lines.

    Without a ``secret`` each publication draws a new one and forgets it, so its keys match
    those of no other. Rows are written in the order of their keys, since their order in the
    source would give their row numbers away.
    """
    secret = secret or secrets.token_hex(32)
    customer, card, date = (stand_in(column, secret).alias(key) for column, key in (
        ("user_uuid", "customer_key"), ("card_number", "card_key"), ("date_uuid", "date_key")))
    tables = {
        "customers": w.users.select(customer, "country"),
        "cards": w.cards.select(card, "card_provider", "expiry_date"),
        "date_events": w.date_events.select(date, "year", "month", "day", "timestamp", "time_period"),
        "order_lines": w.orders.select(customer, card, date, "store_code", "product_code", "product_quantity"),
    }
    releases = Releases(w.spark, target_dir)
    keys = {"customers": "customer_key", "cards": "card_key"}
    releases.publish({name: releases.write(name, rows.repartition(keys.get(name, "date_key")).sortWithinPartitions(keys.get(name, "date_key")))
                      for name, rows in tables.items()})
    return releases.read("order_lines")
