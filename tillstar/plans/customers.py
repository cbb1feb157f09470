"""One identity for customers who registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillstar.operators.graph import bipartite_components
from tillstar.plans.quality import folded


def person_ids(users: DataFrame) -> DataFrame:
    """``(user_uuid, person_id)`` for every user id.

    Rows with the same name, email address and birth date belong to one person,
    directly or through others, and so do rows that share a user id. Letter case
    and surrounding white space don't matter. A person goes by the smallest id.
    """
    same = ["first_name", "last_name", "email_address", "date_of_birth"]
    known = users.dropna(subset=[*same, "user_uuid"])
    identity = F.struct(*[folded(F.col(c)).alias(c) for c in same[:3]], "date_of_birth")
    linked = bipartite_components(known.select("user_uuid", identity.alias("identity")), "user_uuid", "identity")
    return users.select("user_uuid").dropna().distinct().join(linked, "user_uuid", "left") \
        .select("user_uuid", F.coalesce("component", "user_uuid").alias("person_id"))


def orders_by_person(persons: DataFrame, orders: DataFrame) -> DataFrame:
    """Ids, order lines and units of every person, whichever id they ordered under."""
    per_user = orders.groupBy("user_uuid").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("product_quantity").alias("units"))
    total = {c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint") for c in ("lines", "units")}
    return persons.join(per_user, "user_uuid", "left").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("user_ids"), total["lines"].alias("order_lines"), total["units"].alias("units"))
