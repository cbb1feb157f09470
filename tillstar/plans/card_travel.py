"""Payment cards used in two places at about the same time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from tillstar.functions.dates import timestamp_gap_seconds
from tillstar.operators.geo import EARTH_RADIUS_KM, haversine_km
from tillstar.operators.joins import join_orders_dates, with_sale_time
from tillstar.plans.quality import located_stores
from tillstar.plans.warehouse import Warehouse


def cards_in_two_places(w: Warehouse, max_kmh: float = 900.0) -> DataFrame:
    """Pairs of uses of one card at stores that nobody can travel between in the time.

    A use is a distinct card number, sale time and store; lines without one of these, and
    stores without valid coordinates, are left out. No two stores are further apart than
    half the Earth's circumference, so only uses within the time that this takes at
    ``max_kmh`` can form a pair. Time is cut into spans of that length, and each use meets
    those of its own and the next span, so a card's history is never compared as a whole.
    """
    stores = located_stores(w).distinct()
    first_stores, second_stores = (stores.select(*(F.col(c).alias(f"{name}_{c}") for c in stores.columns)) for name in ("first", "second"))
    lines = w.orders.select("card_number", "store_code", "date_uuid").dropna().join(stores, "store_code", "left_semi")
    # Both sides of a pair read these uses, so they are stored once. Null times leave after that; before it,
    # Spark would test them in the scan of the events and so repeat there the cleaning of every date part.
    uses = with_sale_time(join_orders_dates(lines, w.date_events)) \
        .select("card_number", "sale_time", "store_code").distinct().checkpoint().filter("sale_time IS NOT NULL")

    longest = math.ceil(math.pi * EARTH_RADIUS_KM / max_kmh * 3600) + 1
    span = F.floor(F.unix_seconds("sale_time") / longest)
    # Uses are shuffled with their store's code only; its id and place join where fewer rows are left to move.
    first, second = (uses.select("card_number", spans.alias("span"), F.col("sale_time").alias(f"{name}_time"), F.col("store_code").alias(f"{name}_store_code"))
                     for name, spans in (("first", F.explode(F.array(span, span + 1))), ("second", span)))
    second = second.join(second_stores, "second_store_code")
    met = first.join(second, ["card_number", "span"]).filter("first_time <= second_time AND first_store_code != second_store_code") \
        .join(first_stores, "first_store_code") \
        .filter("struct(first_time, first_store_id) < struct(second_time, second_store_id)")
    distance = haversine_km(*(F.col(f"{name}_{c}") for name in ("first", "second") for c in ("latitude", "longitude")))
    hours = timestamp_gap_seconds("second_time", "first_time") / 3600
    return met.withColumn("distance_km", distance).withColumn("hours_apart", hours) \
        .filter(F.col("distance_km") > max_kmh * F.col("hours_apart")) \
        .select("card_number", "first_time", "first_store_id", "second_time", "second_store_id", "distance_km", "hours_apart")
