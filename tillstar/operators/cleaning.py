"""Table cleaners.

Each cleaner exists in two forms built from one definition:

* ``tag_<table>(raw)`` repairs every column and adds ``reject_reason``, the
  first drop rule (in the cleaner's order) that removes the row, or null for a
  row that survives;
* ``clean_<table>(raw)`` keeps the surviving rows only.

Sharing the definition keeps the rejected-rows audit and the loads in step. A
cleaner is a single projection and filter: no shuffle and no Python per row.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tillstar.functions.dates import normalise_date, parse_time_of_day
from tillstar.functions.text import (
    clean_card_number, clean_phone, flatten_address, is_junk_token, keep_digits,
    null_if_sentinel, repair_continent,
)
from tillstar.functions.weights import weight_to_kg
from tillstar.operators.rows import any_null, drop_columns, int_text, replace_columns, trimmed
from tillstar.schemas import STORE_BODY

REASON = "reject_reason"

# Missing-value tokens of the product CSV export, besides the empty cell.
CSV_MISSING_TOKENS = ("", "NULL", "NA", "N/A", "NaN", "nan", "null")

# Columns of the order extract that the clean fact drops.
ORDER_LEFTOVER_COLUMNS = ("first_name", "last_name", "unnamed_1", "1")


def _first_reason(*rules: tuple[Column, str]) -> Column:
    """The name of the first rule whose predicate is true, else null."""
    out = F.lit(None).cast("string")
    for predicate, name in reversed(rules):
        out = F.when(F.coalesce(predicate, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def _keep(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col(REASON).isNull()).drop(REASON)


# ---------------------------------------------------------------- users
def tag_users(raw: DataFrame) -> DataFrame:
    """Null or sentinel ``user_uuid`` -> null_key; junk ``user_uuid`` -> junk.
    Dates become ``DateType``, phones and addresses are repaired."""
    uuid = null_if_sentinel(F.col("user_uuid"))
    reason = _first_reason((uuid.isNull(), "null_key"), (is_junk_token(uuid), "junk"))
    return replace_columns(raw.withColumn(REASON, reason), {
        "join_date": normalise_date("join_date"),
        "date_of_birth": normalise_date("date_of_birth"),
        "phone_number": clean_phone("phone_number"),
        "address": flatten_address("address"),
        "user_uuid": uuid,
    })


def clean_users(raw: DataFrame) -> DataFrame:
    return _keep(tag_users(raw))


# ---------------------------------------------------------------- cards
def tag_cards(raw: DataFrame) -> DataFrame:
    """Sentinel ``expiry_date`` -> null; a null anywhere -> any_null; junk
    ``expiry_date`` -> junk. Payment dates parse, card numbers lose commas."""
    sentinel_free = replace_columns(raw, {"expiry_date": null_if_sentinel("expiry_date")})
    reason = _first_reason((any_null(sentinel_free), "any_null"),
                           (is_junk_token("expiry_date"), "junk"))
    return replace_columns(sentinel_free.withColumn(REASON, reason), {
        "date_payment_confirmed": normalise_date("date_payment_confirmed"),
        "card_number": clean_card_number("card_number"),
    })


def clean_cards(raw: DataFrame) -> DataFrame:
    return _keep(tag_cards(raw))


# ---------------------------------------------------------------- stores
def current_store_records(responses: DataFrame) -> DataFrame:
    """One raw record per store id from its latest successful (200) response.

    A hash aggregate with map-side combine picks the latest body per id, so no
    sort is needed however many refreshes were landed. The body's fields come
    back as text exactly as sent; ``index`` is the body's number.
    """
    return parse_store_bodies(latest_store_responses(responses)).drop("body")


def latest_store_responses(responses: DataFrame) -> DataFrame:
    """``(store_id, fetched_at, body)`` of each store's latest successful response."""
    return successful_store_responses(responses).groupBy("store_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by("body", "fetched_at").alias("body"))


def successful_store_responses(responses: DataFrame) -> DataFrame:
    """Responses that carry a store record."""
    return responses.filter((F.col("status") == 200) & F.col("body").isNotNull())


def parse_store_bodies(responses: DataFrame) -> DataFrame:
    """Add the fields of each response's body, as text exactly as sent."""
    parsed = responses.withColumn("r", F.from_json("body", STORE_BODY))
    return parsed.select(*responses.columns, *[F.col(f"r.{f.name}").alias(f.name) for f in STORE_BODY.fields])


def tag_stores(records: DataFrame) -> DataFrame:
    """From current store records: ``latitude`` overwrites ``lat``; junk
    ``country_code`` -> junk. Text is repaired and numbers and dates are typed;
    text that does not parse is null. Columns that no store record has pass through."""
    reason = _first_reason((is_junk_token("country_code"), "junk"))
    other = [c for c in records.columns if c != "store_id" and c not in STORE_BODY.names]
    staff = keep_digits("staff_numbers")
    out = records.withColumn(REASON, reason).select(
        "store_id", "index",
        flatten_address("address").alias("address"),
        F.col("longitude").try_cast("double").alias("longitude"),
        F.col("latitude").try_cast("double").alias("latitude"),
        "locality", "store_code",
        F.when(staff != "", staff.try_cast("int")).alias("staff_numbers"),
        normalise_date("opening_date").alias("opening_date"),
        "store_type", "country_code",
        repair_continent("continent").alias("continent"),
        *other, REASON,
    )
    return out


def clean_stores(records: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    out = _keep(tag_stores(records))
    return out if keep_fetched_at else out.drop("fetched_at")


# ---------------------------------------------------------------- products
def tag_products(raw: DataFrame, missing_tokens=CSV_MISSING_TOKENS) -> DataFrame:
    """Weights convert to kg first; the first column becomes ``index``; missing
    tokens -> null; a null anywhere -> any_null; junk ``uuid`` -> junk. Dates
    parse and prices lose the pound sign and commas, then become decimal(12,2)."""
    tokens = list(missing_tokens)
    first = raw.columns[0]
    exprs = {}
    for field in raw.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name == "weight":
            exprs[field.name] = weight_to_kg(c)
        elif field.dataType.simpleString() == "string":
            exprs[field.name] = F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)
    scrubbed = replace_columns(raw, exprs).withColumnRenamed(first, "index")
    reason = _first_reason((any_null(scrubbed), "any_null"), (is_junk_token("uuid"), "junk"))
    price = F.regexp_replace(F.col("product_price"), "[£,]", "")
    return replace_columns(scrubbed.withColumn(REASON, reason), {
        "date_added": normalise_date("date_added"),
        "product_price": price.try_cast("decimal(12,2)"),
    })


def clean_products(raw: DataFrame, missing_tokens=CSV_MISSING_TOKENS) -> DataFrame:
    return _keep(tag_products(raw, missing_tokens))


# ---------------------------------------------------------------- orders
def tag_orders(raw: DataFrame) -> DataFrame:
    """Leftover name columns go; card numbers lose commas; junk ``date_uuid`` -> junk.
    Nulls, repeats and orphan keys are kept."""
    trimmed_cols = drop_columns(raw, ORDER_LEFTOVER_COLUMNS)
    reason = _first_reason((is_junk_token("date_uuid"), "junk"))
    return replace_columns(trimmed_cols.withColumn(REASON, reason),
                           {"card_number": clean_card_number("card_number")})


def clean_orders(raw: DataFrame) -> DataFrame:
    return _keep(tag_orders(raw))


# ---------------------------------------------------------------- date events
def tag_date_events(raw: DataFrame, max_year: int | None = None) -> DataFrame:
    """Sentinels -> null; a null anywhere -> any_null; a junk token anywhere ->
    junk; then month (trimmed integer 1-12), year digits, day digits, day 1-31
    and year 1900..max_year, each with its own reason. The time of day parses to
    ``HH:mm:ss`` or null (the row is kept); date parts become ints."""
    scrubbed = replace_columns(raw, {n: null_if_sentinel(F.col(f"`{n}`")) for n in raw.columns
                                     if raw.schema[n].dataType.simpleString() == "string"})
    month = int_text(trimmed(F.col("month")))
    year_digits = F.col("year").rlike(r"^[0-9]+\z")
    day_digits = F.col("day").rlike(r"^[0-9]+\z")
    day = int_text(F.col("day"))
    year = int_text(F.col("year"))
    hi = F.lit(max_year) if max_year is not None else F.year(F.current_date())
    junk = reduce(operator.or_, [is_junk_token(F.col(f"`{n}`")) for n in raw.columns
                                 if raw.schema[n].dataType.simpleString() == "string"])
    reason = _first_reason(
        (any_null(scrubbed), "any_null"),
        (junk, "junk"),
        (~F.coalesce(month.between(1, 12), F.lit(False)), "bad_month"),
        (~year_digits, "bad_year_digits"),
        (~day_digits, "bad_day_digits"),
        (~F.coalesce(day.between(1, 31), F.lit(False)), "bad_day_range"),
        (~F.coalesce(year.between(F.lit(1900), hi), F.lit(False)), "bad_year_range"),
    )
    return replace_columns(scrubbed.withColumn(REASON, reason), {
        "timestamp": parse_time_of_day("timestamp"),
        "month": month,
        "year": year,
        "day": day,
    })


def clean_date_events(raw: DataFrame, max_year: int | None = None) -> DataFrame:
    return _keep(tag_date_events(raw, max_year))
