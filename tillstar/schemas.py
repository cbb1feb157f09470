"""Raw and typed schemas of the retail star schema.

Raw schemas declare every text column as a string, so dirty values and long
card numbers survive the read. Typed schemas are the warehouse contract that
each load conforms to before it writes.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, DT, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.DateType(), T.TimestampType()
PRICE = T.DecimalType(12, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# ---- raw landed tables (as the extract jobs receive them) ----
RAW_USERS = _struct(("index", L), ("first_name", S), ("last_name", S), ("date_of_birth", S),
                    ("company", S), ("email_address", S), ("address", S), ("country", S),
                    ("country_code", S), ("phone_number", S), ("join_date", S), ("user_uuid", S))
RAW_CARDS = _struct(("card_number", S), ("expiry_date", S), ("card_provider", S),
                    ("date_payment_confirmed", S), ("source_file", S), ("page_number", I))
RAW_STORE_RESPONSES = _struct(("store_id", L), ("status", I), ("fetched_at", TS), ("body", S))
RAW_STORE_COUNTS = _struct(("first_store_id", L), ("status", I), ("fetched_at", TS), ("body", S))
RAW_PRODUCTS = _struct(("_c0", L), ("product_name", S), ("product_price", S), ("weight", S),
                       ("category", S), ("EAN", S), ("date_added", S), ("uuid", S),
                       ("removed", S), ("product_code", S))
RAW_ORDERS = _struct(("level_0", L), ("index", L), ("date_uuid", S), ("first_name", S),
                     ("last_name", S), ("user_uuid", S), ("card_number", S), ("store_code", S),
                     ("product_code", S), ("unnamed_1", D), ("product_quantity", I))
RAW_DATE_EVENTS = _struct(("timestamp", S), ("month", S), ("year", S), ("day", S),
                          ("time_period", S), ("date_uuid", S))

# Fields of a successful store API body, in the order the API sends them.
STORE_BODY = _struct(("index", L), ("address", S), ("longitude", S), ("lat", S), ("locality", S),
                     ("store_code", S), ("staff_numbers", S), ("opening_date", S),
                     ("store_type", S), ("latitude", S), ("country_code", S), ("continent", S))

# ---- typed warehouse tables ----
DIM_USERS = _struct(("index", L), ("first_name", S), ("last_name", S), ("date_of_birth", DT),
                    ("company", S), ("email_address", S), ("address", S), ("country", S),
                    ("country_code", S), ("phone_number", S), ("join_date", DT), ("user_uuid", S))
DIM_CARDS = _struct(("card_number", S), ("expiry_date", S), ("card_provider", S),
                    ("date_payment_confirmed", DT), ("source_file", S), ("page_number", I))
DIM_STORES = _struct(("store_id", L), ("index", L), ("address", S), ("longitude", D),
                     ("latitude", D), ("locality", S), ("store_code", S), ("staff_numbers", I),
                     ("opening_date", DT), ("store_type", S), ("country_code", S), ("continent", S))
DIM_PRODUCTS = _struct(("index", L), ("product_name", S), ("product_price", PRICE), ("weight", D),
                       ("category", S), ("EAN", S), ("date_added", DT), ("uuid", S),
                       ("removed", S), ("product_code", S))
FACT_ORDERS = _struct(("level_0", L), ("index", L), ("date_uuid", S), ("user_uuid", S),
                      ("card_number", S), ("store_code", S), ("product_code", S),
                      ("product_quantity", I))
DIM_DATE_EVENTS = _struct(("timestamp", S), ("month", I), ("year", I), ("day", I),
                          ("time_period", S), ("date_uuid", S))

# Raw landed table name -> raw schema.
RAW_TABLES = {
    "legacy_users": RAW_USERS,
    "card_details": RAW_CARDS,
    "store_responses": RAW_STORE_RESPONSES,
    "store_counts": RAW_STORE_COUNTS,
    "product_catalog": RAW_PRODUCTS,
    "orders_table": RAW_ORDERS,
    "date_times": RAW_DATE_EVENTS,
}

# Warehouse table name -> (typed schema, natural key or None for the fact).
WAREHOUSE_TABLES = {
    "dim_users_table": (DIM_USERS, "user_uuid"),
    "dim_card_details": (DIM_CARDS, "card_number"),
    "dim_store_details": (DIM_STORES, "store_code"),
    "dim_products": (DIM_PRODUCTS, "product_code"),
    "orders_table": (FACT_ORDERS, None),
    "dim_date_times": (DIM_DATE_EVENTS, "date_uuid"),
}
