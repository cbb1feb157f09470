"""Column expressions: every function maps Columns to a Column and runs inside
whole-stage code generation (no Python per row)."""

from tillstar.functions.dates import (
    normalise_date, parse_time_of_day, sale_date, sale_time, timestamp_gap_seconds,
)
from tillstar.functions.money import line_revenue, round_money, share_pct
from tillstar.functions.text import (
    JUNK_TOKEN_PATTERN, SENTINEL, WEB_STORE_CODE, clean_card_number, clean_phone,
    flatten_address, is_junk_token, keep_digits, null_if_sentinel, repair_continent,
    sales_channel,
)
from tillstar.functions.weights import weight_to_kg, weight_to_kg_extended

__all__ = [
    "JUNK_TOKEN_PATTERN", "SENTINEL", "WEB_STORE_CODE", "clean_card_number", "clean_phone",
    "flatten_address", "is_junk_token", "keep_digits", "line_revenue", "normalise_date",
    "null_if_sentinel", "parse_time_of_day", "repair_continent", "round_money", "sale_date",
    "sale_time", "sales_channel", "share_pct", "timestamp_gap_seconds", "weight_to_kg",
    "weight_to_kg_extended",
]
