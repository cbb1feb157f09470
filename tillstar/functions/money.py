"""Money arithmetic, exact in decimal."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MONEY = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times price as decimal(23,2), exact."""
    return _col(quantity).cast("decimal(10,0)") * _col(price)


def round_money(c: Column | str) -> Column:
    """Round half away from zero to 2 places, as decimal(38,2)."""
    return F.round(_col(c), 2).cast(MONEY)


def rounded_ratio(part: Column | str, total: Column | str, times: int = 1) -> Column:
    """times * part / total, rounded half away from zero to 2 places once; null on a zero total.

    Decimal division keeps few places, so rounding its result would round
    twice. The hundredths are counted by whole-number division instead.
    """
    part, total = _col(part), _col(total)
    whole = F.nullif(F.abs(total), F.lit(0))
    hundredths = F.call_function("div", F.abs(part) * (200 * times) + whole, whole * 2).cast("decimal(20,0)")
    signed = F.when((part < 0) != (total < 0), -hundredths).otherwise(hundredths)
    return (signed * F.lit("0.01").cast("decimal(2,2)")).cast(MONEY)


def share_pct(part: Column | str, total: Column | str) -> Column:
    """100 * part / total from unrounded sums, rounded to 2 places; null on a zero total."""
    return rounded_ratio(part, total, 100)
