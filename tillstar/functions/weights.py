"""Product weights in kilograms."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Leading digits and dots, optional spaces, then a unit of word characters. The
# unit is at least one character, so a bare "100" reads 10 with unit "0".
SIMPLE_WEIGHT = r"^([0-9.]+)\s*(\w+)"

# An optional "count x" multipack prefix, a number, a unit and trailing dots or spaces.
EXTENDED_WEIGHT = r"(?i)^\s*(?:([0-9]+)\s*x\s*)?([0-9.]+)\s*(kg|g|ml|l|oz)[\s.]*\z"

# Kilograms per unit for the extended reader (ounce: avoirdupois ounce in kg).
UNIT_TO_KG = {"kg": "1", "g": "0.001", "ml": "0.001", "l": "1", "oz": "0.0283495"}

_NUMBER = "decimal(38,12)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weight_to_kg(c: Column | str) -> Column:
    """Lower-case ``g`` and ``ml`` divide by 1000; any other unit keeps the number.

    Rounded to 4 places; no match or an unreadable number gives null.
    """
    c = _col(c)
    matched = c.rlike(SIMPLE_WEIGHT)
    value = F.regexp_extract(c, SIMPLE_WEIGHT, 1).try_cast(_NUMBER)
    unit = F.regexp_extract(c, SIMPLE_WEIGHT, 2)
    kg = F.when(unit.isin("g", "ml"), value / F.lit(1000)).otherwise(value)
    return F.when(matched, F.round(kg, 4).cast("double"))


def weight_to_kg_extended(c: Column | str) -> Column:
    """Read multipacks (``6 x 120g``), ounces and any letter case; unknown units give null."""
    c = _col(c)
    # The three types multiply to 38 digits, so Spark keeps every place until the one rounding.
    packs = F.regexp_extract(c, EXTENDED_WEIGHT, 1)
    count = F.when(packs == "", F.lit("1")).otherwise(packs).try_cast("decimal(8,0)")
    value = F.regexp_extract(c, EXTENDED_WEIGHT, 2).try_cast("decimal(20,8)")
    unit = F.lower(F.regexp_extract(c, EXTENDED_WEIGHT, 3))
    factor = F.lit(None).cast("decimal(8,7)")
    for name, per_kg in UNIT_TO_KG.items():
        factor = F.when(unit == name, F.lit(per_kg).cast("decimal(8,7)")).otherwise(factor)
    kg = count * value * factor
    return F.when(c.rlike(EXTENDED_WEIGHT), F.round(kg, 4).cast("double"))
