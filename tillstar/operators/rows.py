"""Row-level projections and filters.

Each operator is a pure ``DataFrame -> DataFrame`` function meant for
``DataFrame.transform``; none shuffles, so a chain of them stays one stage.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from tillstar.functions.text import SENTINEL, is_junk_token, null_if_sentinel


def replace_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace named columns in place, keeping column order; others pass through."""
    return df.select(*[exprs[name].alias(name) if name in exprs else F.col(f"`{name}`")
                       for name in df.columns])


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def null_sentinels(df: DataFrame, cols: Iterable[str] | None = None,
                   tokens: Iterable[str] = (SENTINEL,)) -> DataFrame:
    """Cells equal to a sentinel token (whole cell, case-sensitive) become null."""
    targets = set(cols) if cols is not None else set(_string_columns(df))
    tokens = list(tokens)

    def scrub(name: str) -> Column:
        c = F.col(f"`{name}`")
        return F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)

    return replace_columns(df, {n: scrub(n) for n in df.columns if n in targets})


def drop_null_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows that are null in any of the named columns."""
    return df.na.drop(how="any", subset=list(cols))


def any_null(df: DataFrame) -> Column:
    """True when any column of the row is null (or a floating-point NaN)."""
    checks = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            checks.append(c.isNull() | F.isnan(c))
        else:
            checks.append(c.isNull())
    return reduce(operator.or_, checks)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null (or NaN) in any column."""
    return df.na.drop(how="any")


def any_junk(df: DataFrame) -> Column:
    """True when any cell, as text, is a junk token."""
    return reduce(operator.or_, [is_junk_token(F.col(f"`{n}`")) for n in df.columns])


def drop_junk_by_column(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose probe column is a junk token; nulls are kept."""
    return df.filter(~is_junk_token(F.col(f"`{col}`")))


def drop_junk_any_column(df: DataFrame) -> DataFrame:
    """Drop rows in which any cell, as text, is a junk token."""
    return df.filter(~any_junk(df))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns, ignoring absent ones."""
    return df.drop(*cols)


def consolidate_columns(df: DataFrame, stale: str, good: str) -> DataFrame:
    """Overwrite ``stale`` with ``good``'s values, drop ``good`` and give the
    result ``good``'s name in ``stale``'s position."""
    out = []
    for name in df.columns:
        if name == good:
            continue
        out.append(F.col(f"`{good}`").alias(good) if name == stale else F.col(f"`{name}`"))
    return df.select(*out)


def rename_by_position(df: DataFrame, position: int, name: str) -> DataFrame:
    """Give the column at ``position`` a new name."""
    names = list(df.columns)
    names[position] = name
    return df.toDF(*names)


def trimmed(c: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def int_text(c: Column) -> Column:
    """An optionally signed run of ASCII digits as int; anything else is null."""
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))


def filter_int_in_set(df: DataFrame, col: str, values: Iterable[int]) -> DataFrame:
    """Keep rows whose trimmed value is an integer in ``values``."""
    return df.filter(F.coalesce(int_text(trimmed(F.col(col))).isin(list(values)), F.lit(False)))


def filter_numeric_text(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose value is ASCII digits only (no trimming)."""
    return df.filter(F.coalesce(F.col(col).rlike(r"^[0-9]+\z"), F.lit(False)))


def filter_int_range(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """Keep rows whose integer value lies in [lo, hi]."""
    return df.filter(F.coalesce(int_text(F.col(col)).between(lo, hi), F.lit(False)))


def filter_plausible_year(df: DataFrame, col: str, max_year: int | None = None) -> DataFrame:
    """Keep years from 1900 to ``max_year`` (default: the current year)."""
    hi = F.lit(max_year) if max_year is not None else F.year(F.current_date())
    return df.filter(F.coalesce(int_text(F.col(col)).between(F.lit(1900), hi), F.lit(False)))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose column equals ``value`` exactly (pushed to the scan when possible)."""
    return df.filter(F.col(col) == F.lit(value))


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates and filling missing columns with null."""
    frames = list(frames)
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


__all__ = [
    "any_junk", "any_null", "consolidate_columns", "drop_columns", "drop_incomplete_rows",
    "drop_junk_any_column", "drop_junk_by_column", "drop_null_keys", "filter_equals",
    "filter_int_in_set", "filter_int_range", "filter_numeric_text", "filter_plausible_year",
    "int_text", "null_if_sentinel", "null_sentinels", "rename_by_position", "replace_columns",
    "trimmed", "union_by_name",
]
