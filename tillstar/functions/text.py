"""Text repair expressions shared by the cleaners and the reports."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The text the operational sources write for a missing value.
SENTINEL = "NULL"

# A junk token: exactly ten ASCII letters or digits, the first not lower case,
# plus at most one trailing newline. Written with \z so that Java's "$" rule for
# other line terminators cannot widen the match.
JUNK_TOKEN_PATTERN = r"^[A-Z0-9][A-Za-z0-9]{9}\n?\z"

# Store code of the online shop; every other code, null included, is offline.
WEB_STORE_CODE = "WEB-1388012W"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_junk_token(c: Column | str) -> Column:
    """True when the value's text form is a junk token; null values are never junk."""
    return F.coalesce(_col(c).cast("string").rlike(JUNK_TOKEN_PATTERN), F.lit(False))


def null_if_sentinel(c: Column | str, token: str = SENTINEL) -> Column:
    """The whole-cell, case-sensitive sentinel becomes SQL NULL."""
    c = _col(c)
    return F.when(c == F.lit(token), F.lit(None).cast("string")).otherwise(c)


def clean_phone(c: Column | str) -> Column:
    """Cut from the first lower-case ``x`` of each line to the end of that line,
    then turn every dot into a hyphen. No trimming; case is kept."""
    return F.translate(F.regexp_replace(_col(c), r"x[^\n]*", ""), ".", "-")


def flatten_address(c: Column | str) -> Column:
    """Every newline becomes one space."""
    return F.translate(_col(c), "\n", " ")


def clean_card_number(c: Column | str) -> Column:
    """Remove thousands commas and nothing else; question marks stay, null stays null."""
    return F.translate(_col(c).cast("string"), ",", "")


def repair_continent(c: Column | str) -> Column:
    """Remove every occurrence of ``ee`` (a corruption prefix such as ``eeEurope``)."""
    return F.replace(_col(c), F.lit("ee"), F.lit(""))


def keep_digits(c: Column | str) -> Column:
    """Keep ASCII digits only (``J78`` -> ``78``)."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def sales_channel(store_code: Column | str, web_code: str = WEB_STORE_CODE) -> Column:
    """``Web`` for the online shop's exact code, ``Offline`` for anything else."""
    return F.when(_col(store_code) == F.lit(web_code), F.lit("Web")).otherwise(F.lit("Offline"))
