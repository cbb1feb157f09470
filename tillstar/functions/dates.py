"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Date layouts the sources mix, as Spark datetime patterns (month names in English).
DATE_FORMATS = ("yyyy-M-d", "yyyy/M/d", "yyyy MMMM d", "MMMM yyyy d", "yyyy-MMMM-d", "yyyy-d-MMMM")

# A time of day that some date cells carry after the date (``1998-04-07 00:00:00``).
TRAILING_TIME = r"[ T]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?\z"

# hours:minutes:seconds with one or two digits each.
TIME_OF_DAY = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_date(c: Column | str) -> Column:
    """Parse a date written in any of ``DATE_FORMATS`` after dropping a trailing
    time. Other text and impossible dates (31 February) give null."""
    text = F.regexp_replace(_col(c), TRAILING_TIME, "")
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in DATE_FORMATS])


def parse_time_of_day(c: Column | str) -> Column:
    """``H:M:S`` within a valid day, written ``HH:mm:ss``; anything else is null."""
    c = _col(c)
    parts = [F.regexp_extract(c, TIME_OF_DAY, i).try_cast("int") for i in (1, 2, 3)]
    h, m, s = parts
    ok = c.rlike(TIME_OF_DAY) & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok, F.format_string("%02d:%02d:%02d", h, m, s))


def sale_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The calendar date of integer parts; impossible dates are null."""
    text = F.format_string("%04d-%02d-%02d", _col(year), _col(month), _col(day))
    return F.try_to_date(text, "yyyy-MM-dd")


def sale_time(year: Column | str, month: Column | str, day: Column | str,
              time_of_day: Column | str) -> Column:
    """The UTC instant of a date's parts and an ``HH:mm:ss`` time.

    Any null part, or an impossible date, gives null. The offset is written into
    the text, so the result does not depend on the session time zone.
    """
    text = F.concat(F.format_string("%04d-%02d-%02d ", _col(year), _col(month), _col(day)),
                    _col(time_of_day), F.lit("+00:00"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def timestamp_gap_seconds(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamps in seconds, with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
