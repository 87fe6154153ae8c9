"""Column expressions used across the warehouse.

All calendar logic here is pinned to UTC through ``unix_micros`` arithmetic, so
the results do not depend on ``spark.sql.session.timeZone``: a play at
2024-01-31 23:30 UTC belongs to January whatever zone the session uses.
Every helper returns a plain ``Column`` and stays inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Whole-string match of one or more ASCII digits. ``\A`` and ``\z`` are used
# because Java's ``$`` also matches before a trailing newline.
DIGITS_PATTERN = r"\A[0-9]+\z"

# 8-4-4-4-12 hexadecimal UUID text, any case.
UUID_PATTERN = r"\A[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"

# A trailing zone designator: Z, +hh, +hhmm or +hh:mm.
ZONE_SUFFIX_PATTERN = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)\z"

# A date without a time; its last part could pass for a zone designator.
DATE_PATTERN = r"\A\s*[0-9]{4}(-[0-9]{1,2}){0,2}\s*\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def all_digits(col: str | Column) -> Column:
    """True when the text is non-NULL and consists only of ASCII digits."""
    c = _c(col)
    return c.isNotNull() & c.rlike(DIGITS_PATTERN)


def present_text(col: str | Column) -> Column:
    """True when the text is neither NULL nor empty (a string of spaces is present)."""
    c = _c(col)
    return c.isNotNull() & (c != F.lit(""))


def parse_instant(col: str | Column) -> Column:
    """Instant denoted by timestamp text; offsets are honoured, zone-less text is UTC, a date alone its midnight.

    Uncastable text becomes NULL (callers decide whether that is an error).
    """
    c = _c(col)
    # A zone designator has at most six characters, and a date alone no colon: most texts are told apart without a search.
    zoned = F.when(F.substring(c, -6, 6).rlike(ZONE_SUFFIX_PATTERN), c).otherwise(F.concat(c, F.lit("Z")))
    date_alone = ~F.contains(c, F.lit(":")) & c.rlike(DATE_PATTERN)
    return F.when(date_alone, utc_midnight(c.try_cast("date"))).otherwise(zoned.try_cast("timestamp"))


def utc_date(col: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / MICROS_PER_DAY).cast("int"))


def utc_midnight(date_col: str | Column) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(_c(date_col)).cast("long") * F.lit(MICROS_PER_DAY))


def date_key(col: str | Column) -> Column:
    """UTC date of an instant as the integer yyyymmdd."""
    d = utc_date(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key_of_date(date_col: str | Column) -> Column:
    d = _c(date_col)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_key(col: str | Column) -> Column:
    """UTC year and month of an instant as the integer yyyymm."""
    return month_key_of_date(utc_date(col))


def week_start_utc(col: str | Column) -> Column:
    """Monday 00:00 UTC of the ISO week holding the instant, as a timestamp."""
    d = utc_date(col)
    # dayofweek: Sunday=1 .. Saturday=7; days since Monday = (dayofweek + 5) % 7
    monday = F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))
    return utc_midnight(monday)


def minutes_from_ms(col: str | Column) -> Column:
    """Milliseconds as minutes rounded half up to two decimals, in exact decimal arithmetic.

    299 ms is 0.00, 300 ms is 0.01, 60300 ms is 1.01.
    """
    exact = _c(col).cast("decimal(20,0)") / F.lit(60000).cast("decimal(20,0)")
    return F.round(exact, 2).cast("decimal(10,2)")


def half_open(col: str | Column, start=None, end=None) -> Column:
    """``start <= col < end``; a missing bound leaves that side open."""
    c = _c(col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(to_instant(start)))
    if end is not None:
        cond = cond & (c < F.lit(to_instant(end)))
    return cond


def to_instant(value) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime, date or ISO text (UTC if no zone)."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def month_keys_between(start, end) -> list[int] | None:
    """The yyyymm keys a half-open window ``[start, end)`` touches; None if a side is open."""
    if start is None or end is None:
        return None
    s, e = to_instant(start).astimezone(dt.timezone.utc), to_instant(end).astimezone(dt.timezone.utc)
    if e <= s:
        return []
    last = e - dt.timedelta(microseconds=1)
    keys, y, m = [], s.year, s.month
    while (y, m) <= (last.year, last.month):
        keys.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return keys
