"""Typed parsing of text values with built-in Spark expressions.

These helpers never raise under ANSI mode: a value that does not parse gives
NULL, which callers count or quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() understands it: the Unicode
# White_Space property plus the four ASCII information separators.
_WS = r"[\s\x1c-\x1f]"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces too)."""
    return F.regexp_replace(_col(c), rf"(?U)^{_WS}+|{_WS}+$", "")


def rstrip_ws(c) -> Column:
    """Remove trailing Unicode white space."""
    return F.regexp_replace(_col(c), rf"(?U){_WS}+$", "")


def is_blank(c) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | (F.length(strip_ws(c)) == 0)


def parse_int32(c) -> Column:
    """An optional sign and ASCII digits that fit a 32-bit int, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))


def parse_int64(c) -> Column:
    """An optional sign and ASCII digits that fit a 64-bit int, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


def fit_int32(c) -> Column:
    """An integral column narrowed to int, NULL when outside the int range."""
    c = _col(c)
    return F.when(c.between(INT_MIN, INT_MAX), c.cast("int"))


def parse_date(c) -> Column:
    """Strict yyyy-MM-dd (ASCII digits, zero padded) naming a real date, else NULL.

    ``2024-1-5``, ``None``, padded values and ``2024-02-30`` give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date"))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def seconds_since_utc_midnight(ts, day) -> Column:
    """Seconds (fractional) from ``day`` 00:00 UTC to timestamp ``ts``."""
    return (F.unix_micros(_col(ts)) - F.unix_date(_col(day)).cast("bigint") * F.lit(86_400_000_000)) / F.lit(1e6)
