"""Timestamp cleaning: zone shift, the two text layouts, calendar parts.

All times are ``timestamp_ntz``.  Parsing is a regular-expression guard
followed by ``try_cast``: the cast alone would accept a bare date or drop a
zone suffix, and a plain ``cast`` throws under ANSI mode.  Everything stays
a JVM expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from punchflow.config import SITE_OFFSET_MINUTES

# Timeline activity time: yyyy-MM-ddTHH:mm:ss with an optional fraction.
TIMELINE_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
# Any timeline time text containing this marker stands for "no time".
TIMELINE_MISSING_MARK = "0001-01-01T00:00:00"

# Engineer pair time: yyyy-MM-dd HH:mm:ss with an optional fraction.
STRICT_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
# The zero time of the engineer feed, which stands for "no time".
STRICT_ZERO_TIME = "0001-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def offset_interval(offset_minutes: int = SITE_OFFSET_MINUTES) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(offset_minutes))


def to_stored_time(local: Column | str, offset_minutes: int = SITE_OFFSET_MINUTES) -> Column:
    """Site wall-clock time to stored time: subtract the fixed site offset."""
    return _col(local) - offset_interval(offset_minutes)


def to_local_time(stored: Column | str, offset_minutes: int = SITE_OFFSET_MINUTES) -> Column:
    """Stored time back to the site wall clock."""
    return _col(stored) + offset_interval(offset_minutes)


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal.

    It goes through text, as ``lit`` of a datetime reads it in the Python
    process's time zone, which need not be the session's.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_midnight(day: Column | str) -> Column:
    """Midnight at the start of a ``date`` as ``timestamp_ntz``."""
    return _col(day).cast("timestamp_ntz")


def parse_timeline_time(text: Column | str) -> Column:
    """Value of a valid timeline time text, truncated to microseconds; else null."""
    t = _col(text)
    return F.when(
        t.rlike(TIMELINE_TIME_PATTERN) & ~t.contains(TIMELINE_MISSING_MARK),
        t.try_cast("timestamp_ntz"),
    )


def timeline_time_status(text: Column | str) -> Column:
    """'null' for JSON null, 'missing' for the zero marker, 'valid' or 'invalid'."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(t.contains(TIMELINE_MISSING_MARK), F.lit("missing"))
        .when(t.rlike(TIMELINE_TIME_PATTERN) & t.try_cast("timestamp_ntz").isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def timeline_time_is_bad(text: Column | str) -> Column:
    """True when a timeline time text makes its whole document unusable."""
    return timeline_time_status(text) == F.lit("invalid")


def parse_strict_time(text: Column | str) -> Column:
    """Value of an engineer time text in the strict layout (zero time included)."""
    t = _col(text)
    return F.when(t.rlike(STRICT_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def is_zero_time(text: Column | str) -> Column:
    """The strict layout's zero time, with or without a fraction."""
    t = _col(text)
    return t.rlike(STRICT_TIME_PATTERN) & t.startswith(STRICT_ZERO_TIME)


def strict_time_status(text: Column | str) -> Column:
    """'valid', 'zero' or 'invalid' for an engineer time text."""
    t = _col(text)
    parsed = parse_strict_time(t)
    return (
        F.when(parsed.isNull(), F.lit("invalid"))
        .when(is_zero_time(t), F.lit("zero"))
        .otherwise(F.lit("valid"))
    )


def day_parts(day: Column | str) -> dict[str, Column]:
    """Zero-padded day and month text, four-digit year text and month start."""
    d = _col(day)
    return {
        "dd": F.date_format(d, "dd"),
        "mm": F.date_format(d, "MM"),
        "yyyy": F.lpad(F.year(d).cast("string"), 4, "0"),
        "month_start": F.trunc(d, "month"),
    }


def relative_days(day: Column | str, n_days: int = 3) -> dict[str, Column]:
    """The day and the days before it as yyyy-MM-dd text: d0, d1, ..."""
    d = _col(day)
    return {f"d{n}": F.date_format(F.date_sub(d, n), "yyyy-MM-dd") for n in range(n_days)}
