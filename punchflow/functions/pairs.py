"""First-in / last-out rule of the field-sales timeline and pair filling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from punchflow.config import DAY_END_ACTIVITY, DAY_START_ACTIVITY
from punchflow.functions.times import date_midnight


def in_candidate(activity: Column, in_time: Column, out_time: Column, punch_date: Column,
                 day_end: str = DAY_END_ACTIVITY) -> Column:
    """Time an activity offers as the day's first-in.

    A day-end marker counts as its out time; otherwise the in time, then the
    out time, whichever lies strictly after the day's midnight.  The first
    matching branch wins even when its value is null.
    """
    midnight = date_midnight(punch_date)
    return (
        F.when(activity == F.lit(day_end), out_time)
        .when(in_time > midnight, in_time)
        .when(out_time > midnight, out_time)
    )


def out_candidate(activity: Column, in_time: Column, out_time: Column, punch_date: Column,
                  day_start: str = DAY_START_ACTIVITY) -> Column:
    """Time an activity offers as the day's last-out (mirror of ``in_candidate``)."""
    midnight = date_midnight(punch_date)
    return (
        F.when(activity == F.lit(day_start), in_time)
        .when(out_time > midnight, out_time)
        .when(in_time > midnight, in_time)
    )


def fill_in(first_in: Column, last_out: Column, fallback: Column | None = None) -> Column:
    """In side of a pair, filled from the out side (and the fallback when given)."""
    return F.coalesce(first_in, last_out) if fallback is None else F.coalesce(first_in, last_out, fallback)


def fill_out(first_in: Column, last_out: Column, fallback: Column | None = None) -> Column:
    """Out side of a pair, filled from the in side (and the fallback when given)."""
    return F.coalesce(last_out, first_in) if fallback is None else F.coalesce(last_out, first_in, fallback)
