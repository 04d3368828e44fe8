"""Worked time from clock and app punches: shifts, and days that changed after payroll closed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchflow.config import SITE_OFFSET_MINUTES
from punchflow.functions.ids import has_hr_prefix, hr_code
from punchflow.functions.times import to_local_time, ts_literal

#: A longer pause between two punches ends a shift.
SHIFT_PAUSE_HOURS = 12


def staff_punches(device_logs: DataFrame, offset_minutes: int = SITE_OFFSET_MINUTES) -> DataFrame:
    """``emp_id, local_time, created_date`` of staff punches.

    Clocks write local time; rows without a device were published by an app in stored time.
    """
    local = F.when(F.col("device_id").isNull(), to_local_time("log_date", offset_minutes)).otherwise(F.col("log_date"))
    return device_logs.where(has_hr_prefix("user_id")).select(hr_code("user_id").alias("emp_id"), local.alias("local_time"), "created_date")


def _slot(time: Column | str, hours: int) -> Column:
    """The number of the stretch of ``hours`` that a time falls in."""
    origin = ts_literal(dt.datetime(1970, 1, 1))
    return F.floor(F.timestamp_diff("MICROSECOND", origin, F.col(time)) / F.lit(hours * 3_600_000_000))


def work_shifts(punches: DataFrame, pause_hours: int = SHIFT_PAUSE_HOURS) -> DataFrame:
    """One row per shift: its employee, day, first and last punch, and number of distinct times.

    Two punches in one stretch of ``pause_hours`` are always of the same shift.  So
    each stretch is first aggregated to one row, and only those rows are put in order
    per employee: a badge shared by thousands has no more of them than any other.
    """
    slots = punches.select("emp_id", "local_time").distinct().groupBy("emp_id", _slot("local_time", pause_hours).alias("slot")).agg(
        F.min("local_time").alias("first"), F.max("local_time").alias("last"), F.count("*").alias("n"))
    in_order = Window.partitionBy("emp_id").orderBy("slot")
    pause = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first"))
    starts = F.coalesce(pause > pause_hours * 3_600_000_000, F.lit(True)).cast("int")
    numbered = slots.withColumn("starts", starts).withColumn("shift", F.sum("starts").over(in_order))
    shifts = numbered.groupBy("emp_id", "shift").agg(
        F.min("first").alias("shift_start"), F.max("last").alias("shift_end"), F.sum("n").alias("n_punches"))
    return shifts.select("emp_id", F.to_date("shift_start").alias("work_day"), "shift_start", "shift_end", "n_punches")


def payroll_corrections(punches: DataFrame, month: dt.date, closed_at: dt.datetime) -> DataFrame:
    """Employee-days of a month whose first or last punch changed after its payroll was closed.

    ``closed_first`` and ``closed_last`` are null where no punch was known at the closing.
    """
    start = dt.datetime(month.year, month.month, 1)
    end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
    known = F.when(F.col("created_date") < ts_literal(closed_at), F.col("local_time"))
    days = punches.where((F.col("local_time") >= ts_literal(start)) & (F.col("local_time") < ts_literal(end))).groupBy(
        "emp_id", F.to_date("local_time").alias("work_day")).agg(
        F.min(known).alias("closed_first"), F.max(known).alias("closed_last"),
        F.min("local_time").alias("new_first"), F.max("local_time").alias("new_last"))
    return days.where("not (closed_first <=> new_first and closed_last <=> new_last)")
