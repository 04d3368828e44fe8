"""Incremental reads: monthly shard, high-water mark, page, export cursor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.config import HR_CODE_PREFIXES, HR_EXPORT_CURSOR, IMPORT_PAGE_SIZE
from punchflow.functions.ids import has_hr_prefix, id_as_number
from punchflow.functions.times import ts_literal
from punchflow.operators.sequence import number_rows

# Ranges that ids are counted by in one pass of the search for a page's end.
ID_RANGES = 1000

DEVICE_COLUMNS = ("device_log_id", "device_id", "user_id", "log_date", "log_type", "created_date")


def shard(device_logs: DataFrame, year: int, month: int) -> DataFrame:
    """Rows of one monthly shard (a partition filter on a partitioned table)."""
    return device_logs.where((F.col("shard_year") == F.lit(year)) & (F.col("shard_month") == F.lit(month)))


def high_water_mark(punch_log: DataFrame, month_start: dt.date) -> DataFrame:
    """One row: largest numeric source id of punches dated after the month start.

    A punch at exactly midnight on the 1st does not count; no value gives 0.
    """
    start = ts_literal(dt.datetime.combine(month_start, dt.time()))
    return (punch_log.where(F.col("log_date") > start)
            .agg(F.coalesce(F.max(id_as_number("source_log_id")), F.lit(0).cast("bigint")).alias("mark"))
            .select(F.lit(month_start).alias("month_start"), "mark"))


def mark_value(punch_log: DataFrame, month_start: dt.date) -> int:
    """The mark as a driver-side scalar, to be pushed back in as a literal."""
    return int(high_water_mark(punch_log, month_start).first()["mark"])


def page_end(rows: DataFrame, n: int, id_col: str = "device_log_id") -> int | None:
    """The id at which the ``n`` smallest ids end; None if there are no more than ``n`` rows.

    Ids are counted by ranges, and the range that holds the end is divided again until
    it is a single id.  Only the counts of one division reach the driver at a time.
    """
    bounds = rows.agg(F.min(id_col).alias("low"), F.max(id_col).alias("high"), F.count(id_col).alias("n")).first()
    if bounds["n"] <= n:
        return None
    low, high, before = bounds["low"], bounds["high"], 0
    while low < high:
        width = (high - low) // ID_RANGES + 1
        part = F.expr(f"({id_col} - {low}L) div {width}").alias("part")
        counts = rows.where(F.col(id_col).between(low, high)).groupBy(part).count().collect()
        for row in sorted(counts):
            if before + row["count"] >= n:
                break
            before += row["count"]
        low, high = low + row["part"] * width, min(high, low + (row["part"] + 1) * width - 1)
    return low


def page_above(rows: DataFrame, mark: int, page_size: int | None = IMPORT_PAGE_SIZE,
               id_col: str = "device_log_id") -> DataFrame:
    """The ``page_size`` smallest ids above the mark.

    ``page_size`` None reads every row above the mark, unordered.
    """
    above = rows.where(F.col(id_col) > F.lit(mark))
    return above if page_size is None else smallest_ids(above, page_size, id_col)


def smallest_ids(rows: DataFrame, n: int, id_col: str = "device_log_id") -> DataFrame:
    """The ``n`` rows with the smallest ids.

    Rows beyond the page's end are filtered out where they are read, so that no task
    gets more than the page (and rows that share its last id), however many tasks read.
    """
    end = page_end(rows, n, id_col)
    within = rows if end is None else rows.where(F.col(id_col) <= F.lit(end))
    return within.orderBy(id_col).limit(n)


def numbered_page(page: DataFrame, id_col: str = "device_log_id") -> DataFrame:
    """Page rows with their 1-based position."""
    return number_rows(page, [id_col], "position").withColumn("position", F.col("position").cast("int"))


def cursor_value(cursors: DataFrame, name: str = HR_EXPORT_CURSOR) -> DataFrame:
    """One row: the named cursor's value, the largest if repeated, else 0."""
    return (cursors.where(F.col("name") == F.lit(name))
            .agg(F.coalesce(F.max("value"), F.lit(0).cast("bigint")).alias("value"))
            .select(F.lit(name).alias("name"), "value"))


def read_cursor(cursors: DataFrame, name: str = HR_EXPORT_CURSOR) -> int:
    return int(cursor_value(cursors, name).first()["value"])


def eligible_for_hr(punch_log: DataFrame, prefixes=HR_CODE_PREFIXES) -> DataFrame:
    return punch_log.where(has_hr_prefix("user_id", prefixes))


def backlog(punch_log: DataFrame, cursor: int, prefixes=HR_CODE_PREFIXES) -> DataFrame:
    """Punches past the cursor that HR receives; the id bound reaches the scan."""
    return eligible_for_hr(punch_log.where(F.col("log_id") > F.lit(cursor)), prefixes)


def numbered_backlog(rows: DataFrame) -> DataFrame:
    """Backlog rows with their export sequence (no page limit, so no global window)."""
    return number_rows(rows, ["log_id"], "export_seq")
