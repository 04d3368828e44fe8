"""Field-sales rollup: first-in and last-out per employee, day and day-start type.

The rollup is one hash aggregate with map-side partial ``min``/``max``, so a
hot employee never concentrates raw rows in one task; the mapping join runs
on the (much smaller) aggregated groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.functions.pairs import fill_in, fill_out, in_candidate, out_candidate
from punchflow.functions.times import ts_literal
from punchflow.operators.sequence import number_rows
from punchflow.operators.resolve import mapped_only, resolve_ids, unmapped_only

GROUP_KEYS = ("day_start_type", "punch_date", "user_erp_id")


def day_window(tasks: DataFrame, run_date: dt.date, mode: str = "yesterday") -> DataFrame:
    """Stored activities of the run's window; both windows have no upper bound.

    'today' keeps punch_date >= D, 'yesterday' keeps punch_date >= D - 1.
    """
    if mode == "today":
        lower = run_date
    elif mode == "yesterday":
        lower = run_date - dt.timedelta(days=1)
    else:
        raise ValueError(f"unknown rollup window {mode!r}; expected 'today' or 'yesterday'")
    return tasks.where(F.col("punch_date") >= F.lit(lower))


def with_candidates(tasks: DataFrame) -> DataFrame:
    args = (F.col("activity_type"), F.col("in_time"), F.col("out_time"), F.col("punch_date"))
    return tasks.withColumns({"in_candidate": in_candidate(*args), "out_candidate": out_candidate(*args)})


def first_in_last_out(tasks: DataFrame) -> DataFrame:
    """min of the in candidates and max of the out candidates per group."""
    args = (F.col("activity_type"), F.col("in_time"), F.col("out_time"), F.col("punch_date"))
    return tasks.groupBy(*GROUP_KEYS).agg(
        F.min(in_candidate(*args)).alias("first_in"),
        F.max(out_candidate(*args)).alias("last_out"),
    )


def resolved_rollup(tasks: DataFrame, mapping: DataFrame) -> DataFrame:
    """Mapped and unmapped groups together, labelled with the employee code."""
    groups = first_in_last_out(tasks)
    return resolve_ids(groups, "user_erp_id", mapping, "sales_id", one_code_per_key=True).select(
        "employee_id", "user_erp_id", "punch_date", "day_start_type", "first_in", "last_out", "is_mapped")


def mapped_rollup(tasks: DataFrame, mapping: DataFrame) -> DataFrame:
    groups = first_in_last_out(tasks)
    return mapped_only(groups, "user_erp_id", mapping, "sales_id", one_code_per_key=True).select(
        "employee_id", "user_erp_id", "punch_date", "day_start_type", "first_in", "last_out")


def unmapped_rollup(tasks: DataFrame, mapping: DataFrame) -> DataFrame:
    groups = first_in_last_out(tasks)
    return unmapped_only(groups, "user_erp_id", mapping, "sales_id").select(
        F.col("user_erp_id").alias("employee_id"), "user_erp_id", "punch_date", "day_start_type",
        "first_in", "last_out")


def filled_pairs(rollup: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Each side filled from the other; pairs with no time get the run time."""
    fallback = ts_literal(run_ts)
    fi, lo = F.col("first_in"), F.col("last_out")
    return rollup.withColumns({
        "in_time": fill_in(fi, lo, fallback),
        "out_time": fill_out(fi, lo, fallback),
        "is_imputed": fi.isNull() & lo.isNull(),
    })


def filled_pairs_or_drop(rollup: DataFrame) -> DataFrame:
    """Each side filled from the other; pairs with no time at all are dropped."""
    fi, lo = F.col("first_in"), F.col("last_out")
    return (rollup.where(fi.isNotNull() | lo.isNotNull())
            .withColumns({"in_time": fill_in(fi, lo), "out_time": fill_out(fi, lo)}))


def report_order(tasks: DataFrame) -> DataFrame:
    """Distinct groups numbered by day-start type, user (code point order), day.

    The groups are reduced to distinct keys first (a partial aggregate), then
    numbered with a range-partitioned sequence rather than one global window.
    """
    keys = tasks.select("day_start_type", "user_erp_id", "punch_date").distinct()
    numbered = number_rows(keys, ["day_start_type", "user_erp_id", "punch_date"], "position")
    return numbered.select("position", "day_start_type", "user_erp_id", "punch_date")
