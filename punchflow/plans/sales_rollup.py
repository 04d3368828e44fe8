"""Stored field activities to daily pairs, and on to punches.

The rollup is computed once and written to both sinks: the sales daily
table (pairs filled from the other side or the run time) and the device
shard (pairs filled from the other side only; a pair with no time publishes
nothing).  Times are already stored time, so nothing is shifted here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.config import RunConfig
from punchflow.functions.times import ts_literal
from punchflow.operators.rollup import day_window, filled_pairs, filled_pairs_or_drop, resolved_rollup
from punchflow.plans.common import RunReport, publish_punches
from punchflow.sinks.lake import Lake

PAIR_COLUMNS = ("employee_id", "punch_date", "day_start_type", "in_time", "out_time", "is_imputed", "is_mapped")


def daily_rows(pairs: DataFrame, cfg: RunConfig) -> DataFrame:
    """Pairs in the sales daily table's shape, with audit times."""
    return pairs.select("employee_id", "in_time", "out_time",
                        ts_literal(cfg.run_ts).alias("created_at"), ts_literal(cfg.run_ts).alias("updated_at"))


def rollup_punches(rollup: DataFrame) -> DataFrame:
    """Distinct (employee, time) punches of the filled pairs, no direction."""
    filled = filled_pairs_or_drop(rollup)
    punches = filled.select(F.col("employee_id").alias("user_id"),
                            F.explode(F.array("in_time", "out_time")).alias("log_date"))
    return punches.where(F.col("user_id").isNotNull() & F.col("log_date").isNotNull()).dropDuplicates(
        ["user_id", "log_date"])


def run(lake: Lake, tasks: DataFrame, mapping: DataFrame, cfg: RunConfig, mode: str,
        publish: bool = True) -> tuple[DataFrame, DataFrame | None, RunReport]:
    """Roll up the window, append the pairs, publish the punches.

    Returns (pairs written to sales_daily, punches inserted into the shard).
    """
    rollup = lake.stage(resolved_rollup(day_window(tasks, cfg.run_date, mode), mapping), "rollup")
    pairs = filled_pairs(rollup, cfg.run_ts).select(*PAIR_COLUMNS)
    lake.append("sales_daily", daily_rows(pairs, cfg))
    inserted = publish_punches(lake, rollup_punches(rollup), cfg) if publish else None
    n = rollup.count()
    return pairs, inserted, RunReport(job=f"sales_rollup_{mode}", total=n, skipped=0)
