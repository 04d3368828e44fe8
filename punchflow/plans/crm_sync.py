"""Engineer in/out pairs to CRM daily rows and punches.

Resolve ids, classify each pair once, then write the same classified rows
to three sinks: the quarantine (dropped pairs with their reason), the CRM
daily table and the device shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.config import RunConfig
from punchflow.functions.times import ts_literal
from punchflow.operators.crm import (classify_pairs, current_day, pair_punches, previous_day, rejected_pairs,
                                     resolve_engineers, valid_shifted_pairs)
from punchflow.plans.common import RunReport, publish_punches
from punchflow.sinks.lake import Lake

KEPT_COLUMNS = ("employee_id", "punch_date", "in_time", "out_time", "is_mapped")


def window(pairs: DataFrame, cfg: RunConfig, mode: str) -> DataFrame:
    if mode == "previous_day":
        return previous_day(pairs, cfg.run_date)
    if mode == "current_day":
        return current_day(pairs, cfg.run_date)
    if mode == "all_days":
        return pairs
    raise ValueError(f"unknown CRM window {mode!r}")


def daily_rows(kept: DataFrame, cfg: RunConfig) -> DataFrame:
    return kept.select("employee_id", "in_time", "out_time",
                       ts_literal(cfg.run_ts).alias("created_at"), ts_literal(cfg.run_ts).alias("updated_at"))


def run(lake: Lake, pairs: DataFrame, mapping: DataFrame, cfg: RunConfig, mode: str,
        publish: bool = True) -> tuple[DataFrame, DataFrame | None, RunReport]:
    """Returns (kept shifted pairs, punches inserted into the shard, counts)."""
    classified = lake.stage(classify_pairs(resolve_engineers(window(pairs, cfg, mode), mapping)), "crm")
    lake.append("crm_rejects", rejected_pairs(classified))
    kept = valid_shifted_pairs(classified, cfg.offset_minutes).select(*KEPT_COLUMNS)
    lake.append("crm_daily", daily_rows(kept, cfg))
    inserted = publish_punches(lake, pair_punches(kept), cfg) if publish else None
    counts = classified.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason").isNotNull()).alias("bad")).first()
    return kept, inserted, RunReport(job=f"crm_{mode}", total=int(counts["n"]), skipped=int(counts["bad"]))
