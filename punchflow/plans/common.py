"""Pieces shared by the jobs: publishing punches into the device shard."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from punchflow.config import RunConfig
from punchflow.operators.incremental import shard
from punchflow.operators.punches import absent_punches, as_device_rows, max_device_log_id
from punchflow.sinks.lake import Lake


@dataclass
class RunReport:
    """Row counts a job reports: all rows it considered and those it skipped."""

    job: str
    total: int = 0
    skipped: int = 0
    extra: dict = field(default_factory=dict)


def publish_punches(lake: Lake, punches: DataFrame, cfg: RunConfig, any_shard: bool = False) -> DataFrame:
    """Append punches to the run month's shard unless (user, time) is there, or in ``any_shard``.

    New rows get device ids above the current maximum and no device or
    direction.  Returns the inserted rows (materialised, so reading them
    after the append does not re-run the existence check).
    """
    device_logs = lake.read("device_logs")
    present = device_logs if any_shard else shard(device_logs, cfg.run_year, cfg.run_month)
    absent = absent_punches(punches, present)
    # A run for a past month must not reuse an id of a later shard.
    base = max_device_log_id(device_logs)
    rows = as_device_rows(absent, base, cfg.run_ts, cfg.run_year, cfg.run_month)
    lake.append("device_logs", rows)
    return rows
