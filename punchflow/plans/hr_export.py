"""Punch log to the HR outbox, then the cursor.

Order matters for crash safety: rows are appended first, skipping ids the
outbox already holds, and the cursor is committed only afterwards.  A crash
in between replays the same backlog on restart; the id check makes the
replay append nothing twice, and the cursor then moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.config import RunConfig
from punchflow.operators.incremental import backlog, eligible_for_hr, read_cursor
from punchflow.operators.outbox import committed_cursors, not_yet_sent, outbox_rows
from punchflow.plans.common import RunReport
from punchflow.sinks.lake import Lake


def append_to_outbox(lake: Lake, eligible: DataFrame, cfg: RunConfig, above: int | None) -> DataFrame:
    """Append eligible punches not yet sent; returns the appended rows."""
    rows = not_yet_sent(outbox_rows(eligible, cfg.run_ts, cfg.hr_code_length), lake.read("hr_outbox"), above)
    staged = lake.stage(rows, "outbox")
    lake.append("hr_outbox", staged)
    return staged


def commit_cursor(lake: Lake, new_value: int | None, cfg: RunConfig) -> None:
    """Upsert the cursor row; with nothing exported the table is left as is."""
    if new_value is None:
        return
    cursors = lake.read("export_cursors")
    lake.replace("export_cursors", committed_cursors(cursors, new_value, cfg.run_ts, cfg.cursor_name))


def export(lake: Lake, cfg: RunConfig, crash_before_commit: bool = False,
           punch_log: DataFrame | None = None) -> tuple[DataFrame, RunReport]:
    """One export run: read the cursor, append the backlog, commit the cursor.

    The punch log is only read; it defaults to the lake's own table.
    """
    cursor = read_cursor(lake.read("export_cursors"), cfg.cursor_name)
    source = punch_log if punch_log is not None else lake.read("punch_log")
    eligible = backlog(source, cursor, cfg.hr_prefixes)
    appended = append_to_outbox(lake, eligible, cfg, above=cursor)
    stats = eligible.agg(F.max("log_id").alias("last"), F.count(F.lit(1)).alias("n")).first()
    report = RunReport(job="hr_export", total=int(stats["n"]), skipped=int(stats["n"]) - appended.count(),
                       extra={"cursor": cursor, "last_id": stats["last"]})
    if crash_before_commit:
        return appended, report
    commit_cursor(lake, stats["last"], cfg)
    return appended, report


def send_changes(lake: Lake, changed: DataFrame, cfg: RunConfig) -> DataFrame:
    """Send the eligible punches of an import that the outbox lacks, then move the cursor past them."""
    eligible = eligible_for_hr(changed, cfg.hr_prefixes)
    ids = eligible.agg(F.min("log_id").alias("first"), F.max("log_id").alias("last")).first()
    if ids["last"] is None:
        return eligible
    appended = append_to_outbox(lake, eligible, cfg, above=ids["first"] - 1)
    if ids["last"] > read_cursor(lake.read("export_cursors"), cfg.cursor_name):
        commit_cursor(lake, ids["last"], cfg)
    return appended


def refill(lake: Lake, cfg: RunConfig, punch_log: DataFrame | None = None) -> DataFrame:
    """Append every eligible punch the outbox lacks, whatever the cursor says."""
    source = punch_log if punch_log is not None else lake.read("punch_log")
    eligible = eligible_for_hr(source, cfg.hr_prefixes)
    return append_to_outbox(lake, eligible, cfg, above=None)
