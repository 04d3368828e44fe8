"""Clock punches into the punch log: the paged run-month import, its drain
loop, and the catch-up of a past month's unread tail.

One import run: the high-water mark is the largest numeric source id among
punch-log rows dated after the month start; the page is the smallest
``page_size`` shard ids above it.  Page rows are shifted to stored time and
upserted by (user, punch time).  Only the mark reaches the driver, and goes
back in as a literal that the shard scan can use.

A drain commits page after page in a series of changes: shard and punch log are
read once, a page costs what it holds, and the touched days are rewritten once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.config import RunConfig
from punchflow.functions.ids import id_as_number
from punchflow.functions.times import to_stored_time
from punchflow.operators.incremental import mark_value, page_above, shard
from punchflow.operators.reports import not_imported
from punchflow.operators.upsert import KEY, device_rows_to_punches, latest_per_key
from punchflow.plans import punch_changes
from punchflow.plans.common import RunReport
from punchflow.sinks.lake import Lake


def upsert_device_rows(lake: Lake, rows: DataFrame, cfg: RunConfig, job: str,
                       app_rows_stored: bool = False) -> RunReport:
    """Upsert device rows into the lake's punch log, rewriting touched days only."""
    punches = device_rows_to_punches(rows, cfg.offset_minutes, app_rows_stored)
    winners = lake.stage(latest_per_key(punches), "winners")
    return upsert_winners(lake, winners, job)


def upsert_winners(lake: Lake, winners: DataFrame, job: str) -> RunReport:
    """Merge one winner per key into the punch log and record the changes."""
    import_id = punch_changes.new_import_id()
    lake.finish_rewrites("punch_log")
    report = punch_changes.record(lake, winners, import_id, job)
    if report.extra:
        punch_changes.apply(lake, import_id)
    lake.clean_staging()
    return report


def stored_mark(lake: Lake, cfg: RunConfig) -> int:
    """The high-water mark, read from the days since the month start only."""
    punch_log = lake.read("punch_log", keep_layout=True)
    return mark_value(punch_log.where(F.col("log_day") >= F.lit(cfg.month_start)), cfg.month_start)


def import_page(lake: Lake, device_logs: DataFrame, cfg: RunConfig, app_rows_stored: bool = False) -> RunReport:
    """One run-month import run; an empty page changes nothing."""
    lake.finish_rewrites("punch_log")
    mark = stored_mark(lake, cfg)
    page = page_above(shard(device_logs, cfg.run_year, cfg.run_month), mark, cfg.page_size)
    report = upsert_device_rows(lake, page, cfg, "device_import", app_rows_stored=app_rows_stored)
    report.extra["mark"] = mark
    return report


def held_rows(lake: Lake, punches: DataFrame) -> DataFrame:
    """Rows of the punch log that share a key with any of ``punches``, from the days these fall on."""
    days = [r["d"] for r in punches.select(F.to_date("log_date").alias("d")).distinct().collect()]
    punch_log = lake.read("punch_log", keep_layout=True).where(F.col("log_day").isin(days)).drop("log_day")
    return punch_log.join(punches.select(*KEY), [*KEY], "left_semi")


def drain(lake: Lake, device_logs: DataFrame, cfg: RunConfig, app_rows_stored: bool = False) -> list[RunReport]:
    """Import page after page, committing each, until nothing new is left.

    Stops after an empty page, a short page, or a pass whose mark did not
    rise (a page of rows dated before the month stalls the mark).  A stopped
    drain resumes from the mark of the punch log, in which every committed page counts.

    All ids of a page are above the mark, and a row that it replaces has the same
    time as the new one.  So the next mark is the page's highest id dated in the
    month, if it has any, and the punch log needn't be read again for it.
    """
    lake.finish_rewrites("punch_log")
    mark, previous_mark = stored_mark(lake, cfg), None
    waiting = page_above(shard(device_logs, cfg.run_year, cfg.run_month), mark, None)
    waiting = lake.stage(waiting.orderBy("device_log_id"), "waiting")
    held = lake.stage(held_rows(lake, device_rows_to_punches(waiting, cfg.offset_minutes, app_rows_stored)), "held")
    series = lake.open_series("punch_log")
    reports: list[RunReport] = []
    while True:
        page = device_rows_to_punches(page_above(waiting, mark, cfg.page_size), cfg.offset_minutes, app_rows_stored)
        winners = lake.stage(latest_per_key(page), "winners")
        r = punch_changes.record(lake, winners, f"{series}-{len(reports)}", "device_import", held=held)
        r.extra["mark"] = mark
        reports.append(r)
        if r.total == 0 or cfg.page_size is None or r.total < cfg.page_size or mark == previous_mark:
            break
        previous_mark, mark = mark, max(mark, mark_value(winners, cfg.month_start))
    lake.finish_rewrites("punch_log")
    lake.clean_staging()
    return reports


def catch_up(lake: Lake, device_logs: DataFrame, cfg: RunConfig, year: int, month: int) -> RunReport:
    """Import every row of a past month's shard that the punch log lacks.

    No page limit and no mark: the candidates are an anti join of the shard
    with the punch log's numeric source ids.  A candidate whose punch (user,
    stored time) already reached the log through a newer source row is a
    superseded re-upload, not a missing row, and is skipped; so a second
    run finds nothing to do.
    """
    lake.finish_rewrites("punch_log")
    punch_log = lake.read("punch_log")
    candidates = not_imported(shard(device_logs, year, month), punch_log)
    newer = punch_log.select(F.col("user_id").alias("_u"), F.col("log_date").alias("_d"),
                             id_as_number("source_log_id").alias("_src")).where(F.col("_src").isNotNull())
    key_user = F.coalesce(F.col("user_id"), F.lit(""))
    key_time = to_stored_time("log_date", cfg.offset_minutes)
    superseded = (key_user == F.col("_u")) & (key_time == F.col("_d")) & (F.col("_src") > F.col("device_log_id"))
    rows = candidates.join(newer, superseded, "left_anti")
    return upsert_device_rows(lake, rows, cfg, "device_import_catch_up")
