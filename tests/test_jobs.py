"""Jobs that write: idempotence, crash safety, stream restarts, paging."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from support import data_path, normalise
from punchflow import schemas
from punchflow.config import RunConfig
from punchflow.operators.incremental import read_cursor
from punchflow.plans import device_import, hr_export, roster_refresh
from punchflow.plans.common import publish_punches
from punchflow.sinks.lake import Lake
from punchflow.sources.tables import TableSet
from punchflow.streaming import outbox_export, punch_import
from punchflow.streaming.common import file_stream

RUN = RunConfig(run_date=dt.date(2026, 6, 10), run_ts=dt.datetime(2026, 6, 10, 22))
SF = "sf0.01"


def _lake(spark, src, names):
    lake = Lake.fresh(spark, "test-lake")
    for n in names:
        lake.load(n, src.read(n))
    return lake


def _rows(df, drop=()):
    return normalise(df.drop(*drop).collect())


def test_device_import_twice_changes_nothing(spark):
    src = TableSet(spark, data_path(SF))
    lake = _lake(spark, src, ["punch_log"])
    first = device_import.import_page(lake, src.device_logs, RUN)
    after_one = _rows(lake.read("punch_log"))
    second = device_import.import_page(lake, src.device_logs, RUN)
    assert first.extra["inserted"] > 0
    assert second.extra.get("inserted", 0) == 0
    assert _rows(lake.read("punch_log")) == after_one


def test_drain_with_small_pages_equals_one_import(spark):
    src = TableSet(spark, data_path(SF))
    one = _lake(spark, src, ["punch_log"])
    device_import.import_page(one, src.device_logs, RunConfig(RUN.run_date, RUN.run_ts, page_size=None))
    paged = _lake(spark, src, ["punch_log"])
    reports = device_import.drain(paged, src.device_logs, RunConfig(RUN.run_date, RUN.run_ts, page_size=100))
    assert len(reports) > 3
    assert _rows(paged.read("punch_log"), ["log_id"]) == _rows(one.read("punch_log"), ["log_id"])
    ids = paged.read("punch_log").agg(F.count("log_id"), F.count_distinct("log_id")).first()
    assert ids[0] == ids[1]


def test_catch_up_is_idempotent(spark):
    src = TableSet(spark, data_path(SF))
    lake = _lake(spark, src, ["punch_log"])
    first = device_import.catch_up(lake, src.device_logs, RUN, 2026, 5)
    snap = _rows(lake.read("punch_log"))
    second = device_import.catch_up(lake, src.device_logs, RUN, 2026, 5)
    assert first.total > 0 and second.total == 0
    assert _rows(lake.read("punch_log")) == snap


def test_upsert_rewrites_only_touched_days(spark):
    src = TableSet(spark, data_path(SF))
    lake = _lake(spark, src, ["punch_log"])
    root = lake.path("punch_log")
    before = {d: sorted(os.listdir(os.path.join(root.replace("file:", ""), d)))
              for d in os.listdir(root.replace("file:", "")) if d.startswith("log_day=")}
    device_import.import_page(lake, src.device_logs, RUN)
    after = {d: sorted(os.listdir(os.path.join(root.replace("file:", ""), d)))
             for d in os.listdir(root.replace("file:", "")) if d.startswith("log_day=")}
    untouched = [d for d in before if before[d] == after.get(d)]
    assert untouched, "an import must leave days it does not touch as they were"
    assert any(d < "log_day=2026-05-20" for d in untouched)


def test_hr_export_crash_between_append_and_commit(spark):
    src = TableSet(spark, data_path(SF))
    lake = _lake(spark, src, ["punch_log", "export_cursors", "hr_outbox"])
    cursor = read_cursor(lake.read("export_cursors"))
    appended, _ = hr_export.export(lake, RUN, crash_before_commit=True)
    n_first = appended.count()
    assert n_first > 0
    assert read_cursor(lake.read("export_cursors")) == cursor
    replay, _ = hr_export.export(lake, RUN)
    assert replay.count() == 0
    outbox = lake.read("hr_outbox")
    new = outbox.where(F.col("created_at") == F.lit(RUN.run_ts).cast("timestamp_ntz"))
    assert new.count() == n_first == new.select("id").distinct().count()
    assert read_cursor(lake.read("export_cursors")) > cursor
    again, _ = hr_export.export(lake, RUN)
    assert again.count() == 0


def test_roster_decode_failure_keeps_previous_roster(spark):
    src = TableSet(spark, data_path(SF))
    lake = Lake.fresh(spark, "test-lake")
    roster_refresh.refresh(lake, src.roster_pages, RUN)
    good = _rows(lake.read("roster"))
    # Made-up truncated payload for the test.
    broken = spark.createDataFrame([(1, dt.datetime(2026, 6, 10), '[{"UserErpId": "E1"')], schemas.ROSTER_PAGES)
    try:
        roster_refresh.refresh(lake, broken, RUN)
        raised = False
    except Exception:
        raised = True
    assert raised
    assert _rows(lake.read("roster")) == good
    roster_refresh.refresh(lake, src.roster_pages, RUN)
    assert _rows(lake.read("roster")) == good


def test_roster_replace_publishes_whole_snapshots(spark):
    src = TableSet(spark, data_path(SF))
    lake = Lake.fresh(spark, "test-lake")
    # Made-up earlier roster row that the refresh must hide.
    schema = lake.schema("roster")
    values = {"user_erp_id": "OLD1", "user_status": "Active", "created_at": dt.datetime(2026, 1, 1)}
    old = spark.createDataFrame([tuple(values.get(f) for f in schema.fieldNames())], schema)
    lake.load("roster", old)
    roster_refresh.refresh(lake, src.roster_pages, RUN)
    first_folder = lake.current_snapshot("roster")
    after_one = _rows(lake.read("roster"))
    assert after_one and all(r[0] != "OLD1" for r in after_one)
    # A snapshot that never got its commit marker, as after a crash mid-write, stays invisible.
    spark.createDataFrame([], lake.schema("roster")).write.parquet(
        f"{lake.path('roster')}/_snapshots/999999999999-unfinished")
    assert lake.current_snapshot("roster") == first_folder
    assert _rows(lake.read("roster")) == after_one
    roster_refresh.refresh(lake, src.roster_pages, RUN)
    second_folder = lake.current_snapshot("roster")
    assert second_folder != first_folder
    assert _rows(lake.read("roster")) == after_one
    # The snapshot readers held before the second refresh is untouched.
    assert _rows(spark.read.schema(lake.schema("roster")).parquet(first_folder)) == after_one


def test_lake_read_keeps_declared_column_order(spark):
    src = TableSet(spark, data_path("sf0.001"))
    lake = _lake(spark, src, ["daily_tasks"])
    # punch_date is a partition column declared mid-schema; Parquet alone would put it last.
    assert lake.read("daily_tasks").columns == lake.schema("daily_tasks").fieldNames()


def test_publish_punches_twice_inserts_nothing_more(spark):
    src = TableSet(spark, data_path(SF))
    lake = _lake(spark, src, ["device_logs"])
    punches = spark.createDataFrame(
        [("50001", dt.datetime(2026, 6, 9, 3)), ("50001", dt.datetime(2026, 6, 9, 3)),
         ("60002", dt.datetime(2026, 6, 9, 12))], "user_id string, log_date timestamp_ntz")
    first = publish_punches(lake, punches, RUN)
    assert first.count() == 2
    top = src.device_logs.agg(F.max("device_log_id")).first()[0]
    assert first.agg(F.min("device_log_id")).first()[0] == top + 1
    assert publish_punches(lake, punches, RUN).count() == 0


def _split(spark, path, n, order):
    """Copy a table into a fresh folder as ``n`` files, in ``order`` order."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(path).repartitionByRange(n, order)
    df.write.mode("overwrite").parquet(folder + "/t")
    return folder + "/t", folder


def test_stream_import_equals_batch_after_restart(spark):
    src = TableSet(spark, data_path(SF))
    landing, scratch = _split(spark, src.path("device_logs"), 6, "device_log_id")
    lake = _lake(spark, src, ["punch_log"])
    ck = lake.path("_checkpoints/import")
    q = punch_import.start(lake, file_stream(spark, landing, schemas.DEVICE_LOGS, 2), RUN, ck)
    q.awaitTermination()
    # restart on the same checkpoint: nothing new, nothing changes
    snap = _rows(lake.read("punch_log"))
    q = punch_import.start(lake, file_stream(spark, landing, schemas.DEVICE_LOGS, 2), RUN, ck)
    q.awaitTermination()
    assert _rows(lake.read("punch_log")) == snap
    batch = _lake(spark, src, ["punch_log"])
    device_import.upsert_device_rows(batch, src.device_logs, RUN, "all")
    assert _rows(lake.read("punch_log"), ["log_id"]) == _rows(batch.read("punch_log"), ["log_id"])
    shutil.rmtree(scratch)


def test_stream_outbox_restart_has_no_duplicates(spark):
    src = TableSet(spark, data_path(SF))
    landing, scratch = _split(spark, src.path("punch_log"), 4, "log_id")
    lake = _lake(spark, src, ["export_cursors", "hr_outbox"])
    ck = lake.path("_checkpoints/outbox")
    for _ in range(2):
        q = outbox_export.start(lake, file_stream(spark, landing, schemas.PUNCH_LOG, 1), RUN, ck)
        q.awaitTermination()
    out = lake.read("hr_outbox")
    before = src.hr_outbox.select("id").distinct()
    new = out.join(before, "id", "left_anti")
    assert new.count() == new.select("id").distinct().count() > 0
    shutil.rmtree(scratch)


def test_stream_rollup_restart_keeps_state(spark):
    from punchflow.operators.rollup import resolved_rollup
    from punchflow.streaming import first_in_last_out

    src = TableSet(spark, data_path(SF))
    landing, scratch = _split(spark, src.path("daily_tasks"), 5, "punch_date")
    lake = Lake.fresh(spark, "test-lake")
    ck = lake.path("_checkpoints/rollup")
    first = file_stream(spark, landing, schemas.DAILY_TASKS, 2)
    first_in_last_out.start(lake, first, ck).awaitTermination()
    again = file_stream(spark, landing, schemas.DAILY_TASKS, 2)
    first_in_last_out.start(lake, again, ck).awaitTermination()
    streamed = first_in_last_out.resolved(lake, src.sales_mapping)
    batch = resolved_rollup(src.daily_tasks, src.sales_mapping)
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))
    shutil.rmtree(scratch)


def test_end_to_end_exports_exactly_the_new_eligible_punches(spark):
    from punchflow.functions.ids import has_hr_prefix
    from punchflow.plans import end_to_end

    src = TableSet(spark, data_path("sf0.001"))
    lake = _lake(spark, src, ["device_logs", "punch_log", "daily_tasks", "export_cursors", "hr_outbox"])
    cursor = read_cursor(src.export_cursors)
    appended, reports = end_to_end.run(lake, src.roster_pages, src.timeline_docs, src.sales_mapping,
                                       src.crm_pairs, src.crm_mapping, RUN)
    got = {r.id for r in appended.collect()}
    sent_before = {r.id for r in src.hr_outbox.select("id").collect()}
    eligible = {r.log_id for r in lake.read("punch_log").where(
        (F.col("log_id") > cursor) & has_hr_prefix("user_id")).collect()}
    assert got == eligible - sent_before
    assert read_cursor(lake.read("export_cursors")) == max(eligible)
    published = lake.read("device_logs").where(F.col("device_id").isNull() & F.col("log_type").isNull()
                                               & (F.col("created_date") == F.lit(RUN.run_ts).cast("timestamp_ntz")))
    assert published.count() > 0
    assert [r.job for r in reports][:4] == ["roster", "timeline", "sales_rollup_yesterday", "crm_previous_day"]


def test_end_to_end_rewrites_the_punch_log_once_for_many_pages(spark, monkeypatch):
    from punchflow.plans import end_to_end

    src = TableSet(spark, data_path("sf0.001"))
    lake = _lake(spark, src, ["device_logs", "punch_log", "daily_tasks", "export_cursors", "hr_outbox"])
    rewritten, swap = [], lake._swap_partitions
    monkeypatch.setattr(lake, "_swap_partitions", lambda name, staged: (rewritten.append(name), swap(name, staged)))
    _, reports = end_to_end.run(lake, src.roster_pages, src.timeline_docs, src.sales_mapping, src.crm_pairs,
                                src.crm_mapping, RunConfig(RUN.run_date, RUN.run_ts, page_size=30))
    assert len([r for r in reports if r.job == "device_import" and r.total]) > 1
    assert rewritten == ["punch_log"]


def test_lookback_rewrite_is_repeatable_and_confined(spark):
    from punchflow.plans import timeline_ingest

    src = TableSet(spark, data_path(SF))
    lake = _lake(spark, src, ["daily_tasks"])
    days = RUN.lookback_dates()
    older = _rows(lake.read("daily_tasks").where(~F.col("punch_date").isin(days)))
    timeline_ingest.lookback(lake, src.timeline_docs, src.sales_mapping, RUN)
    once = _rows(lake.read("daily_tasks"))
    rollup_once = _rows(lake.read("sales_rollup"))
    timeline_ingest.lookback(lake, src.timeline_docs, src.sales_mapping, RUN)
    assert _rows(lake.read("daily_tasks")) == once
    assert _rows(lake.read("sales_rollup")) == rollup_once
    assert _rows(lake.read("daily_tasks").where(~F.col("punch_date").isin(days))) == older
    rollup_days = {r.punch_date for r in lake.read("sales_rollup").select("punch_date").distinct().collect()}
    assert rollup_days <= set(days) and rollup_days
