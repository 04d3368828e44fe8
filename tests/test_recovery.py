"""Jobs that stop at a bad moment and run again, on small rows made up for the tests."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from punchflow import schemas
from punchflow.config import RunConfig
from punchflow.operators.upsert import classify
from punchflow.plans import hr_export, punch_changes, timeline_fetch, timeline_ingest
from punchflow.plans.device_import import drain, import_page, upsert_device_rows
from punchflow.plans.republish import republish
from punchflow.sinks.lake import Lake
from punchflow.sources.timeline import activity_time_texts
from punchflow.streaming import clock_to_hr, punch_import
from punchflow.streaming.common import file_stream
from test_fault_cases import RUN, device_rows, punches, response


def rows_of(lake, name="punch_log"):
    return sorted(map(tuple, lake.read(name).collect()), key=str)


def landed(spark, lake, *files):
    """One file for each list of (id, time), landed one after the other; all are punches of one badge."""
    folder = lake.path("landing")
    for rows in files:
        device_rows(spark, *rows).withColumn("user_id", F.lit("50001")).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)  # files are taken in order of their time
    return lambda: file_stream(spark, folder, schemas.DEVICE_LOGS, 1)


def fails_at(monkeypatch, module, name, call, after=False):
    """Lets the function's given call end with an error, before or after its work."""
    real, calls = getattr(module, name), []

    def wrapped(*args, **named):
        calls.append(1)
        result = real(*args, **named) if after or len(calls) != call else None
        if len(calls) == call:
            raise RuntimeError("stopped for the test")
        return result

    monkeypatch.setattr(module, name, wrapped)


def test_tasks_added_after_an_unfinished_rewrite_stay(spark, monkeypatch):
    root = Lake.fresh(spark).root
    timeline_ingest.ingest_new(Lake(spark, root), response(spark, (1, "FS1")), RUN)
    stopped = Lake(spark, root)
    fails_at(monkeypatch, stopped, "_swap_partitions", 1, after=True)
    with pytest.raises(RuntimeError, match="stopped"):
        timeline_ingest.lookback(stopped, response(spark, (2, "FS2")), spark.createDataFrame([], schemas.SALES_MAPPING), RUN)
    timeline_ingest.ingest_new(Lake(spark, root), response(spark, (1, "FS1"), (3, "FS3")), RUN)
    Lake(spark, root).finish_rewrites("daily_tasks")
    assert sorted(r.user_erp_id for r in Lake(spark, root).read("daily_tasks").collect()) == ["FS1", "FS2", "FS3"]


@pytest.mark.parametrize("call", [1, 2, 3])
def test_ingest_stopped_between_its_appends_adds_all_tasks_once(spark, monkeypatch, call):
    lake = Lake.fresh(spark)
    bad = response(spark, (9, "FS9")).withColumn("body", F.lit("<html>"))
    docs = response(spark, (1, "FS1"), (2, "FS2")).union(bad)
    with monkeypatch.context() as patch:
        fails_at(patch, lake, "append", call, after=True)
        with pytest.raises(RuntimeError, match="stopped"):
            timeline_ingest.ingest_new(lake, docs, RUN)
    for _ in range(2):
        timeline_ingest.ingest_new(lake, docs, RUN)
        assert sorted(r.user_erp_id for r in lake.read("daily_tasks").collect()) == ["FS1", "FS2"]
        assert [r.fetch_id for r in lake.read("timeline_rejects").collect()] == [9]


@pytest.mark.parametrize("step", ["apply", "record"])
def test_a_replayed_batch_changes_nothing(spark, monkeypatch, step):
    """Whether the run stops before or after the punch log is rewritten, log ids come out the same."""
    lake = Lake.fresh(spark)
    lake.load("punch_log", punches(spark, (1, "a", "2026-06-01 08:00:00")))
    rows = landed(spark, lake, [(10, "2026-06-02 09:00:00")], [(11, "2026-06-02 10:00:00")], [(12, "2026-06-02 11:00:00")])
    with monkeypatch.context() as patch:
        fails_at(patch, punch_changes, step, 2, after=True)
        with pytest.raises(Exception, match="stopped"):
            punch_import.start(lake, rows(), RUN, lake.path("_checkpoints/import")).awaitTermination()
    punch_import.start(lake, rows(), RUN, lake.path("_checkpoints/import")).awaitTermination()
    assert sorted((r.log_id, r.source_log_id) for r in lake.read("punch_log").collect()) == [(1, "1"), (2, "10"), (3, "11"), (4, "12")]
    assert sorted(r.log_id for r in punch_changes.feed(lake).collect()) == [2, 3, 4]


def test_an_older_upload_in_a_later_batch_loses(spark):
    lake = Lake.fresh(spark)
    at = "2026-06-02 09:00:00"
    # The stored row equals the winner of the first batch and keeps its id; the second batch brings an older upload.
    upsert_device_rows(lake, device_rows(spark, (20, at)).withColumn("user_id", F.lit("50001")), RUN, "import")
    before = rows_of(lake)
    rows = landed(spark, lake, [(20, at)], [(15, at)], [(21, "2026-06-02 10:00:00")], [(18, "2026-06-02 10:00:00")])
    punch_import.start(lake, rows(), RUN, lake.path("_checkpoints/import")).awaitTermination()
    after = rows_of(lake)
    assert before[0] in after and sorted(r[6] for r in after) == ["20", "21"]


@pytest.mark.parametrize("module, name", [(punch_changes, "apply"), (hr_export, "append_to_outbox"), (hr_export, "commit_cursor")])
def test_clock_to_hr_loses_and_repeats_nothing(spark, monkeypatch, module, name):
    lake = Lake.fresh(spark)
    # Made-up log: id 1 was lost on its way to HR and comes again, 2 waits above the cursor, 3 isn't for HR.
    stored = punches(spark, (1, "50001", "2026-06-01 03:30:00"), (2, "60002", "2026-06-01 08:00:00"), (3, "40000", "2026-06-01 08:00:00"))
    lake.load("punch_log", stored)
    lake.load("export_cursors", spark.createDataFrame([(RUN.cursor_name, 1, RUN.run_ts)], schemas.EXPORT_CURSORS))
    rows = landed(spark, lake, [(7, "2026-06-01 09:00:00")], [(8, "2026-06-02 09:00:00")], [(9, "2026-06-03 09:00:00")])
    start = lambda: clock_to_hr.start(lake, rows(), RUN, lake.path("_checkpoints/hr"))
    with monkeypatch.context() as patch:
        fails_at(patch, module, name, 2, after=True)
        with pytest.raises(Exception, match="stopped"):
            start().awaitTermination()
    start().awaitTermination()
    sent = lake.read("hr_outbox").collect()
    assert len({r.id for r in sent}) == len(sent)
    assert {(r.emp_id, str(r.punch_date_time)) for r in sent} == {
        ("60002", "2026-06-01 08:00:00"), *(("50001", f"2026-06-0{day} 03:30:00") for day in (1, 2, 3))}
    assert hr_export.export(lake, RUN)[0].count() == 0


PAGES = RunConfig(run_date=RUN.run_date, run_ts=RUN.run_ts, page_size=2)


def waiting_rows(spark):
    """A stored punch that a page replaces, and a shard of three pages; the last holds a punch of the first again."""
    times = ["2026-06-02 09:00:00", "2026-06-02 10:00:00", "2026-06-02 11:00:00", "2026-05-30 09:00:00", "2026-06-02 10:00:00"]
    rows = device_rows(spark, *((10 + i, at) for i, at in enumerate(times))).withColumns({"user_id": F.lit("50001"), "shard_month": F.lit(6)})
    return punches(spark, (1, "50001", "2026-06-02 03:30:00"), (2, "50001", "2026-06-01 03:30:00")), rows


def sources(lake):
    return sorted(r.source_log_id for r in lake.read("punch_log").collect())


def test_a_drain_rewrites_the_days_once(spark, monkeypatch):
    lake = Lake.fresh(spark)
    log, rows = waiting_rows(spark)
    lake.load("punch_log", log)
    written, swap = [], lake._swap_partitions
    monkeypatch.setattr(lake, "_swap_partitions", lambda name, staged: (written.append(staged.count()), swap(name, staged)))
    # The mark leaves out the punch of May, so that the last page begins with it.
    assert [(r.total, r.extra["mark"]) for r in drain(lake, rows, PAGES)] == [(2, 2), (2, 11), (2, 12), (0, 14)]
    assert sources(lake) == ["10", "12", "13", "14", "2"]
    assert written == [4]


def test_a_stopped_drain_keeps_its_pages_and_goes_on(spark, monkeypatch):
    log, rows = waiting_rows(spark)
    root, single = Lake.fresh(spark).root, Lake.fresh(spark)
    for lake in (Lake(spark, root), single):
        lake.load("punch_log", log)
    with monkeypatch.context() as patch:
        fails_at(patch, punch_changes, "record", 2, after=True)
        with pytest.raises(RuntimeError, match="stopped"):
            drain(Lake(spark, root), rows, PAGES)
    for _ in range(2):
        import_page(single, rows, PAGES)
    assert rows_of(Lake(spark, root)) == rows_of(single)
    drain(Lake(spark, root), rows, PAGES)
    assert sources(Lake(spark, root)) == ["10", "12", "13", "14", "2"]
    assert spark.read.parquet(f"{root}/punch_log").count() == 5


def test_the_feed_keeps_earlier_imports_and_repeats_none(spark):
    lake = Lake.fresh(spark)
    lake.load("punch_log", punches(spark, (1, "500010", "2026-06-02 03:30:00")))
    for ids in ((10,), (10,), (10, 11)):
        upsert_device_rows(lake, device_rows(spark, *((i, "2026-06-02 09:00:00") for i in ids)), RUN, "import")
    assert sorted((r.change, r.log_id) for r in punch_changes.feed(lake).collect()) == [("delete", 1), ("insert", 2), ("insert", 3)]


def test_the_upsert_shuffles_once(spark):
    log = punches(spark, (1, "a", "2026-06-01 08:00:00"))
    winners = log.drop("log_id").withColumn("_source_id", F.lit(1).cast("bigint"))
    plan = classify(log, winners)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_remapped_punches_are_published_once_with_new_ids(spark):
    lake = Lake.fresh(spark)
    app = device_rows(spark, (1, "2026-05-02 09:00:00"), (2, "2026-06-02 09:00:00"), (3, "2026-06-03 09:00:00")).withColumns(
        {"user_id": F.element_at(F.array(*map(F.lit, ("FS1", "EN1", "50009"))), F.col("device_log_id").cast("int")),
         "device_id": F.lit(None).cast("bigint")})
    lake.load("device_logs", app)
    sales = spark.createDataFrame([("FS1", "50003"), ("FS1", "50002"), ("fs1", "50001")], schemas.SALES_MAPPING)
    crm = spark.createDataFrame([("EN1", "60001"), ("EN1", "60002"), ("EN2", None)], schemas.CRM_MAPPING)
    published = republish(lake, sales, crm, RUN).collect()
    assert sorted(r.user_id for r in published) == ["50002", "60001", "60002"]
    assert sorted(r.device_log_id for r in published) == [4, 5, 6] and {r.shard_month for r in published} == {6}
    assert republish(lake, sales, crm, RUN).count() == 0


def test_only_unanswered_requests_are_sent_again(spark):
    lake = Lake.fresh(spark)
    roster = spark.createDataFrame([("FS1",), ("FS2",)], "user_erp_id string")
    lake.append("timeline_docs", response(spark, (5, "FS1")))
    asked = timeline_fetch.fetch(lake, roster, lambda user, day: (500 if user == "FS2" else 200, "{}"), RUN, gap_seconds=0)
    assert sorted((r.request_erp_id, r.request_date.day) for r in asked.collect()) == [("FS1", 8), ("FS1", 10), ("FS2", 8), ("FS2", 9), ("FS2", 10)]
    assert min(r.fetch_id for r in asked.collect()) > 5
    states = {(r.user_erp_id, r.request_date.day): r.state for r in timeline_fetch.ledger(lake, roster, RUN).collect()}
    assert set(states.values()) == {"answered", "failed"} and [k for k, s in states.items() if s == "failed" and k[0] != "FS2"] == []


def test_only_strings_of_whole_objects_are_times(spark):
    bodies = ['{"UserTimelineDay":[{"InTime":"a","OutTime":5},{"InTime":null,"OutTime":"b"}]}',
              '{"UserTimelineDay":[{"InTime":"c"}]} <html>', '[{"InTime":"d"}]', '{"UserTimelineDay":null}', "", None]
    docs = spark.createDataFrame([(body,) for body in bodies], "body string")
    assert sorted(r.time_text for r in activity_time_texts(docs).collect()) == ["a", "b"]
