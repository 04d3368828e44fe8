"""Faulty input, foreign time zones and interrupted runs, on small rows made up for the tests."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from punchflow import schemas
from punchflow.config import RunConfig
from punchflow.functions.times import ts_literal
from punchflow.operators.incremental import mark_value
from punchflow.operators.reports import late_arrival_report
from punchflow.plans.common import publish_punches
from punchflow.plans.device_import import drain, upsert_device_rows
from punchflow.plans.timeline_ingest import ingest_new, lookback
from punchflow.sinks.lake import Lake
from punchflow.sources.roster import decode_roster
from punchflow.sources.timeline import decode_timeline, explode_activities
from punchflow.streaming import outbox_export
from punchflow.streaming.common import file_stream

RUN = RunConfig(run_date=dt.date(2026, 6, 10), run_ts=dt.datetime(2026, 6, 10, 22))


@pytest.fixture
def indian_process(monkeypatch):
    """The Python process on Indian time, the session on UTC."""
    monkeypatch.setenv("TZ", "Asia/Kolkata")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def punches(spark, *rows):
    return spark.createDataFrame([(i, 1, user, at, "in", None, str(i)) for i, user, at in rows],
                                 "log_id long, device_id long, user_id string, log_date string, log_type string, source_created_date string, "
                                 "source_log_id string").select(*(F.col(f.name).cast(f.dataType) for f in schemas.PUNCH_LOG.fields))


def device_rows(spark, *rows):
    return spark.createDataFrame([(i, 1, f"5000{i}", at, "in", at, 2026, int(at[5:7])) for i, at in rows],
                                 "device_log_id long, device_id long, user_id string, log_date string, log_type string, created_date string, "
                                 "shard_year int, shard_month int").select(*(F.col(f.name).cast(f.dataType) for f in schemas.DEVICE_LOGS.fields))


@pytest.mark.parametrize("body", ['{"Message":"Authorization has been denied"}', "", None, '[{"UserErpId":"A"}] <html>'])
def test_a_roster_page_that_is_no_array_fails(spark, body):
    with pytest.raises(Exception, match="not a JSON array"):
        decode_roster(spark.createDataFrame([(1, body)], "page_id long, body string")).collect()


def test_an_empty_roster_page_has_no_employees(spark):
    assert decode_roster(spark.createDataFrame([(1, "[]")], "page_id long, body string")).count() == 0


def test_text_after_a_timeline_is_rejected(spark):
    docs = spark.createDataFrame([(1, "{}"), (2, "{} <html>"), (3, "[]")], "fetch_id long, body string")
    assert {r.fetch_id: r.accepted for r in decode_timeline(docs).collect()} == {1: True, 2: False, 3: False}


def test_times_do_not_follow_the_process_zone(spark, indian_process):
    assert spark.range(1).select(ts_literal(RUN.run_ts).cast("string")).first()[0] == "2026-06-10 22:00:00"
    log = punches(spark, (99, "50001", "2026-05-31 20:00:00"), (7, "50001", "2026-06-01 00:00:01"))
    assert mark_value(log, dt.date(2026, 6, 1)) == 7


def test_delays_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = device_rows(spark, (1, "2026-03-08 01:00:00")).withColumn("created_date", F.expr("timestamp_ntz'2026-03-08 04:00:00'"))
        assert 10_800 in late_arrival_report(row).first().asDict().values()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_ids_of_a_past_month_are_new(spark):
    lake = Lake.fresh(spark, "test-lake")
    lake.append("device_logs", device_rows(spark, (1, "2026-05-02 09:00:00"), (2, "2026-06-02 09:00:00")))
    past = RunConfig(run_date=dt.date(2026, 5, 10), run_ts=RUN.run_ts)
    publish_punches(lake, punches(spark, (1, "60000", "2026-05-03 09:00:00")).select("user_id", "log_date"), past)
    assert sorted(r.device_log_id for r in lake.read("device_logs").collect()) == [1, 2, 3]


def test_outbox_stream_sends_waiting_ids_after_a_crash(spark, monkeypatch):
    lake = Lake.fresh(spark, "test-lake")
    lake.append("hr_outbox", spark.createDataFrame([], schemas.HR_OUTBOX))
    lake.append("export_cursors", spark.createDataFrame([], schemas.EXPORT_CURSORS))
    landing = lake.path("landing")
    for ids in ((3, 4), (1, 2)):  # the later file holds the lower ids
        punches(spark, *((i, f"5000{i}", "2026-06-02 09:00:00") for i in ids)).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.1)
    append, calls = outbox_export.append_to_outbox, []

    def fails_once(*args, **named):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        return append(*args, **named)

    monkeypatch.setattr(outbox_export, "append_to_outbox", fails_once)
    start = lambda: outbox_export.start(lake, file_stream(spark, landing, schemas.PUNCH_LOG, 1), RUN, lake.path("_checkpoints/outbox"))
    with pytest.raises(Exception, match="stopped for the test"):
        start().awaitTermination()
    start().awaitTermination()
    assert sorted(r.id for r in lake.read("hr_outbox").collect()) == [1, 2, 3, 4]


def test_drain_goes_on_until_nothing_is_left(spark):
    lake = Lake.fresh(spark, "test-lake")
    lake.append("punch_log", punches(spark, (1, "40000", "2026-05-02 09:00:00")))
    rows = device_rows(spark, *((i, f"2026-06-02 {9 + i:02}:00:00") for i in range(1, 6)))
    small = RunConfig(run_date=RUN.run_date, run_ts=RUN.run_ts, page_size=2)
    assert sum(report.total for report in drain(lake, rows, small)) == 5
    assert lake.read("punch_log").count() == 6


def response(spark, *rows):
    """Timeline responses with one activity each, made up for the tests."""
    made = [(i, user, dt.date(2026, 6, 9), dt.datetime(2026, 6, 10, 8), 200,
             '{"UserTimelineDay":[{"TransactionId":"%d","DayStartType":"1","InTime":"2026-06-09T09:00:00","Latitude":"28.5","Longitude":77.25}]}' % i)
            for i, user in rows]
    return spark.createDataFrame(made, schemas.TABLES["timeline_docs"])


def test_quoted_numbers_of_a_timeline_keep_their_value(spark):
    row = explode_activities(decode_timeline(response(spark, (7, "FS1")))).first()
    assert (row.transaction_id, row.day_start_type, row.latitude, row.longitude) == (7, 1, 28.5, 77.25)


def test_a_second_ingest_adds_only_new_responses(spark):
    lake = Lake.fresh(spark)
    assert ingest_new(lake, response(spark, (1, "FS1")), RUN)[0].count() == 1
    assert [r.user_erp_id for r in ingest_new(lake, response(spark, (1, "FS1"), (2, "FS2")), RUN)[0].collect()] == ["FS2"]
    assert ingest_new(lake, response(spark, (1, "FS1"), (2, "FS2")), RUN)[0].count() == 0
    assert lake.read("daily_tasks").count() == 2


def test_the_lookback_keeps_tasks_of_employees_without_a_response(spark):
    lake = Lake.fresh(spark)
    ingest_new(lake, response(spark, (1, "FS1"), (2, "FS2")), RUN)
    lookback(lake, response(spark, (3, "FS1")), spark.createDataFrame([], schemas.TABLES["sales_mapping"]), RUN)
    assert sorted((r.user_erp_id, r.transaction_id) for r in lake.read("daily_tasks").collect()) == [("FS1", 3), ("FS2", 2)]


def test_log_ids_stay_unique_after_a_second_load(spark):
    lake = Lake.fresh(spark)
    lake.load("punch_log", punches(spark, (1, "a", "2026-06-01 08:00:00")))
    upsert_device_rows(lake, device_rows(spark, (10, "2026-06-02 08:00:00")), RUN, "import")
    lake.load("punch_log", punches(spark, (1, "a", "2026-06-01 08:00:00"), (3, "b", "2026-06-01 08:00:00")))
    upsert_device_rows(lake, device_rows(spark, (11, "2026-06-01 20:00:00")), RUN, "import")
    assert sorted(r.log_id for r in lake.read("punch_log").collect()) == [1, 3, 4]


def test_days_lost_in_an_interrupted_rewrite_come_back(spark, monkeypatch):
    root = Lake.fresh(spark).root
    first = Lake(spark, root)
    first.load("punch_log", punches(spark, (1, "a", "2026-06-01 08:00:00"), (2, "b", "2026-06-03 08:00:00")))

    def stopped(name, staged):
        """Empties the day that is being replaced, as a stop between removal and rename does."""
        rest = first.stage(first.read("punch_log").where("user_id = 'b'"))
        first.load("punch_log", rest)
        raise RuntimeError("stopped")

    monkeypatch.setattr(first, "_swap_partitions", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        upsert_device_rows(first, device_rows(spark, (10, "2026-06-01 20:00:00")), RUN, "import")
    assert Lake(spark, root).read("punch_log").count() == 1
    for _ in range(2):
        upsert_device_rows(Lake(spark, root), device_rows(spark, (10, "2026-06-01 20:00:00")), RUN, "import")
        assert sorted(r.user_id for r in Lake(spark, root).read("punch_log").collect()) == ["500010", "a", "b"]
