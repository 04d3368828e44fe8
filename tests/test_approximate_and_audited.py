"""Queries whose output is approximate, or stamped with the time a batch is written."""

import math

import pytest

from punchflow.queries import outbox, reports, streams, timeline
from support import data_path, normalise

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_active_badges_within_five_percent(spark, duck, folder):
    got = {r.day_date: (r.n_rows, r.approx_users) for r in
           reports.approx_daily_active_employees(spark, data_path(folder)).collect()}
    exact = duck(data_path(folder)).execute("""
        SELECT CAST(log_date AS DATE) AS d, COUNT(*), COUNT(DISTINCT CASE WHEN user_id <> '' THEN user_id END)
        FROM device_logs GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for d, n, users in exact:
        n_rows, approx = got[d]
        assert n_rows == n
        assert (approx == 0) if users == 0 else abs(approx - users) <= 0.05 * users


@pytest.mark.parametrize("folder", FOLDERS)
def test_upload_delay_quantiles_within_rank_error(spark, duck, folder):
    con = duck(data_path(folder))
    rows = reports.approx_upload_delay_quantiles(spark, data_path(folder)).collect()
    assert rows
    for r in rows:
        delays = [x[0] for x in con.execute(f"""
            SELECT (epoch_us(created_date) - epoch_us(log_date)) / 1e6 FROM device_logs
            WHERE shard_year = {r.shard_year} AND shard_month = {r.shard_month} ORDER BY 1""").fetchall()]
        n = len(delays)
        assert r.n_rows == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            allowed = delays[lo - 1:hi]
            assert any(abs(value - d) < 1e-6 for d in allowed), (q, value)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_outbox_export_equals_batch_export(spark, folder):
    streamed = streams.stream_outbox_export(spark, data_path(folder))
    batch = outbox.hr_export(spark, data_path(folder))
    audit = ["created_at", "updated_at"]
    assert normalise(streamed.drop(*audit).collect()) == normalise(batch.drop(*audit).collect())
    assert streamed.where("created_at IS NULL OR created_at <> updated_at").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_timeline_ingest_equals_batch_ingest(spark, folder):
    streamed = streams.stream_timeline_ingest(spark, data_path(folder))
    batch = timeline.timeline_ingest(spark, data_path(folder))
    audit = ["created_at", "updated_at"]
    assert normalise(streamed.drop(*audit).collect()) == normalise(batch.drop(*audit).collect())
