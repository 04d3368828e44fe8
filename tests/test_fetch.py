"""The timeline fetcher: one landed response per request, rate-limited."""

import datetime as dt
import json
import time

from punchflow.sources.fetch import fetch_timelines
from punchflow.sources.timeline import decode_timeline


def fake_service():
    """A made-up vendor service for the test: one activity per request."""
    def answer(erp_id, day):
        doc = {"ErpId": erp_id, "Date": f"{day}T00:00:00", "UserTimelineDay": [
            {"TransactionId": 1, "DayStartType": 0, "InTime": f"{day}T09:00:00", "OutTime": f"{day}T10:00:00",
             "ActivityType": "Day Start"}]}
        return 200, json.dumps(doc)
    return answer


def test_fetch_lands_every_request_and_respects_the_gap(spark):
    days = [dt.date(2026, 6, 8), dt.date(2026, 6, 9)]
    requests = spark.createDataFrame([(f"FS{i:06d}", d) for i in range(6) for d in days],
                                     "user_erp_id string, request_date date")
    t0 = time.perf_counter()
    landed = fetch_timelines(requests, fake_service(), gap_seconds=0.05, parallelism=2, first_fetch_id=10).cache()
    rows = landed.collect()
    elapsed = time.perf_counter() - t0
    assert len(rows) == 12
    assert {(r.request_erp_id, r.request_date) for r in rows} == {(f"FS{i:06d}", d) for i in range(6) for d in days}
    assert min(r.fetch_id for r in rows) >= 10
    assert elapsed >= 12 * 0.05 / 2
    decoded = decode_timeline(landed).collect()
    assert all(r.accepted for r in decoded)
