"""Timeline fetching: one request per (employee, date), rate-limited across tasks.

Requests are spread over ``parallelism`` tasks with ``mapInPandas``; each
task waits ``parallelism * gap`` between its own requests, so the whole job
starts one request every ``gap`` seconds, as the vendor service requires.
The transport is injected: a picklable callable ``(erp_id, date) ->
(http_status, body)``, so tests and replays need no network.

Responses are landed raw, status and body as received.  A task retry
repeats its requests, which is why decoding always works from the landed
table, never from the live response.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow import schemas

Transport = Callable[[str, dt.date], tuple[int, str]]

LANDED = "request_erp_id string, request_date date, fetched_at timestamp_ntz, http_status int, body string"


def _fetcher(transport: Transport, wait_s: float, clock: Callable[[], dt.datetime] | None):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for pdf in batches:
            out = []
            for erp_id, day in zip(pdf["user_erp_id"], pdf["request_date"]):
                if not first and wait_s > 0:
                    time.sleep(wait_s)
                first = False
                status, body = transport(erp_id, day)
                now = clock() if clock else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                out.append((erp_id, day, now, int(status), body))
            yield pd.DataFrame(out, columns=["request_erp_id", "request_date", "fetched_at", "http_status", "body"])

    return fetch


def fetch_timelines(requests: DataFrame, transport: Transport, gap_seconds: float = 0.5,
                    parallelism: int = 4, first_fetch_id: int = 1,
                    clock: Callable[[], dt.datetime] | None = None) -> DataFrame:
    """Landed responses, one per request, with new fetch ids from ``first_fetch_id``."""
    spread = requests.select("user_erp_id", "request_date").repartition(parallelism, "user_erp_id")
    landed = spread.mapInPandas(_fetcher(transport, gap_seconds * parallelism, clock), LANDED)
    ids = F.lit(first_fetch_id - 1).cast("bigint") + F.monotonically_increasing_id() + 1
    return landed.select(ids.alias("fetch_id"), *schemas.TIMELINE_DOCS.fieldNames()[1:])
