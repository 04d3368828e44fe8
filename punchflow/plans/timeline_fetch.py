"""Requests to the timeline service: only those that no usable response has answered yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.config import RunConfig
from punchflow.operators.reports import request_list
from punchflow.sinks.lake import Lake
from punchflow.sources.fetch import Transport, fetch_timelines
from punchflow.sources.timeline import request_ledger, still_to_fetch


def ledger(lake: Lake, roster: DataFrame, cfg: RunConfig) -> DataFrame:
    """The state of every request of the look-back days, one for each active employee and day."""
    return request_ledger(request_list(roster, cfg.lookback_dates()), lake.read("timeline_docs"))


def fetch(lake: Lake, roster: DataFrame, transport: Transport, cfg: RunConfig, gap_seconds: float = 0.5) -> DataFrame:
    """Send the failed and open requests, land the responses as received, and return them.

    A run that stops half-way lands nothing; the next one finds the same requests open.
    """
    first = lake.read("timeline_docs").agg(F.coalesce(F.max("fetch_id"), F.lit(0))).first()[0] + 1
    landed = lake.stage(fetch_timelines(still_to_fetch(ledger(lake, roster, cfg)), transport, gap_seconds, first_fetch_id=first))
    lake.append("timeline_docs", landed)
    return landed
