"""Named queries over a folder of landed tables.

Each function takes ``(spark, tables_dir)``: the folder holding one Parquet
extract per table (``device_logs.parquet``, ``punch_log.parquet``, ...).
Jobs that write get a fresh lake in the session's checkpoint folder, loaded
from those extracts, so the extracts themselves are never modified.

The run parameters below describe the scheduled run these queries stand
for: the run date at the end of the extract span (2026-06-10, audit time
22:00), with the field-sales rollups reported for 2026-06-06.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from punchflow.config import RunConfig
from punchflow.sinks.lake import Lake
from punchflow.sources.tables import TableSet

RUN = RunConfig(run_date=dt.date(2026, 6, 10), run_ts=dt.datetime(2026, 6, 10, 22, 0, 0))
SALES_RUN = RUN.with_date(dt.date(2026, 6, 6))
CATCH_UP_MONTH = (2026, 5)


def tables(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)


def lake_with(spark: SparkSession, src: TableSet, names: list[str]) -> Lake:
    """A fresh lake holding an initial load of the named tables."""
    lake = Lake.fresh(spark)
    for name in names:
        lake.load(name, src.read(name))
    return lake
