"""Streaming queries: each consumes its landed table as a stream to the end.

The stream checkpoints live in the run's lake, under ``_checkpoints``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punchflow import schemas
from punchflow.queries import RUN, lake_with, tables
from punchflow.queries.crm import _KEPT, _RESOLVED_SQL
from punchflow.queries.device import PUNCH_COLUMNS, _UPSERT
from punchflow.queries.outbox import _CURSOR, _HR
from punchflow.queries.sales import _GROUPS_SQL
from punchflow.sinks.lake import Lake
from punchflow.streaming import clock_to_hr, crm_sync, first_in_last_out, outbox_export, punch_dedup, punch_import
from punchflow.streaming import timeline_ingest
from punchflow.streaming.common import file_stream

# Reference SQL (DuckDB).
STREAM_PUNCH_IMPORT_SQL = _UPSERT.format(rows="SELECT * FROM device_logs")

STREAM_PUNCH_DEDUP_SQL = """
SELECT * FROM device_logs r WHERE NOT EXISTS (
  SELECT 1 FROM device_logs s WHERE s.user_id IS NOT DISTINCT FROM r.user_id AND s.log_date = r.log_date
    AND s.device_log_id < r.device_log_id AND s.created_date <= r.created_date
    AND s.created_date >= r.created_date - INTERVAL 3 DAY)"""

STREAM_FIRST_IN_LAST_OUT_SQL = _GROUPS_SQL.format(lower="0001-01-01") + """
SELECT employee_id, user_erp_id, punch_date, day_start_type, first_in, last_out, is_mapped FROM r"""

STREAM_CLOCK_TO_HR_SQL = f"""
SELECT emp_id, punch_date_time FROM hr_outbox
UNION
SELECT substr(user_id, 1, 5), log_date - INTERVAL 330 MINUTE FROM device_logs WHERE {_HR}
UNION
SELECT substr(user_id, 1, 5), log_date FROM punch_log WHERE log_id > {_CURSOR} AND {_HR}"""

STREAM_CRM_SYNC_SQL = _RESOLVED_SQL.format(where="TRUE") + _KEPT


def _checkpoint(lake: Lake, name: str) -> str:
    return lake.path(f"_checkpoints/{name}")


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_punch_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device row streamed into the punch log; the punch log afterwards."""
    src = tables(spark, tables_dir)
    lake = lake_with(spark, src, ["punch_log"])
    stream = file_stream(spark, src.path("device_logs"), schemas.DEVICE_LOGS)
    _await(punch_import.start(lake, stream, RUN, _checkpoint(lake, "punch_import")))
    return lake.read("punch_log").select(*PUNCH_COLUMNS)


def stream_outbox_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the outbox stream appended once it consumed the punch log."""
    src = tables(spark, tables_dir)
    lake = lake_with(spark, src, ["export_cursors", "hr_outbox"])
    stream = file_stream(spark, src.path("punch_log"), schemas.PUNCH_LOG)
    _await(outbox_export.start(lake, stream, RUN, _checkpoint(lake, "outbox_export")))
    before = src.hr_outbox.select("id").distinct()
    return lake.read("hr_outbox").join(before, "id", "left_anti")


def stream_punch_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device rows kept after suppressing re-uploads."""
    src = tables(spark, tables_dir)
    lake = Lake.fresh(spark)
    stream = file_stream(spark, src.path("device_logs"), schemas.DEVICE_LOGS)
    _await(punch_dedup.start(lake, stream, lambda: src.device_logs, "stream_dedup",
                             _checkpoint(lake, "punch_dedup")))
    return spark.read.schema(schemas.DEVICE_LOGS).parquet(lake.path("stream_dedup")).select(*schemas.DEVICE_LOGS.fieldNames())


def stream_timeline_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = tables(spark, tables_dir)
    lake = Lake.fresh(spark)
    stream = file_stream(spark, src.path("timeline_docs"), schemas.TIMELINE_DOCS)
    _await(timeline_ingest.start(lake, stream, RUN, _checkpoint(lake, "timeline_ingest")))
    return spark.read.schema(schemas.DAILY_TASKS).parquet(lake.path(timeline_ingest.TASKS)).select(
        "user_erp_id", "punch_date", "transaction_id", "day_start_type", "in_time", "out_time", "latitude",
        "longitude", "activity_type", "created_at", "updated_at")


def stream_first_in_last_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = tables(spark, tables_dir)
    lake = Lake.fresh(spark)
    stream = file_stream(spark, src.path("daily_tasks"), schemas.DAILY_TASKS)
    _await(first_in_last_out.start(lake, stream, _checkpoint(lake, "first_in_last_out")))
    return first_in_last_out.resolved(lake, src.sales_mapping)


def stream_crm_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = tables(spark, tables_dir)
    lake = Lake.fresh(spark)
    stream = file_stream(spark, src.path("crm_pairs"), schemas.CRM_PAIRS)
    _await(crm_sync.start(lake, stream, src.crm_mapping, RUN, _checkpoint(lake, "crm_sync")))
    return lake.read("crm_daily", keep_layout=True).select(*crm_sync.KEPT_COLUMNS)


def stream_clock_to_hr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct punches in the HR outbox once the clocks' rows went through the punch log to it."""
    src = tables(spark, tables_dir)
    lake = lake_with(spark, src, ["punch_log", "export_cursors", "hr_outbox"])
    stream = file_stream(spark, src.path("device_logs"), schemas.DEVICE_LOGS)
    _await(clock_to_hr.start(lake, stream, RUN, _checkpoint(lake, "clock_to_hr")))
    return lake.read("hr_outbox").select("emp_id", "punch_date_time").distinct()
