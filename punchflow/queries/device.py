"""Clock-device queries: shard reads, the import mark and page, the upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchflow.functions.ids import id_as_number
from punchflow.functions.times import day_parts, to_stored_time
from punchflow.operators import incremental as I
from punchflow.operators.punches import key_counts
from punchflow.operators.reports import not_imported
from punchflow.operators.sequence import number_rows
from punchflow.operators.upsert import max_log_id
from punchflow.plans import device_import as P
from punchflow.plans.punch_changes import feed
from punchflow.queries import CATCH_UP_MONTH, RUN, lake_with, tables

PUNCH_COLUMNS = ["log_id", "device_id", "user_id", "log_date", "log_type", "source_created_date", "source_log_id"]

# Reference SQL (DuckDB).
_NUM = "CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"
_MARK = ("(SELECT COALESCE(MAX(" + _NUM.format(c="source_log_id") + "), 0) FROM punch_log "
         "WHERE log_date > TIMESTAMP '2026-06-01 00:00:00')")
_SHARD = "shard_year = 2026 AND shard_month = 6"

TABLE_SCAN_SQL = "SELECT * FROM punch_log"

MONTHLY_SHARD_SCAN_SQL = f"""
SELECT device_log_id, device_id, user_id, log_date, log_type, created_date FROM device_logs WHERE {_SHARD}"""

CANONICAL_PROJECTION_SQL = f"""
SELECT device_log_id AS source_log_id, device_id, user_id, log_date, log_type, created_date AS source_created_date
FROM device_logs WHERE {_SHARD}"""

TOP_N_BY_ID_SQL = MONTHLY_SHARD_SCAN_SQL + " ORDER BY device_log_id LIMIT 20000"

HIGH_WATER_MARK_SQL = f"SELECT DATE '2026-06-01' AS month_start, {_MARK} AS mark"

INCREMENTAL_PAGE_SCAN_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY device_log_id) AS INTEGER) AS position, *
FROM (SELECT device_log_id, device_id, user_id, log_date, log_type, created_date FROM device_logs
      WHERE {_SHARD} AND device_log_id > {_MARK} ORDER BY device_log_id LIMIT 20000)"""

CAST_ID_TO_INTEGER_SQL = f"SELECT log_id, source_log_id, {_NUM.format(c='source_log_id')} AS source_id_num FROM punch_log"

TIMEZONE_SHIFT_SQL = "SELECT device_log_id, log_date, log_date - INTERVAL 330 MINUTE AS stored_log_date FROM device_logs"

DATE_PARTS_MONTH_START_SQL = """
SELECT d AS day_date, strftime(d, '%d') AS dd, strftime(d, '%m') AS mm, strftime(d, '%Y') AS yyyy,
       CAST(date_trunc('month', d) AS DATE) AS month_start
FROM (SELECT DISTINCT CAST(log_date AS DATE) AS d FROM device_logs)"""

PUNCH_KEY_COUNT_SQL = """
SELECT user_id, log_date, COUNT(*) AS n_rows, COUNT(DISTINCT (shard_year, shard_month)) AS n_shards
FROM device_logs GROUP BY user_id, log_date"""

_NEW_ROWS = f"""
SELECT * FROM device_logs d WHERE {{shard}} AND NOT EXISTS (
  SELECT 1 FROM punch_log p WHERE {_NUM.format(c='p.source_log_id')} = d.device_log_id)"""

ASSIGN_SEQUENCE_IDS_SQL = f"""
SELECT device_log_id, (SELECT MAX(log_id) FROM punch_log) + ROW_NUMBER() OVER (ORDER BY device_log_id) AS new_log_id
FROM ({_NEW_ROWS.format(shard=_SHARD)})"""

_SAME = " AND ".join(f"e.{c} IS NOT DISTINCT FROM w.{c}" for c in PUNCH_COLUMNS[1:])
_UPSERT = f"""
WITH inc AS (SELECT device_id, COALESCE(user_id, '') AS user_id, log_date - INTERVAL 330 MINUTE AS log_date,
                    log_type, created_date AS source_created_date, CAST(device_log_id AS VARCHAR) AS source_log_id,
                    device_log_id AS src FROM ({{rows}})),
w AS (SELECT * FROM inc QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, log_date ORDER BY src DESC) = 1),
kept AS (SELECT e.* FROM punch_log e
         WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.user_id = e.user_id AND w.log_date = e.log_date)
            OR EXISTS (SELECT 1 FROM w WHERE {_SAME})),
fresh AS (SELECT w.* FROM w WHERE NOT EXISTS (SELECT 1 FROM punch_log e WHERE {_SAME}))
SELECT {', '.join(PUNCH_COLUMNS)} FROM kept
UNION ALL
SELECT (SELECT MAX(log_id) FROM punch_log) + ROW_NUMBER() OVER (ORDER BY src) AS log_id,
       {', '.join(PUNCH_COLUMNS[1:])} FROM fresh"""

DEVICE_IMPORT_SQL = _UPSERT.format(rows=f"""
SELECT * FROM device_logs WHERE {_SHARD} AND device_log_id > {_MARK} ORDER BY device_log_id LIMIT 20000""")

PUNCH_UPSERT_SQL = _UPSERT.format(rows=f"SELECT * FROM device_logs WHERE {_SHARD}")

DEVICE_IMPORT_CATCH_UP_SQL = _UPSERT.format(rows=_NEW_ROWS.format(shard="shard_year = 2026 AND shard_month = 5") + f"""
  AND NOT EXISTS (SELECT 1 FROM punch_log q WHERE q.user_id = COALESCE(d.user_id, '')
                  AND q.log_date = d.log_date - INTERVAL 330 MINUTE
                  AND {_NUM.format(c='q.source_log_id')} > d.device_log_id)""")


PUNCH_LOG_CHANGES_SQL = f"""
WITH after AS ({_UPSERT.format(rows="SELECT * FROM device_logs")})
SELECT 'delete' AS change, * FROM punch_log WHERE log_id NOT IN (SELECT log_id FROM after)
UNION ALL
SELECT 'insert' AS change, * FROM after WHERE log_id NOT IN (SELECT log_id FROM punch_log)"""


def _src(spark: SparkSession, tables_dir: str):
    return tables(spark, tables_dir)


def _run_shard(device_logs: DataFrame) -> DataFrame:
    return I.shard(device_logs, RUN.run_year, RUN.run_month)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The punch log exactly as stored, with its declared schema."""
    return _src(spark, tables_dir).punch_log


def monthly_shard_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_shard(_src(spark, tables_dir).device_logs).select(*I.DEVICE_COLUMNS)


def canonical_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-month shard rows under the punch log's column names, values untouched."""
    rows = _run_shard(_src(spark, tables_dir).device_logs)
    return rows.select(F.col("device_log_id").alias("source_log_id"), "device_id", "user_id", "log_date",
                       "log_type", F.col("created_date").alias("source_created_date"))


def top_n_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _run_shard(_src(spark, tables_dir).device_logs).select(*I.DEVICE_COLUMNS)
    return I.smallest_ids(rows, RUN.page_size)


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.high_water_mark(_src(spark, tables_dir).punch_log, RUN.month_start)


def incremental_page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = _src(spark, tables_dir)
    mark = I.mark_value(src.punch_log, RUN.month_start)
    page = I.page_above(_run_shard(src.device_logs).select(*I.DEVICE_COLUMNS), mark, RUN.page_size)
    return I.numbered_page(page).select("position", *I.DEVICE_COLUMNS)


def cast_id_to_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _src(spark, tables_dir).punch_log.select(
        "log_id", "source_log_id", id_as_number("source_log_id").alias("source_id_num"))


def timezone_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _src(spark, tables_dir).device_logs.select(
        "device_log_id", "log_date", to_stored_time("log_date", RUN.offset_minutes).alias("stored_log_date"))


def date_parts_month_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = _src(spark, tables_dir).device_logs.select(F.to_date("log_date").alias("day_date")).distinct()
    return days.select("day_date", *[c.alias(n) for n, c in day_parts("day_date").items()])


def punch_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_counts(_src(spark, tables_dir).device_logs)


def assign_sequence_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New punch-log ids for run-month device rows the punch log lacks."""
    src = _src(spark, tables_dir)
    punch_log = src.punch_log
    fresh = not_imported(_run_shard(src.device_logs).select("device_log_id"), punch_log)
    return number_rows(fresh, ["device_log_id"], "new_log_id", base=max_log_id(punch_log)).select(
        "device_log_id", "new_log_id")


def device_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run-month import run; returns the punch log after it."""
    src = _src(spark, tables_dir)
    lake = lake_with(spark, src, ["punch_log"])
    P.import_page(lake, src.device_logs, RUN)
    return lake.read("punch_log").select(*PUNCH_COLUMNS)


def device_import_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = _src(spark, tables_dir)
    lake = lake_with(spark, src, ["punch_log"])
    P.drain(lake, src.device_logs, RUN)
    return lake.read("punch_log").select(*PUNCH_COLUMNS)


def device_import_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = _src(spark, tables_dir)
    lake = lake_with(spark, src, ["punch_log"])
    P.catch_up(lake, src.device_logs, RUN, *CATCH_UP_MONTH)
    return lake.read("punch_log").select(*PUNCH_COLUMNS)


def punch_log_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed after every device row was imported: what the import removed and added."""
    src = _src(spark, tables_dir)
    lake = lake_with(spark, src, ["punch_log"])
    P.upsert_device_rows(lake, src.device_logs, RUN, "punch_log_changes")
    return feed(lake).select("change", *PUNCH_COLUMNS)


def punch_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run-month shard row upserted, no mark and no page limit."""
    src = _src(spark, tables_dir)
    lake = lake_with(spark, src, ["punch_log"])
    P.upsert_device_rows(lake, _run_shard(src.device_logs), RUN, "punch_upsert")
    return lake.read("punch_log").select(*PUNCH_COLUMNS)
