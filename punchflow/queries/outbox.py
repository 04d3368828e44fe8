"""HR export queries: cursor, backlog, outbox appends and cursor commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punchflow.functions.ids import hr_code
from punchflow.operators import incremental as I
from punchflow.operators.outbox import last_id, replayed_ids
from punchflow.operators.reports import outbox_gap_report as gap_report
from punchflow.plans import hr_export as P
from punchflow.queries import RUN, lake_with, tables

# Reference SQL (DuckDB).
_CURSOR = "(SELECT COALESCE(MAX(value), 0) FROM export_cursors WHERE name = 'hr_export_last_id')"
_HR = "(starts_with(user_id, '5') OR starts_with(user_id, '6') OR starts_with(user_id, '7'))"
_OUTBOX_ROW = ("log_id AS id, substr(user_id, 1, 5) AS emp_id, log_date AS punch_date_time, "
               "TIMESTAMP '2026-06-10 22:00:00' AS created_at, TIMESTAMP '2026-06-10 22:00:00' AS updated_at, "
               "'0' AS is_read")

CURSOR_LOOKUP_SQL = f"SELECT 'hr_export_last_id' AS name, {_CURSOR} AS value"

ID_PREFIX_FILTER_SQL = f"SELECT log_id, user_id, log_date FROM punch_log WHERE {_HR}"

TRUNCATE_USER_ID_SQL = "SELECT DISTINCT user_id, substr(user_id, 1, 5) AS emp_id FROM punch_log"

OUTBOX_SCAN_SQL = f"""
SELECT log_id, user_id, log_date, ROW_NUMBER() OVER (ORDER BY log_id) AS export_seq
FROM punch_log WHERE log_id > {_CURSOR} AND {_HR}"""

BATCH_LAST_ID_SQL = f"""
SELECT {_CURSOR} AS previous, MAX(log_id) AS last_id, COUNT(*) AS n_rows
FROM punch_log WHERE log_id > {_CURSOR} AND {_HR}"""

HR_EXPORT_SQL = f"""
SELECT {_OUTBOX_ROW} FROM punch_log
WHERE log_id > {_CURSOR} AND {_HR} AND log_id NOT IN (SELECT id FROM hr_outbox)"""

OUTBOX_APPEND_SQL = f"""
SELECT {_OUTBOX_ROW} FROM punch_log WHERE {_HR} AND log_id NOT IN (SELECT id FROM hr_outbox)"""

CURSOR_COMMIT_SQL = f"""
WITH n AS (SELECT MAX(log_id) AS v FROM punch_log WHERE log_id > {_CURSOR} AND {_HR})
SELECT name, value, updated_at FROM export_cursors
WHERE (SELECT v FROM n) IS NULL OR name IS DISTINCT FROM 'hr_export_last_id'
UNION ALL
SELECT 'hr_export_last_id', v, TIMESTAMP '2026-06-10 22:00:00' FROM n WHERE v IS NOT NULL"""

OUTBOX_GAP_REPORT_SQL = f"""
SELECT log_id, user_id, log_date FROM punch_log
WHERE log_id <= {_CURSOR} AND {_HR} AND log_id NOT IN (SELECT id FROM hr_outbox)"""

OUTBOX_REPLAY_DUPLICATES_SQL = """
SELECT id, COUNT(*) AS n_rows, MIN(created_at) AS first_created_at, MAX(created_at) AS last_created_at,
       COUNT(DISTINCT (emp_id, punch_date_time)) = 1 AS same_values
FROM hr_outbox GROUP BY id HAVING COUNT(*) >= 2"""


def cursor_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.cursor_value(tables(spark, tables_dir).export_cursors, RUN.cursor_name)


def id_prefix_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.eligible_for_hr(tables(spark, tables_dir).punch_log, RUN.hr_prefixes).select(
        "log_id", "user_id", "log_date")


def truncate_user_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = tables(spark, tables_dir).punch_log.select("user_id").distinct()
    return ids.select("user_id", hr_code("user_id", RUN.hr_code_length).alias("emp_id"))


def outbox_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = tables(spark, tables_dir)
    cursor = I.read_cursor(src.export_cursors, RUN.cursor_name)
    rows = I.backlog(src.punch_log, cursor, RUN.hr_prefixes).select("log_id", "user_id", "log_date")
    return I.numbered_backlog(rows).select("log_id", "user_id", "log_date", "export_seq")


def batch_last_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = tables(spark, tables_dir)
    cursor = I.read_cursor(src.export_cursors, RUN.cursor_name)
    return last_id(I.backlog(src.punch_log, cursor, RUN.hr_prefixes), cursor)


def hr_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One export run; returns the rows appended to the outbox."""
    src = tables(spark, tables_dir)
    lake = lake_with(spark, src, ["export_cursors", "hr_outbox"])
    appended, _ = P.export(lake, RUN, punch_log=src.punch_log)
    return appended


def outbox_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refill: every eligible punch the outbox lacks, whatever the cursor."""
    src = tables(spark, tables_dir)
    lake = lake_with(spark, src, ["hr_outbox"])
    return P.refill(lake, RUN, punch_log=src.punch_log)


def cursor_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cursor table after an export run commits."""
    src = tables(spark, tables_dir)
    lake = lake_with(spark, src, ["export_cursors", "hr_outbox"])
    P.export(lake, RUN, punch_log=src.punch_log)
    return lake.read("export_cursors")


def outbox_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = tables(spark, tables_dir)
    return gap_report(src.punch_log, src.hr_outbox, I.read_cursor(src.export_cursors, RUN.cursor_name))


def outbox_replay_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replayed_ids(tables(spark, tables_dir).hr_outbox)
