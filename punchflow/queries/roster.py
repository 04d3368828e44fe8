"""Employee-master queries: decode, active filter, roster replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punchflow import schemas
from punchflow.operators.reports import request_list
from punchflow.plans import roster_refresh as P
from punchflow.queries import RUN, tables
from punchflow.sinks.lake import Lake
from punchflow.sources.roster import active_roster, decode_roster

# Reference SQL (DuckDB).  The employee object layout for from_json.
_DUCK_TYPES = {"StringType()": "VARCHAR", "LongType()": "BIGINT", "BooleanType()": "BOOLEAN"}
_STRUCT = "{" + ", ".join(f'"{k}": "{_DUCK_TYPES[repr(t)]}"' for k, _, t in schemas.ROSTER_FIELDS) + "}"
_ZERO = {"VARCHAR": "''", "BIGINT": "0", "BOOLEAN": "FALSE"}
_COLS = ", ".join(f"COALESCE(e.{k}, {_ZERO[_DUCK_TYPES[repr(t)]]}) AS {n}" for k, n, t in schemas.ROSTER_FIELDS)
_EMPLOYEES = f"""
SELECT page_id, {_COLS}
FROM (SELECT page_id, unnest(from_json(body, '[{_STRUCT}]')) AS e FROM roster_pages)"""
_ACTIVE = "user_erp_id <> '' AND user_status = 'Active'"

ROSTER_JSON_SOURCE_SQL = _EMPLOYEES

ACTIVE_ROSTER_FILTER_SQL = f"SELECT page_id, user_erp_id, user_status FROM ({_EMPLOYEES}) WHERE {_ACTIVE}"

ROSTER_REFRESH_SQL = f"""
SELECT * EXCLUDE (page_id), TIMESTAMP '2026-06-10 22:00:00' AS created_at,
       TIMESTAMP '2026-06-10 22:00:00' AS updated_at
FROM ({_EMPLOYEES}) WHERE {_ACTIVE}"""

ROSTER_SNAPSHOT_REPLACE_SQL = f"""
SELECT user_erp_id, user_name, user_status, manager_erp_id, TIMESTAMP '2026-06-10 22:00:00' AS created_at,
       TIMESTAMP '2026-06-10 22:00:00' AS updated_at
FROM ({_EMPLOYEES}) WHERE {_ACTIVE}"""

TIMELINE_REQUEST_LIST_SQL = f"""
SELECT DISTINCT user_erp_id, request_date
FROM ({_EMPLOYEES}) CROSS JOIN (VALUES (DATE '2026-06-08'), (DATE '2026-06-09'), (DATE '2026-06-10')) v(request_date)
WHERE {_ACTIVE}"""


def roster_json_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_roster(tables(spark, tables_dir).roster_pages)


def active_roster_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_roster(decode_roster(tables(spark, tables_dir).roster_pages)).select(
        "page_id", "user_erp_id", "user_status")


def _refreshed(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake.fresh(spark)
    P.refresh(lake, tables(spark, tables_dir).roster_pages, RUN)
    return lake.read("roster")


def roster_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster after replacing it with the active employees of the snapshot."""
    return _refreshed(spark, tables_dir)


def roster_snapshot_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _refreshed(spark, tables_dir).select(
        "user_erp_id", "user_name", "user_status", "manager_erp_id", "created_at", "updated_at")


def timeline_request_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    active = active_roster(decode_roster(tables(spark, tables_dir).roster_pages))
    return request_list(active, RUN.lookback_dates()).select("user_erp_id", "request_date")
