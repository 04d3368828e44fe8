"""Timeline-response queries: decode, quarantine, flatten, ingest, look-back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchflow.functions.times import parse_timeline_time, timeline_time_status, ts_literal
from punchflow.operators.reports import request_list
from punchflow.plans import timeline_ingest as P
from punchflow.queries import RUN, lake_with, tables
from punchflow.queries.roster import TIMELINE_REQUEST_LIST_SQL
from punchflow.sinks.lake import Lake
from punchflow.sources.roster import active_roster, decode_roster
from punchflow.sources.timeline import (activity_time_texts, decode_timeline, document_summary,
                                        explode_activities, rejected_documents, request_ledger)

# Reference SQL (DuckDB).
_TL_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?"
_ACT = ('[{"TransactionId": "BIGINT", "DayStartType": "BIGINT", "InTime": "VARCHAR", "Latitude": "FLOAT", '
        '"Longitude": "FLOAT", "ActivityType": "VARCHAR", "OutTime": "VARCHAR"}]')


def _valid(t: str) -> str:
    return (f"(regexp_full_match({t}, '{_TL_RE}') "
            f"AND try_strptime(substr({t}, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)")


def _bad(t: str) -> str:
    return f"({t} IS NOT NULL AND NOT contains({t}, '0001-01-01T00:00:00') AND NOT {_valid(t)})"


def _value(t: str) -> str:
    fraction = f"CASE WHEN {t} LIKE '%.%' THEN rpad(substr(split_part({t}, '.', 2), 1, 6), 6, '0') ELSE '0' END"
    return (f"(CASE WHEN {t} IS NOT NULL AND NOT contains({t}, '0001-01-01T00:00:00') AND {_valid(t)} "
            f"THEN try_strptime(substr({t}, 1, 19), '%Y-%m-%dT%H:%M:%S') "
            f"+ to_microseconds(CAST({fraction} AS BIGINT)) END)")


_DOCS = f"""
WITH d0 AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM timeline_docs),
d AS (SELECT *, COALESCE(json_type(jbody) = 'OBJECT', FALSE) AS is_obj FROM d0),
a AS (SELECT fetch_id, generate_subscripts(acts, 1) AS position, unnest(acts) AS a
      FROM (SELECT fetch_id, from_json(json_extract(CASE WHEN is_obj THEN jbody END, '$.UserTimelineDay'), '{_ACT}') AS acts
            FROM d WHERE is_obj)),
b AS (SELECT fetch_id, bool_or({_bad('a.InTime')} OR {_bad('a.OutTime')}) AS bad FROM a GROUP BY fetch_id),
s AS (SELECT d.*, CASE WHEN NOT is_obj THEN 'not_json' WHEN COALESCE(b.bad, FALSE) THEN 'bad_time' END AS reason
      FROM d LEFT JOIN b USING (fetch_id))
"""

TIMELINE_JSON_DECODE_SQL = _DOCS + """
SELECT fetch_id, reason IS NULL AS accepted,
       CASE WHEN reason IS NULL THEN COALESCE(json_extract_string(jbody, '$.ErpId'), '') END AS doc_erp_id,
       CASE WHEN reason IS NULL THEN COALESCE(json_extract_string(jbody, '$.Date'), '') END AS doc_date,
       CASE WHEN reason IS NULL THEN COALESCE(json_extract_string(jbody, '$.EmployeeName'), '') END AS employee_name,
       CASE WHEN reason IS NULL THEN CAST(COALESCE(json_array_length(json_extract(jbody, '$.UserTimelineDay')), 0)
            AS INTEGER) END AS n_activities
FROM s"""

TIMELINE_REJECTS_SQL = _DOCS + """
SELECT fetch_id, request_erp_id, request_date, http_status, reason FROM s WHERE reason IS NOT NULL"""

EXPLODE_TIMELINE_SQL = _DOCS + """
SELECT a.fetch_id, CAST(a.position AS INTEGER) AS position, s.request_erp_id AS user_erp_id,
       s.request_date AS punch_date, COALESCE(a.a.TransactionId, 0) AS transaction_id,
       COALESCE(a.a.DayStartType, 0) AS day_start_type, a.a.InTime AS in_time_text, a.a.OutTime AS out_time_text,
       COALESCE(a.a.ActivityType, '') AS activity_type
FROM a JOIN s USING (fetch_id) WHERE s.reason IS NULL"""

_TASK_VALUES = f"""
       {_value('a.a.InTime')} - INTERVAL 330 MINUTE AS in_time, {_value('a.a.OutTime')} - INTERVAL 330 MINUTE AS out_time,
       COALESCE(a.a.Latitude, 0) AS latitude, COALESCE(a.a.Longitude, 0) AS longitude,
       COALESCE(a.a.ActivityType, '') AS activity_type"""

TIMELINE_INGEST_SQL = _DOCS + f"""
SELECT s.request_erp_id AS user_erp_id, s.request_date AS punch_date, COALESCE(a.a.TransactionId, 0) AS transaction_id,
       COALESCE(a.a.DayStartType, 0) AS day_start_type, {_TASK_VALUES},
       TIMESTAMP '2026-06-10 22:00:00' AS created_at, TIMESTAMP '2026-06-10 22:00:00' AS updated_at
FROM a JOIN s USING (fetch_id) WHERE s.reason IS NULL"""

TIMELINE_INGEST_NEW_SQL = TIMELINE_INGEST_SQL + " AND s.fetched_at >= TIMESTAMP '2026-06-10 12:00:00'"

LATE_DATA_LOOKBACK_SQL = _DOCS + f"""
SELECT user_erp_id, punch_date, transaction_id, day_start_type, in_time, out_time, latitude, longitude, activity_type
FROM (SELECT s.request_erp_id AS user_erp_id, s.request_date AS punch_date,
             COALESCE(a.a.TransactionId, 0) AS transaction_id, COALESCE(a.a.DayStartType, 0) AS day_start_type,
             {_TASK_VALUES},
             ROW_NUMBER() OVER (PARTITION BY s.request_erp_id, s.request_date, COALESCE(a.a.TransactionId, 0)
                                ORDER BY s.fetched_at DESC, s.fetch_id DESC) AS rn
      FROM a JOIN s USING (fetch_id)
      WHERE s.reason IS NULL AND s.request_date BETWEEN DATE '2026-06-08' AND DATE '2026-06-10')
WHERE rn = 1"""

_LOOKBACK_ROWS = f"""
SELECT user_erp_id, punch_date, transaction_id, day_start_type, in_time, out_time, activity_type
FROM (SELECT s.request_erp_id AS user_erp_id, s.request_date AS punch_date,
             COALESCE(a.a.TransactionId, 0) AS transaction_id, COALESCE(a.a.DayStartType, 0) AS day_start_type,
             {_TASK_VALUES},
             ROW_NUMBER() OVER (PARTITION BY s.request_erp_id, s.request_date, COALESCE(a.a.TransactionId, 0)
                                ORDER BY s.fetched_at DESC, s.fetch_id DESC) AS rn
      FROM a JOIN s USING (fetch_id)
      WHERE s.reason IS NULL AND s.request_date BETWEEN DATE '2026-06-08' AND DATE '2026-06-10')
WHERE rn = 1"""

# Look-back days after the rewrite: employees' days with fetched rows take them, the
# others keep their stored tasks; then the first-in / last-out rollup.
SALES_ROLLUP_LOOKBACK_SQL = _DOCS + f""",
nw AS ({_LOOKBACK_ROWS}),
t AS (SELECT user_erp_id, punch_date, day_start_type, in_time, out_time, activity_type FROM daily_tasks
      WHERE punch_date BETWEEN DATE '2026-06-08' AND DATE '2026-06-10'
        AND NOT EXISTS (SELECT 1 FROM nw WHERE nw.user_erp_id = daily_tasks.user_erp_id AND nw.punch_date = daily_tasks.punch_date)
      UNION ALL
      SELECT user_erp_id, punch_date, day_start_type, in_time, out_time, activity_type FROM nw),
c AS (SELECT *,
        CASE WHEN activity_type = 'Day End (Normal)' THEN out_time
             WHEN in_time > CAST(punch_date AS TIMESTAMP) THEN in_time
             WHEN out_time > CAST(punch_date AS TIMESTAMP) THEN out_time END AS in_candidate,
        CASE WHEN activity_type = 'Day Start' THEN in_time
             WHEN out_time > CAST(punch_date AS TIMESTAMP) THEN out_time
             WHEN in_time > CAST(punch_date AS TIMESTAMP) THEN in_time END AS out_candidate
      FROM t),
g AS (SELECT day_start_type, punch_date, user_erp_id, MIN(in_candidate) AS first_in, MAX(out_candidate) AS last_out
      FROM c GROUP BY day_start_type, punch_date, user_erp_id),
m AS (SELECT sales_id, MIN(new_e_code) AS code FROM sales_mapping WHERE sales_id IS NOT NULL GROUP BY sales_id),
r AS (SELECT m.code AS employee_id, g.*, TRUE AS is_mapped FROM g JOIN m ON g.user_erp_id = m.sales_id
      UNION ALL
      SELECT g.user_erp_id AS employee_id, g.*, FALSE AS is_mapped FROM g
      WHERE g.user_erp_id NOT IN (SELECT sales_id FROM sales_mapping))
SELECT employee_id, user_erp_id, punch_date, day_start_type, first_in, last_out, is_mapped,
       COALESCE(first_in, last_out, TIMESTAMP '2026-06-10 22:00:00') AS in_time,
       COALESCE(last_out, first_in, TIMESTAMP '2026-06-10 22:00:00') AS out_time,
       first_in IS NULL AND last_out IS NULL AS is_imputed
FROM r"""

PARSE_MULTI_FORMAT_TIME_SQL = _DOCS + f"""
SELECT time_text,
       CASE WHEN contains(time_text, '0001-01-01T00:00:00') THEN 'missing'
            WHEN {_valid('time_text')} THEN 'valid' ELSE 'invalid' END AS status,
       {_value('time_text')} AS value
FROM (SELECT DISTINCT t AS time_text FROM (SELECT a.InTime AS t FROM a UNION ALL SELECT a.OutTime FROM a)
      WHERE t IS NOT NULL)"""


TIMELINE_REQUEST_LEDGER_SQL = _DOCS + f""",
r AS (SELECT *, http_status = 200 AND reason IS NULL AS usable,
             ROW_NUMBER() OVER (PARTITION BY request_erp_id, request_date
                                ORDER BY http_status = 200 AND reason IS NULL DESC, fetched_at DESC, fetch_id DESC) AS rn FROM s)
SELECT q.user_erp_id, q.request_date,
       CASE WHEN r.fetch_id IS NULL THEN 'open' WHEN r.usable THEN 'answered' ELSE 'failed' END AS state,
       r.fetch_id, r.fetched_at, r.http_status, r.body
FROM ({TIMELINE_REQUEST_LIST_SQL}) q
LEFT JOIN r ON r.rn = 1 AND r.request_erp_id = q.user_erp_id AND r.request_date = q.request_date"""


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_timeline(tables(spark, tables_dir).timeline_docs)


def timeline_json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_summary(_decoded(spark, tables_dir))


def timeline_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_documents(_decoded(spark, tables_dir))


def explode_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_activities(_decoded(spark, tables_dir)).select(
        "fetch_id", "position", "user_erp_id", "punch_date", "transaction_id", "day_start_type",
        "in_time_text", "out_time_text", "activity_type")


def sales_rollup_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales rollup of the look-back days, recomputed after their tasks are rebuilt."""
    src = tables(spark, tables_dir)
    lake = lake_with(spark, src, ["daily_tasks"])
    P.lookback(lake, src.timeline_docs, src.sales_mapping, RUN)
    return lake.read("sales_rollup")


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = tables(spark, tables_dir)
    return request_ledger(request_list(active_roster(decode_roster(src.roster_pages)), RUN.lookback_dates()), src.timeline_docs)


def timeline_request_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request of the look-back days with its latest landed response, if any."""
    return _ledger(spark, tables_dir)


def timeline_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed responses that answer the look-back days' requests, in the landing table's shape."""
    return _ledger(spark, tables_dir).where("state = 'answered'").select(
        "fetch_id", F.col("user_erp_id").alias("request_erp_id"), "request_date", "fetched_at", "http_status", "body")


def parse_multi_format_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct activity time text: valid, missing or invalid, and its value."""
    texts = activity_time_texts(tables(spark, tables_dir).timeline_docs).distinct()
    status = timeline_time_status("time_text")
    return texts.select("time_text", status.alias("status"), parse_timeline_time("time_text").alias("value"))


def timeline_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task rows appended by one ingest of every landed response."""
    lake = Lake.fresh(spark)
    tasks, _ = P.ingest(lake, tables(spark, tables_dir).timeline_docs, RUN)
    return tasks


def timeline_ingest_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task rows that an evening run adds after one at noon: only those of responses landed in between."""
    lake = Lake.fresh(spark)
    docs = tables(spark, tables_dir).timeline_docs
    P.ingest_new(lake, docs.where(F.col("fetched_at") < ts_literal(dt.datetime(2026, 6, 10, 12))), RUN)
    tasks, _ = P.ingest_new(lake, docs, RUN)
    return tasks


def late_data_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rebuilt look-back days of the tasks table."""
    src = tables(spark, tables_dir)
    lake = lake_with(spark, src, ["daily_tasks"])
    rebuilt = P.lookback(lake, src.timeline_docs, src.sales_mapping, RUN)
    return rebuilt.select("user_erp_id", "punch_date", "transaction_id", "day_start_type", "in_time", "out_time",
                          "latitude", "longitude", "activity_type")
