"""Operational reports: mapping health, import and export gaps, lateness, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchflow.operators import reports as R
from punchflow.operators.crm import classify_pairs, current_day, previous_day, resolve_engineers
from punchflow.operators.resolve import conflicting_keys, distinct_keys
from punchflow.operators.incremental import read_cursor
from punchflow.plans.republish import republish
from punchflow.queries import RUN, lake_with, tables
from punchflow.queries.outbox import _CURSOR
from punchflow.queries.roster import _ACTIVE, _EMPLOYEES
from punchflow.queries.timeline import _DOCS
from punchflow.queries.crm import _RESOLVED_SQL, _reason
from punchflow.sources.roster import active_roster, decode_roster, is_active
from punchflow.sources.timeline import decode_timeline

# Reference SQL (DuckDB).
_NUM = "CASE WHEN regexp_full_match(source_log_id, '[0-9]+') THEN TRY_CAST(source_log_id AS BIGINT) END"

DISTINCT_MAPPING_KEYS_SQL = """
SELECT 'sales' AS mapping, sales_id AS source_id, COUNT(*) AS n_rows FROM sales_mapping GROUP BY sales_id
UNION ALL
SELECT 'crm', employee_id, COUNT(*) FROM crm_mapping GROUP BY employee_id"""

MAPPING_CONFLICTS_SQL = """
SELECT mapping, source_id, COUNT(*) AS n_codes, list_sort(list(code)) AS codes FROM (
  SELECT DISTINCT 'sales' AS mapping, sales_id AS source_id, new_e_code AS code FROM sales_mapping
  WHERE sales_id IS NOT NULL AND new_e_code IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'crm', employee_id, new_e_code FROM crm_mapping
  WHERE employee_id IS NOT NULL AND new_e_code IS NOT NULL)
GROUP BY mapping, source_id HAVING COUNT(*) >= 2"""

UNMAPPED_SOURCE_IDS_SQL = """
SELECT 'sales' AS system, user_erp_id AS source_id, COUNT(*) AS n_rows, MIN(punch_date) AS first_day,
       MAX(punch_date) AS last_day
FROM daily_tasks t WHERE user_erp_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sales_mapping m WHERE m.sales_id = t.user_erp_id)
GROUP BY user_erp_id
UNION ALL
SELECT 'crm', eng_id, COUNT(*), MIN(punch_date), MAX(punch_date)
FROM crm_pairs p WHERE eng_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM crm_mapping m WHERE m.employee_id = p.eng_id)
GROUP BY eng_id"""

DAILY_PUNCH_SUMMARY_SQL = """
SELECT user_id, CAST(log_date + INTERVAL 330 MINUTE AS DATE) AS local_day,
       MIN(log_date + INTERVAL 330 MINUTE) AS first_punch, MAX(log_date + INTERVAL 330 MINUTE) AS last_punch,
       COUNT(*) AS n_punches
FROM punch_log GROUP BY ALL"""

IMPORT_GAP_REPORT_SQL = f"""
WITH ids AS (SELECT DISTINCT {_NUM} AS id FROM punch_log),
j AS (SELECT d.shard_year, d.shard_month, d.device_log_id, ids.id IS NULL AS missing
      FROM device_logs d LEFT JOIN ids ON ids.id = d.device_log_id)
SELECT shard_year, shard_month, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE missing) AS n_missing,
       MIN(device_log_id) FILTER (WHERE missing) AS min_missing_id,
       MAX(device_log_id) FILTER (WHERE missing) AS max_missing_id
FROM j GROUP BY shard_year, shard_month"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT *, CAST(trunc((epoch_us(created_date) - epoch_us(log_date)) / 1000000.0) AS BIGINT) AS delay
           FROM device_logs)
SELECT shard_year, shard_month, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE delay > 3600) AS n_late_hour,
       COUNT(*) FILTER (WHERE delay > 86400) AS n_late_day,
       COUNT(*) FILTER (WHERE year(log_date) <> shard_year OR month(log_date) <> shard_month) AS n_other_month,
       MAX(delay) AS max_delay_seconds
FROM d GROUP BY shard_year, shard_month"""

_CRM_COUNTS = _RESOLVED_SQL + f"SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE ({_reason()}) IS NOT NULL) AS skipped FROM r"
RUN_COUNTS_SQL = f"""
SELECT 'crm_previous_day' AS job, * FROM ({_CRM_COUNTS.replace("{where}", "punch_date = DATE '2026-06-09'")})
UNION ALL
SELECT 'crm_current_day', * FROM ({_CRM_COUNTS.replace("{where}", "punch_date >= DATE '2026-06-10'")})
UNION ALL
SELECT 'roster', COUNT(*), COUNT(*) FILTER (WHERE NOT ({_ACTIVE})) FROM ({_EMPLOYEES})
UNION ALL
SELECT 'timeline', * FROM ({_DOCS} SELECT COUNT(*), COUNT(*) FILTER (WHERE reason IS NOT NULL) FROM s)"""

ROSTER_TIMELINE_COVERAGE_SQL = _DOCS + f""",
req AS (SELECT DISTINCT user_erp_id, request_date
        FROM ({_EMPLOYEES}) CROSS JOIN (VALUES (DATE '2026-06-08'), (DATE '2026-06-09'), (DATE '2026-06-10')) v(request_date)
        WHERE {_ACTIVE})
SELECT req.user_erp_id, req.request_date, COUNT(s.fetch_id) AS n_fetches,
       COUNT(s.fetch_id) FILTER (WHERE s.reason IS NULL) AS n_accepted, MAX(s.fetched_at) AS last_fetched_at
FROM req LEFT JOIN s ON s.request_erp_id = req.user_erp_id AND s.request_date = req.request_date
GROUP BY req.user_erp_id, req.request_date"""


EXPORT_LATENCY_REPORT_SQL = """
WITH j AS (SELECT CAST(o.created_at AS DATE) AS export_day,
                  (epoch_us(o.created_at) - epoch_us(p.source_created_date)) / 1e6 AS s
           FROM hr_outbox o LEFT JOIN punch_log p ON p.log_id = o.id)
SELECT export_day, COUNT(*) AS n_sent, COUNT(s) AS n_with_arrival, AVG(s) AS avg_latency_seconds,
       MAX(s) AS max_latency_seconds, COUNT(*) FILTER (WHERE s > 17 * 60) AS n_over_target
FROM j GROUP BY export_day"""


PUNCH_DELIVERY_STATUS_SQL = f"""
WITH k AS (SELECT COALESCE(user_id, '') AS user_id, log_date, MIN(created_date) AS first_arrival
           FROM device_logs GROUP BY ALL),
i AS (SELECT p.user_id, p.log_date + INTERVAL 330 MINUTE AS log_date, MAX(p.log_id) AS last_id,
             MIN(o.created_at) AS sent_at, COUNT(o.id) > 0 AS sent
      FROM punch_log p LEFT JOIN hr_outbox o ON o.id = p.log_id GROUP BY ALL)
SELECT k.user_id, k.log_date, first_arrival,
       CASE WHEN last_id IS NULL THEN 'not_imported' WHEN sent THEN 'sent' WHEN NOT regexp_matches(k.user_id, '^[567]')
            THEN 'not_for_hr' WHEN last_id > {_CURSOR} THEN 'waiting' ELSE 'lost' END AS status, sent_at
FROM k LEFT JOIN i ON i.user_id = k.user_id AND i.log_date = k.log_date"""

REPUBLISH_REMAPPED_PUNCHES_SQL = """
WITH m AS (SELECT sales_id AS source_id, MIN(new_e_code) AS code FROM sales_mapping GROUP BY sales_id
           UNION SELECT employee_id, new_e_code FROM crm_mapping)
SELECT DISTINCT code AS user_id, log_date, TIMESTAMP '2026-06-10 22:00:00' AS created_date
FROM device_logs d JOIN m ON m.source_id = d.user_id
WHERE device_id IS NULL AND code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM device_logs e WHERE e.user_id = code AND e.log_date = d.log_date)"""


def punch_delivery_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each clock punch got on its way to HR."""
    src = tables(spark, tables_dir)
    cursor = read_cursor(src.export_cursors, RUN.cursor_name)
    return R.delivery_status(src.device_logs, src.punch_log, src.hr_outbox, cursor, RUN.offset_minutes)


def republish_remapped_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app punches published again under the code that their source id has got since."""
    src = tables(spark, tables_dir)
    lake = lake_with(spark, src, ["device_logs"])
    return republish(lake, src.sales_mapping, src.crm_mapping, RUN).select("user_id", "log_date", "created_date")


def distinct_mapping_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = tables(spark, tables_dir)
    return distinct_keys(src.sales_mapping, "sales_id", "sales").unionByName(
        distinct_keys(src.crm_mapping, "employee_id", "crm"))


def mapping_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = tables(spark, tables_dir)
    return conflicting_keys(src.sales_mapping, "sales_id", "sales").unionByName(
        conflicting_keys(src.crm_mapping, "employee_id", "crm"))


def unmapped_source_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = tables(spark, tables_dir)
    return R.unmapped_activity(src.daily_tasks, "user_erp_id", src.sales_mapping, "sales_id", "sales").unionByName(
        R.unmapped_activity(src.crm_pairs, "eng_id", src.crm_mapping, "employee_id", "crm"))


def daily_punch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_punch_summary(tables(spark, tables_dir).punch_log, RUN.offset_minutes)


def import_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = tables(spark, tables_dir)
    return R.import_gap_report(src.device_logs, src.punch_log)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.late_arrival_report(tables(spark, tables_dir).device_logs)


def approx_upload_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.upload_delay_quantiles(tables(spark, tables_dir).device_logs)


def approx_daily_active_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_active_badges(tables(spark, tables_dir).device_logs)


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and skipped rows of the CRM, roster and timeline runs."""
    src = tables(spark, tables_dir)

    def crm_counts(pairs: DataFrame, job: str) -> DataFrame:
        classified = classify_pairs(resolve_engineers(pairs, src.crm_mapping))
        return classified.agg(F.count(F.lit(1)).alias("total"),
                              F.count_if(F.col("reason").isNotNull()).alias("skipped")).select(
            F.lit(job).alias("job"), "total", "skipped")

    roster = decode_roster(src.roster_pages).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(~is_active()).alias("skipped")).select(
        F.lit("roster").alias("job"), "total", "skipped")
    timeline = decode_timeline(src.timeline_docs).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(~F.col("accepted")).alias("skipped")).select(
        F.lit("timeline").alias("job"), "total", "skipped")
    pairs = src.crm_pairs
    return (crm_counts(previous_day(pairs, RUN.run_date), "crm_previous_day")
            .unionByName(crm_counts(current_day(pairs, RUN.run_date), "crm_current_day"))
            .unionByName(roster).unionByName(timeline))


def roster_timeline_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active employee and look-back day: fetches landed, usable, latest."""
    src = tables(spark, tables_dir)
    requests = R.request_list(active_roster(decode_roster(src.roster_pages)), RUN.lookback_dates())
    docs = src.timeline_docs.where(F.col("request_date").isin(RUN.lookback_dates()))
    return R.timeline_coverage(requests, decode_timeline(docs))


def export_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export day: punches sent to HR and their delay after the clock upload."""
    src = tables(spark, tables_dir)
    return R.export_latency(src.punch_log, src.hr_outbox)
