"""Field-sales queries: candidates, first-in/last-out rollups, daily pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchflow.operators import rollup as R
from punchflow.operators.resolve import mapped_only, unmapped_only
from punchflow.plans import sales_rollup
from punchflow.queries import RUN, SALES_RUN, lake_with, tables

# Reference SQL (DuckDB) over views named after the tables.
CANDIDATES_SQL = """
SELECT *,
  CASE WHEN activity_type = 'Day End (Normal)' THEN out_time
       WHEN in_time > CAST(punch_date AS TIMESTAMP) THEN in_time
       WHEN out_time > CAST(punch_date AS TIMESTAMP) THEN out_time END AS in_candidate,
  CASE WHEN activity_type = 'Day Start' THEN in_time
       WHEN out_time > CAST(punch_date AS TIMESTAMP) THEN out_time
       WHEN in_time > CAST(punch_date AS TIMESTAMP) THEN in_time END AS out_candidate
FROM daily_tasks"""

IN_OUT_CANDIDATES_SQL = f"""
SELECT user_erp_id, punch_date, transaction_id, activity_type, in_time, out_time, created_at,
       in_candidate, out_candidate
FROM ({CANDIDATES_SQL})"""

_GROUPS_SQL = f"""
WITH c AS ({CANDIDATES_SQL}),
g AS (SELECT day_start_type, punch_date, user_erp_id, MIN(in_candidate) AS first_in,
             MAX(out_candidate) AS last_out
      FROM c WHERE punch_date >= DATE '{{lower}}' GROUP BY day_start_type, punch_date, user_erp_id),
m AS (SELECT sales_id, MIN(new_e_code) AS code FROM sales_mapping WHERE sales_id IS NOT NULL GROUP BY sales_id),
r AS (
  SELECT m.code AS employee_id, g.*, TRUE AS is_mapped FROM g JOIN m ON g.user_erp_id = m.sales_id
  UNION ALL
  SELECT g.user_erp_id AS employee_id, g.*, FALSE AS is_mapped FROM g
  WHERE g.user_erp_id NOT IN (SELECT sales_id FROM sales_mapping))
"""

FIRST_IN_LAST_OUT_MAPPED_SQL = _GROUPS_SQL.format(lower="2026-06-05") + """
SELECT employee_id, user_erp_id, punch_date, day_start_type, first_in, last_out FROM r WHERE is_mapped"""

FIRST_IN_LAST_OUT_UNMAPPED_SQL = _GROUPS_SQL.format(lower="2026-06-05") + """
SELECT employee_id, user_erp_id, punch_date, day_start_type, first_in, last_out FROM r WHERE NOT is_mapped"""

SALES_RESOLVED_UNION_SQL = _GROUPS_SQL.format(lower="2026-06-05") + """
SELECT employee_id, user_erp_id, punch_date, day_start_type, first_in, last_out, is_mapped FROM r"""

_FILLED = """
  COALESCE(first_in, last_out, TIMESTAMP '2026-06-10 22:00:00') AS in_time,
  COALESCE(last_out, first_in, TIMESTAMP '2026-06-10 22:00:00') AS out_time,
  first_in IS NULL AND last_out IS NULL AS is_imputed"""

FILL_PAIR_OR_NOW_SQL = _GROUPS_SQL.format(lower="2026-06-05") + f"""
SELECT employee_id, user_erp_id, punch_date, day_start_type, {_FILLED} FROM r"""

FILL_PAIR_OR_DROP_SQL = _GROUPS_SQL.format(lower="2026-06-05") + """
SELECT employee_id, user_erp_id, punch_date, day_start_type,
       COALESCE(first_in, last_out) AS in_time, COALESCE(last_out, first_in) AS out_time
FROM r WHERE first_in IS NOT NULL OR last_out IS NOT NULL"""

SALES_ROLLUP_TODAY_SQL = _GROUPS_SQL.format(lower="2026-06-06") + f"""
SELECT employee_id, punch_date, day_start_type, {_FILLED}, is_mapped FROM r"""

SALES_ROLLUP_YESTERDAY_SQL = _GROUPS_SQL.format(lower="2026-06-05") + f"""
SELECT employee_id, punch_date, day_start_type, {_FILLED}, is_mapped FROM r"""

SALES_DAILY_APPEND_SQL = _GROUPS_SQL.format(lower="2026-06-06") + """
SELECT employee_id,
       COALESCE(first_in, last_out, TIMESTAMP '2026-06-10 22:00:00') AS in_time,
       COALESCE(last_out, first_in, TIMESTAMP '2026-06-10 22:00:00') AS out_time,
       TIMESTAMP '2026-06-10 22:00:00' AS created_at, TIMESTAMP '2026-06-10 22:00:00' AS updated_at
FROM r"""

SALES_PUNCHES_SQL = _GROUPS_SQL.format(lower="2026-06-05") + """,
p AS (SELECT DISTINCT employee_id AS user_id, t AS log_date FROM (
        SELECT employee_id, COALESCE(first_in, last_out) AS t FROM r
        UNION ALL SELECT employee_id, COALESCE(last_out, first_in) FROM r)
      WHERE employee_id IS NOT NULL AND t IS NOT NULL)
SELECT user_id, log_date, TIMESTAMP '2026-06-10 22:00:00' AS created_date FROM p
WHERE NOT EXISTS (SELECT 1 FROM device_logs d WHERE d.shard_year = 2026 AND d.shard_month = 6
                  AND d.user_id = p.user_id AND d.log_date = p.log_date)"""

DAY_WINDOW_FILTER_SQL = "SELECT * FROM daily_tasks WHERE punch_date >= DATE '2026-06-05'"

ROLLUP_ORDER_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY day_start_type, user_erp_id COLLATE "C", punch_date) AS position,
       day_start_type, user_erp_id, punch_date
FROM (SELECT DISTINCT day_start_type, user_erp_id, punch_date FROM daily_tasks
      WHERE punch_date >= DATE '2026-06-05')"""

SALES_MAPPED_JOIN_SQL = """
SELECT t.user_erp_id, MIN(m.new_e_code) AS employee_id
FROM (SELECT DISTINCT user_erp_id FROM daily_tasks) t JOIN sales_mapping m ON t.user_erp_id = m.sales_id
GROUP BY t.user_erp_id"""

SALES_UNMAPPED_ANTI_JOIN_SQL = """
SELECT user_erp_id, COUNT(*) AS n_rows FROM daily_tasks
WHERE user_erp_id IS NOT NULL AND user_erp_id NOT IN (SELECT sales_id FROM sales_mapping)
GROUP BY user_erp_id"""


def _tasks_and_mapping(spark: SparkSession, tables_dir: str):
    src = tables(spark, tables_dir)
    return src.daily_tasks, src.sales_mapping


def in_out_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored activity's candidate first-in and last-out times."""
    tasks, _ = _tasks_and_mapping(spark, tables_dir)
    return R.with_candidates(tasks).select(
        "user_erp_id", "punch_date", "transaction_id", "activity_type", "in_time", "out_time", "created_at",
        "in_candidate", "out_candidate")


def day_window_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored activities of the sales 'yesterday' window (lower bound only)."""
    tasks, _ = _tasks_and_mapping(spark, tables_dir)
    return R.day_window(tasks, SALES_RUN.run_date, "yesterday")


def first_in_last_out_mapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    tasks, mapping = _tasks_and_mapping(spark, tables_dir)
    return R.mapped_rollup(R.day_window(tasks, SALES_RUN.run_date, "yesterday"), mapping)


def first_in_last_out_unmapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    tasks, mapping = _tasks_and_mapping(spark, tables_dir)
    return R.unmapped_rollup(R.day_window(tasks, SALES_RUN.run_date, "yesterday"), mapping)


def sales_resolved_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-in and last-out since yesterday, mapped and unmapped together."""
    tasks, mapping = _tasks_and_mapping(spark, tables_dir)
    return R.resolved_rollup(R.day_window(tasks, SALES_RUN.run_date, "yesterday"), mapping)


def fill_pair_or_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    rolled = sales_resolved_union(spark, tables_dir)
    return R.filled_pairs(rolled, RUN.run_ts).select(
        "employee_id", "user_erp_id", "punch_date", "day_start_type", "in_time", "out_time", "is_imputed")


def fill_pair_or_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    rolled = sales_resolved_union(spark, tables_dir)
    return R.filled_pairs_or_drop(rolled).select(
        "employee_id", "user_erp_id", "punch_date", "day_start_type", "in_time", "out_time")


def rollup_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    tasks, _ = _tasks_and_mapping(spark, tables_dir)
    return R.report_order(R.day_window(tasks, SALES_RUN.run_date, "yesterday"))


def sales_mapped_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One employee code per field-sales id found in the activities."""
    tasks, mapping = _tasks_and_mapping(spark, tables_dir)
    ids = tasks.select("user_erp_id").distinct()
    return mapped_only(ids, "user_erp_id", mapping, "sales_id", one_code_per_key=True).select(
        "user_erp_id", "employee_id")


def sales_unmapped_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    tasks, mapping = _tasks_and_mapping(spark, tables_dir)
    counts = tasks.groupBy("user_erp_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return unmapped_only(counts, "user_erp_id", mapping, "sales_id").select("user_erp_id", "n_rows")


def _rollup_job(spark: SparkSession, tables_dir: str, mode: str, publish: bool = True):
    src = tables(spark, tables_dir)
    lake = lake_with(spark, src, ["device_logs"] if publish else [])
    pairs, inserted, _ = sales_rollup.run(lake, src.daily_tasks, src.sales_mapping, SALES_RUN, mode, publish)
    return lake, pairs, inserted


def sales_rollup_today(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's rollup saved as sales daily rows and published as punches."""
    _, pairs, _ = _rollup_job(spark, tables_dir, "today")
    return pairs


def sales_rollup_yesterday(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, pairs, _ = _rollup_job(spark, tables_dir, "yesterday")
    return pairs


def sales_daily_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows today's rollup appends to the sales daily table."""
    lake, _, _ = _rollup_job(spark, tables_dir, "today", publish=False)
    return lake.read("sales_daily")


def sales_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punches the 'yesterday' rollup inserts into the run-month shard."""
    _, _, inserted = _rollup_job(spark, tables_dir, "yesterday")
    return inserted.select("user_id", "log_date", "created_date")
