"""Payroll and field-team queries: shifts, late corrections, team activity, travel, missing codes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from punchflow.operators import shifts, teams, travel
from punchflow.operators.resolve import suggested_codes
from punchflow.queries import RUN, tables
from punchflow.queries.roster import _ACTIVE, _EMPLOYEES
from punchflow.sources.roster import active_roster, decode_roster

#: The last closed payroll month, and when it was closed.
PAYROLL_MONTH, PAYROLL_CLOSED = dt.date(2026, 5, 1), dt.datetime(2026, 6, 1)

# Reference SQL (DuckDB).
_PUNCHES = """
WITH p AS (SELECT left(user_id, 5) AS emp_id, created_date,
                  CASE WHEN device_id IS NULL THEN log_date + INTERVAL 330 MINUTE ELSE log_date END AS t
           FROM device_logs WHERE regexp_matches(user_id, '^[567]'))"""

WORK_SHIFTS_SQL = _PUNCHES + """,
g AS (SELECT *, COALESCE(t - LAG(t) OVER w > INTERVAL 12 HOUR, TRUE) AS starts
      FROM (SELECT DISTINCT emp_id, t FROM p) WINDOW w AS (PARTITION BY emp_id ORDER BY t)),
s AS (SELECT *, SUM(starts::INT) OVER (PARTITION BY emp_id ORDER BY t) AS shift FROM g)
SELECT emp_id, CAST(MIN(t) AS DATE) AS work_day, MIN(t) AS shift_start, MAX(t) AS shift_end, COUNT(*) AS n_punches
FROM s GROUP BY emp_id, shift"""

PAYROLL_CORRECTIONS_SQL = _PUNCHES + """
SELECT emp_id, CAST(t AS DATE) AS work_day, MIN(t) FILTER (WHERE created_date < TIMESTAMP '2026-06-01') AS closed_first,
       MAX(t) FILTER (WHERE created_date < TIMESTAMP '2026-06-01') AS closed_last, MIN(t) AS new_first, MAX(t) AS new_last
FROM p WHERE year(t) = 2026 AND month(t) = 5 GROUP BY ALL
HAVING closed_first IS DISTINCT FROM new_first OR closed_last IS DISTINCT FROM new_last"""

TEAM_ACTIVITY_SQL = f"""
WITH RECURSIVE a AS (SELECT * FROM ({_EMPLOYEES}) WHERE {_ACTIVE}),
codes AS (SELECT user_erp_id, user_erp_id AS code FROM a
          UNION SELECT sales_id, new_e_code FROM sales_mapping WHERE new_e_code IS NOT NULL),
team AS (SELECT manager_erp_id AS manager_id, user_erp_id FROM a WHERE manager_erp_id <> ''
         UNION SELECT team.manager_id, a.user_erp_id FROM team JOIN codes USING (user_erp_id) JOIN a ON a.manager_erp_id = codes.code),
field AS (SELECT DISTINCT user_erp_id FROM a WHERE is_field_user),
days AS (SELECT DISTINCT user_erp_id, punch_date FROM daily_tasks)
SELECT manager_id, d.punch_date, COUNT(field.user_erp_id) AS team_size, COUNT(days.user_erp_id) AS n_active
FROM team CROSS JOIN (SELECT DISTINCT punch_date FROM daily_tasks) d LEFT JOIN field ON field.user_erp_id = team.user_erp_id
LEFT JOIN days ON days.user_erp_id = field.user_erp_id AND days.punch_date = d.punch_date
GROUP BY manager_id, d.punch_date"""

FIELD_TRAVEL_DISTANCE_SQL = """
WITH s AS (SELECT DISTINCT user_erp_id, punch_date, in_time, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon
           FROM daily_tasks WHERE in_time IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)),
w AS (SELECT *, LAG(lat) OVER o AS lat0, LAG(lon) OVER o AS lon0 FROM s
      WINDOW o AS (PARTITION BY user_erp_id, punch_date ORDER BY in_time, lat, lon))
SELECT user_erp_id, punch_date, COUNT(*) AS n_stops, COALESCE(SUM(2 * 6371 * asin(sqrt(LEAST(1,
         sin(radians(lat - lat0) / 2) ** 2 + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ** 2)))) FILTER (WHERE lat0 IS NOT NULL), 0) AS distance_km
FROM w GROUP BY user_erp_id, punch_date"""

_NEAR = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
MAPPING_SUGGESTIONS_SQL = f"""
WITH ids AS (SELECT 'sales' AS system, user_erp_id AS source_id, COUNT(*) AS n_rows FROM daily_tasks GROUP BY ALL
             UNION ALL SELECT 'crm', eng_id, COUNT(*) FROM crm_pairs GROUP BY ALL),
keys AS (SELECT 'sales' AS system, sales_id AS k, new_e_code AS code FROM sales_mapping
         UNION ALL SELECT 'crm', employee_id, new_e_code FROM crm_mapping)
SELECT DISTINCT ids.system, source_id, code AS employee_id, n_rows
FROM ids JOIN keys ON keys.system = ids.system AND {_NEAR.format('k')} = {_NEAR.format('source_id')}
WHERE code IS NOT NULL AND trim(source_id, ' ') <> ''
  AND NOT EXISTS (SELECT 1 FROM keys e WHERE e.system = ids.system AND e.k = source_id)"""


def work_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worked shifts of all staff, night shifts whole."""
    return shifts.work_shifts(shifts.staff_punches(tables(spark, tables_dir).device_logs, RUN.offset_minutes))


def payroll_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of the closed payroll month that late punches changed."""
    punches = shifts.staff_punches(tables(spark, tables_dir).device_logs, RUN.offset_minutes)
    return shifts.payroll_corrections(punches, PAYROLL_MONTH, PAYROLL_CLOSED)


def team_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active field employees per manager's whole team and day."""
    src = tables(spark, tables_dir)
    return teams.team_activity(active_roster(decode_roster(src.roster_pages)), src.sales_mapping, src.daily_tasks)


def field_travel_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilometres per field employee and day."""
    return travel.travel_distance(tables(spark, tables_dir).daily_tasks)


def mapping_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes for ids that miss their mapping row by case or outer spaces only."""
    src = tables(spark, tables_dir)
    return suggested_codes(src.daily_tasks, "user_erp_id", src.sales_mapping, "sales_id", "sales").unionByName(
        suggested_codes(src.crm_pairs, "eng_id", src.crm_mapping, "employee_id", "crm"))
