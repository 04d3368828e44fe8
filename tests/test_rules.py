"""Edge cases of the business rules, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from punchflow import schemas
from punchflow.functions.ids import has_hr_prefix, hr_code, id_as_number
from punchflow.functions.times import parse_timeline_time, timeline_time_status
from punchflow.operators import rollup as R
from punchflow.operators.incremental import cursor_value, high_water_mark, page_above
from punchflow.operators.resolve import resolve_ids
from punchflow.plans.sales_rollup import rollup_punches
from punchflow.sources.roster import active_roster, decode_roster

D = dt.date(2024, 1, 15)
PREV = dt.date(2024, 1, 14)


def t(day, h, m=0):
    return dt.datetime.combine(day, dt.time(h, m))


def test_first_in_last_out_rule(spark):
    rows = [
        ("E1", 0, "Day Start", t(D, 3, 30), t(D, 3, 35)),
        ("E1", 0, "Visit", t(D, 5), t(D, 5, 30)),
        ("E1", 0, "Day End (Normal)", t(D, 12), t(D, 12, 30)),
        ("E1", 1, "Visit", t(D, 14), t(D, 14, 10)),
        ("E2", 0, "Day Start", t(D, 4), t(D, 4, 5)),
        ("E3", 0, "Day End (Normal)", t(D, 11), None),
        ("E4", 0, "Visit", t(PREV, 23), t(D, 0)),
        ("E5", 0, "Day Start", t(PREV, 23, 30), None),
        ("E6", 0, "Day End (Normal)", t(D, 10), t(D, 10, 30)),
        ("E7", 0, "Visit", t(D, 9), t(D, 8)),
    ]
    tasks = spark.createDataFrame(
        [(u, D, typ, act, i, o) for u, typ, act, i, o in rows],
        "user_erp_id string, punch_date date, day_start_type bigint, activity_type string, "
        "in_time timestamp_ntz, out_time timestamp_ntz")
    got = {(r.user_erp_id, r.day_start_type): (r.first_in, r.last_out)
           for r in R.first_in_last_out(tasks).collect()}
    assert got == {
        ("E1", 0): (t(D, 3, 30), t(D, 12, 30)),
        ("E1", 1): (t(D, 14), t(D, 14, 10)),
        ("E2", 0): (t(D, 4), t(D, 4)),
        ("E3", 0): (None, t(D, 11)),
        ("E4", 0): (None, None),
        ("E5", 0): (None, t(PREV, 23, 30)),
        ("E6", 0): (t(D, 10, 30), t(D, 10, 30)),
        ("E7", 0): (t(D, 9), t(D, 8)),
    }
    run_ts = dt.datetime(2024, 1, 15, 22)
    filled = {r.user_erp_id + str(r.day_start_type): (r.in_time, r.out_time, r.is_imputed)
              for r in R.filled_pairs(R.first_in_last_out(tasks), run_ts).collect()}
    assert filled["E40"] == (run_ts, run_ts, True)
    assert filled["E30"] == (t(D, 11), t(D, 11), False)
    kept = [r.user_erp_id for r in R.filled_pairs_or_drop(R.first_in_last_out(tasks)).collect()]
    assert "E4" not in kept and len(kept) == 7
    groups = R.first_in_last_out(tasks).withColumn("employee_id", F.col("user_erp_id"))
    punches = sorted((r.user_id for r in rollup_punches(groups).collect()))
    assert punches == ["E1"] * 4 + ["E2", "E3", "E5", "E6", "E7", "E7"]


def test_timeline_time_texts(spark):
    cases = {
        "2024-01-15T09:00:00": ("valid", dt.datetime(2024, 1, 15, 9)),
        "2024-01-15T09:00:00.123": ("valid", dt.datetime(2024, 1, 15, 9, 0, 0, 123000)),
        "2024-01-15T09:00:00.1234567": ("valid", dt.datetime(2024, 1, 15, 9, 0, 0, 123456)),
        "0001-01-01T00:00:00": ("missing", None),
        "0001-01-01T00:00:00Z": ("missing", None),
        "": ("invalid", None),
        "2024-01-15": ("invalid", None),
        "2024-01-15T09:00:00Z": ("invalid", None),
        "0000-00-00 00:00:00": ("invalid", None),
        "2024-02-30T09:00:00": ("invalid", None),
        "2024-01-15 09:00:00": ("invalid", None),
        "2024-01-15T09:00:00\n": ("invalid", None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: (r.s, r.v) for r in df.select("t", timeline_time_status("t").alias("s"),
                                              parse_timeline_time("t").alias("v")).collect()}
    assert got == cases


def _resolve(spark, mapping_rows):
    src = spark.createDataFrame([("a",), ("b",), (None,)], "eng_id string")
    mapping = spark.createDataFrame(mapping_rows, "employee_id string, new_e_code string")
    out = resolve_ids(src, "eng_id", mapping, "employee_id", one_code_per_key=False).collect()
    mapped = sorted(r.employee_id for r in out if r.is_mapped)
    unmapped = sorted((r.employee_id for r in out if not r.is_mapped), key=str)
    return mapped, unmapped


def test_id_resolution_null_aware(spark):
    assert _resolve(spark, [("a", "1")]) == (["1"], ["b"])
    assert _resolve(spark, [("a", "1"), ("a", "2")]) == (["1", "2"], ["b"])
    assert _resolve(spark, [("a", "1"), (None, "9")]) == (["1"], [])
    assert _resolve(spark, []) == ([], sorted(["a", "b", None], key=str))


def test_sales_mapping_takes_smallest_code(spark):
    groups = spark.createDataFrame([("a",)], "user_erp_id string")
    mapping = spark.createDataFrame([("a", "2"), ("a", "1"), ("a", None)], "sales_id string, new_e_code string")
    out = resolve_ids(groups, "user_erp_id", mapping, "sales_id", one_code_per_key=True).collect()
    assert [(r.employee_id, r.is_mapped) for r in out] == [("1", True)]


def test_numeric_ids_and_codes(spark):
    df = spark.createDataFrame([("9",), ("10",), ("0012",), ("12abc",), ("",), (" 5",), ("-3",),
                                ("99999999999999999999",), ("MAN-1234",)], "s string")
    got = [r.n for r in df.select(id_as_number("s").alias("n")).collect()]
    assert got == [9, 10, 12, None, None, None, None, None, None]
    codes = spark.createDataFrame([("50001",), ("60002T",), ("7000399",), ("40004",), (" 5000",), ("",)],
                                  "u string")
    rows = codes.select("u", has_hr_prefix("u").alias("hr"), hr_code("u").alias("c")).collect()
    assert [(r.hr, r.c) for r in rows] == [(True, "50001"), (True, "60002"), (True, "70003"),
                                          (False, "40004"), (False, " 5000"), (False, "")]


def test_mark_month_edge_and_paging(spark):
    june = dt.datetime(2026, 6, 1)
    log = spark.createDataFrame(
        [("9", june + dt.timedelta(hours=1)), ("10", june + dt.timedelta(hours=2)), ("99", june)],
        "source_log_id string, log_date timestamp_ntz")
    assert high_water_mark(log, june.date()).first().mark == 10
    edge = spark.createDataFrame([("5", june)], "source_log_id string, log_date timestamp_ntz")
    assert high_water_mark(edge, june.date()).first().mark == 0
    ids = spark.createDataFrame([(i,) for i in range(1, 6)], "device_log_id bigint")
    assert [r.device_log_id for r in page_above(ids, 2, 2).collect()] == [3, 4]


def test_cursor_defaults_to_zero(spark):
    cursors = spark.createDataFrame([("other", 5, dt.datetime(2026, 1, 1))], schemas.EXPORT_CURSORS)
    assert cursor_value(cursors).first().value == 0


def test_roster_active_filter(spark):
    # Made-up employee objects for the test.
    body = ('[{"UserErpId":"E1","UserStatus":"Active"},{"UserErpId":"","UserStatus":"Active"},'
            '{"UserErpId":"E2","UserStatus":"active"},{"UserErpId":"E3","UserStatus":"Active "},'
            '{"UserErpId":" ","UserStatus":"Active","Unknown":1},{"UserStatus":"Active"}]')
    pages = spark.createDataFrame([(1, dt.datetime(2026, 6, 10), body)], schemas.ROSTER_PAGES)
    emps = decode_roster(pages)
    assert emps.count() == 6
    assert emps.where(F.col("user_erp_id") == "").count() == 2
    assert sorted(r.user_erp_id for r in active_roster(emps).collect()) == [" ", "E1"]


def test_case_insensitive_matching_on_request(spark):
    src = spark.createDataFrame([("fs000001",), ("FS000002",)], "user_erp_id string")
    mapping = spark.createDataFrame([("FS000001", "50001")], "sales_id string, new_e_code string")
    exact = resolve_ids(src, "user_erp_id", mapping, "sales_id", one_code_per_key=True).collect()
    assert sorted((r.user_erp_id, r.is_mapped) for r in exact) == [("FS000002", False), ("fs000001", False)]
    ci = resolve_ids(src, "user_erp_id", mapping, "sales_id", one_code_per_key=True, collation="UNICODE_CI").collect()
    got = sorted((r.user_erp_id, r.employee_id, r.is_mapped) for r in ci)
    assert got == [("FS000002", "FS000002", False), ("fs000001", "50001", True)]
