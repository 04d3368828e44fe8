"""Shifts, payroll corrections, teams, travel and suggested codes, on small rows made up for the tests."""

import datetime as dt

import pytest

from punchflow import schemas
from punchflow.operators import shifts, teams, travel
from punchflow.operators.resolve import suggested_codes


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def clock(spark, *rows):
    """Device rows from (user, time, arrival, device)."""
    return spark.createDataFrame([(n, device, user, at(time), "in", at(arrival), 2026, 5) for n, (user, time, arrival, device) in enumerate(rows)],
                                 schemas.DEVICE_LOGS)


def test_a_night_shift_stays_whole_and_a_pause_of_exactly_twelve_hours_ends_none(spark):
    rows = clock(spark, ("50001", "2026-05-01 20:00:00", "2026-05-01 20:00:00", 1), ("50001-B", "2026-05-02 04:00:00", "2026-05-02 04:00:00", 1),
                 ("50001", "2026-05-02 04:00:00", "2026-05-03 00:00:00", 2),  # the same punch from another clock
                 ("50001", "2026-05-02 10:30:00", "2026-05-02 16:00:00", None),  # 16:00 local time, from an app
                 ("50001", "2026-05-03 04:00:01", "2026-05-03 04:00:01", 1), ("40001", "2026-05-01 20:00:00", "2026-05-01 20:00:00", 1),
                 (None, "2026-05-01 20:00:00", "2026-05-01 20:00:00", 1), (" 5000", "2026-05-01 20:00:00", "2026-05-01 20:00:00", 1))
    found = {tuple(r) for r in shifts.work_shifts(shifts.staff_punches(rows)).collect()}
    assert found == {("50001", dt.date(2026, 5, 1), at("2026-05-01 20:00:00"), at("2026-05-02 16:00:00"), 3),
                     ("50001", dt.date(2026, 5, 3), at("2026-05-03 04:00:01"), at("2026-05-03 04:00:01"), 1)}


def test_only_late_punches_that_move_a_day_s_ends_are_corrections(spark):
    known, late = "2026-05-31 23:59:59", "2026-06-01 00:00:00"
    rows = clock(spark, ("50001", "2026-05-04 09:00:00", known, 1), ("50001", "2026-05-04 17:00:00", known, 1), ("50001", "2026-05-04 12:00:00", late, 1),
                 ("50001", "2026-05-04 09:00:00", late, 1),  # changes nothing
                 ("50002", "2026-05-04 09:00:00", known, 1), ("50002", "2026-05-04 18:00:00", late, 1),
                 ("50003", "2026-05-04 09:00:00", late, 1), ("50003", "2026-06-01 00:00:00", late, 1),
                 ("50004", "2026-04-30 18:30:00", late, None))  # an app's midnight of May 1
    found = {r.emp_id: tuple(r)[1:] for r in shifts.payroll_corrections(shifts.staff_punches(rows), dt.date(2026, 5, 1), at(late)).collect()}
    nine, six, midnight = at("2026-05-04 09:00:00"), at("2026-05-04 18:00:00"), at("2026-05-01 00:00:00")
    assert found == {"50002": (dt.date(2026, 5, 4), nine, nine, nine, six), "50003": (dt.date(2026, 5, 4), None, None, nine, nine),
                     "50004": (dt.date(2026, 5, 1), None, None, midnight, midnight)}


def tasks(spark, *rows):
    """Activities from (employee, day, time, latitude, longitude)."""
    day = dt.datetime(2026, 6, 1)
    return spark.createDataFrame([(user, dt.date.fromisoformat(date), n, 0, time and at(f"{date} {time}"), None, lat, lon, "Visit", day, day)
                                  for n, (user, date, time, lat, lon) in enumerate(rows)], schemas.DAILY_TASKS)


def test_managers_in_a_circle_lead_themselves_and_each_person_counts_once(spark):
    people = [("A", "B", True), ("B", "code-of-A", True), ("C", "B", False), ("D", "C", True), ("D", "B", False), ("E", "", True), ("F", "gone", False)]
    active = spark.createDataFrame(people, "user_erp_id string, manager_erp_id string, is_field_user boolean")
    mapping = spark.createDataFrame([("A", "code-of-A"), ("A", None), (None, "B")], schemas.SALES_MAPPING)
    done = tasks(spark, ("A", "2026-06-01", None, 0.0, 0.0), ("A", "2026-06-01", None, 0.0, 0.0), ("C", "2026-06-01", None, 0.0, 0.0),
                 ("E", "2026-06-02", None, 0.0, 0.0))
    found = {(r.manager_id, r.punch_date.day): (r.team_size, r.n_active) for r in teams.team_activity(active, mapping, done).collect()}
    assert found == {("B", 1): (3, 1), ("B", 2): (3, 0), ("code-of-A", 1): (3, 1), ("code-of-A", 2): (3, 0),
                     ("C", 1): (1, 0), ("C", 2): (1, 0), ("gone", 1): (0, 0), ("gone", 2): (0, 0)}
    assert teams.team_activity(active, mapping, done.limit(0)).count() == 0


def test_ways_are_added_across_hours_and_repeated_stops_count_once(spark):
    day = "2026-06-01"
    rows = tasks(spark, ("A", day, "09:10:00", 0.0, 10.0), ("A", day, "09:50:00", 0.0, 11.0), ("A", day, "09:50:00", 0.0, 11.0),
                 ("A", day, "12:00:00", 1.0, 11.0), ("A", day, "11:00:00", 0.0, 0.0), ("A", day, None, 5.0, 5.0), ("B", day, "09:00:00", 5.0, 5.0))
    found = {r.user_erp_id: (r.n_stops, r.distance_km) for r in travel.travel_distance(rows).collect()}
    degree = 3.141592653589793 * 6371 / 180
    assert found == {"A": (3, pytest.approx(2 * degree)), "B": (1, 0.0)}


def test_codes_are_suggested_for_case_and_outer_spaces_only(spark):
    mapping = spark.createDataFrame([("FS1", "50001"), ("fs1 ", "50002"), ("Fs1", None), ("É1", "50003"), (" ", "50004"), ("F S2", "50005"), (None, "50006")],
                                    schemas.SALES_MAPPING)
    ids = spark.createDataFrame([(i,) for i in (" fs1", " fs1", "FS1", "é1", "", "FS2", None, "\tFS1")], "id string")
    found = {tuple(r) for r in suggested_codes(ids, "id", mapping, "sales_id", "sales").collect()}
    assert found == {("sales", " fs1", "50001", 2), ("sales", " fs1", "50002", 2)}
