"""Attendance: punch folding against a serial model, hours, check-out, leave."""

# Names, e-mail addresses, phone numbers and messages in this module are made up for the test.

import datetime as dt
import random

import pytest

from helpers import tables
from worklens.plans import attendance

PUNCH = "tenant_id long, user_id long, ts timestamp_ntz, seq long, action string"
ATT = "attendance_id long, tenant_id long, user_id long, date date, clock_in timestamp_ntz, clock_out timestamp_ntz, status string"


def serial_fold(punches):
    rows, rejected = {}, []
    for tenant, user, ts, seq, action in sorted(punches, key=lambda p: (p[1], p[2].date(), p[2], p[3])):
        key = (user, ts.date())
        row = rows.get(key)
        if action == "check_in" and row is None:
            rows[key] = [ts, None]
        elif action == "check_out" and row is not None and row[1] is None:
            row[1] = ts
        elif action == "undo_check_in" and row is not None and row[1] is None:
            del rows[key]
        elif action == "undo_check_out" and row is not None:
            row[1] = None
        else:
            rejected.append(seq)
    return {k: tuple(v) for k, v in rows.items()}, sorted(rejected)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fold_matches_serial_model(spark, seed):
    rng = random.Random(seed)
    actions = ["check_in", "check_out", "undo_check_in", "undo_check_out", "lunch"]
    punches = []
    for seq in range(80):
        day = dt.datetime(2024, 12, rng.randint(1, 3), rng.randint(6, 20), rng.randint(0, 59))
        punches.append((1, rng.randint(1, 3), day, seq, rng.choice(actions)))
    df = spark.createDataFrame(punches, PUNCH)
    got = {(r["user_id"], r["date"]): (r["clock_in"], r["clock_out"])
           for r in attendance.attendance_from_punches(df).collect()}
    want, rejected = serial_fold(punches)
    assert got == want
    assert sorted(r["seq"] for r in attendance.rejected_punches(df).collect()) == rejected


def test_fold_starts_from_stored_row(spark):
    stored = spark.createDataFrame([(1, 1, 5, dt.date(2024, 12, 2), dt.datetime(2024, 12, 2, 9), None, "present")], ATT)
    punches = spark.createDataFrame([(1, 5, dt.datetime(2024, 12, 2, 10), 1, "check_in"),
                                     (1, 5, dt.datetime(2024, 12, 2, 17), 2, "check_out")], PUNCH)
    row = attendance.attendance_from_punches(punches, stored).first()
    assert (row["clock_in"], row["clock_out"]) == (dt.datetime(2024, 12, 2, 9), dt.datetime(2024, 12, 2, 17))


def test_work_hours_round_half_up_and_missing_times(spark):
    t = tables(spark, attendance=(ATT, [
        (1, 1, 5, dt.date(2024, 12, 2), dt.datetime(2024, 12, 2, 9), dt.datetime(2024, 12, 2, 17, 0, 18), "present"),
        (2, 1, 5, dt.date(2024, 12, 3), dt.datetime(2024, 12, 3, 9), None, "present"),
        (3, 1, 5, dt.date(2024, 12, 4), None, None, "absent")]))
    got = {r["attendance_id"]: float(r["work_hours"]) for r in attendance.work_hours(t).collect()}
    assert got == {1: 8.01, 2: 0.0, 3: 0.0}


def test_auto_checkout_only_that_day_and_idempotent(spark):
    day = dt.date(2024, 12, 31)
    t = tables(spark, attendance=(ATT, [
        (1, 1, 5, day, dt.datetime(2024, 12, 31, 9), None, "present"),
        (2, 1, 6, day, None, None, "absent"),
        (3, 1, 7, day, dt.datetime(2024, 12, 31, 9), dt.datetime(2024, 12, 31, 18), "present"),
        (4, 1, 5, dt.date(2024, 12, 30), dt.datetime(2024, 12, 30, 9), None, "present")]))
    out = {r["attendance_id"]: r for r in attendance.daily_auto_checkout(t, day).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1]["clock_out"] == dt.datetime(2024, 12, 31, 23, 59, 59) and out[1]["changed"]
    assert out[2]["changed"] and not out[3]["changed"]
    after = attendance.attendance_after_checkout(t, day)
    again = attendance.daily_auto_checkout(tables(spark, attendance=after), day)
    assert not any(r["changed"] for r in again.collect())
    assert {r["attendance_id"]: r["clock_out"] for r in after.collect()}[4] is None


def test_roster_windows_include_both_ends():
    day = dt.date(2024, 12, 31)
    assert attendance.roster_window("7days", day) == (dt.date(2024, 12, 24), day)
    assert attendance.roster_window("30days", day) == (dt.date(2024, 12, 1), day)
    assert attendance.roster_window("today", day) == (day, day)


def test_leave_calendar_stored_row_wins(spark):
    t = tables(spark, attendance=(ATT, [(1, 1, 5, dt.date(2024, 12, 3), None, None, "present")]))
    leave = spark.createDataFrame(
        [(10, 1, 5, dt.date(2024, 12, 2), dt.date(2024, 12, 4), "approved"),
         (11, 1, 6, dt.date(2024, 12, 2), dt.date(2024, 12, 2), "pending")],
        "id long, tenant_id long, user_id long, start_date date, end_date date, status string")
    out = attendance.leave_calendar(t, leave).collect()
    assert sorted(r["date"] for r in out) == [dt.date(2024, 12, 2), dt.date(2024, 12, 4)]
    assert all(float(r["total_days"]) == 3.0 and r["status"] == "on_leave" for r in out)


def test_timesheets_count_a_day_once(spark):
    day, at = (lambda m, d: dt.date(2024, m, d)), (lambda d, h, m=0, s=0: dt.datetime(2024, 11, d, h, m, s))
    leave = [(1, 5, day(11, 28), day(12, 3), "approved"), (1, 5, day(11, 29), day(11, 30), "approved"), (1, 5, day(12, 4), day(12, 4), "approved"),
             (1, 5, day(12, 10), day(12, 9), "approved"), (1, 5, day(12, 20), day(12, 22), "pending"), (2, 5, day(12, 31), dt.date(2025, 1, 1), "approved")]
    rows = [(1, 5, day(11, 4), "present", at(4, 9), at(4, 17, 20, 18)), (1, 5, day(11, 5), "late", at(5, 9), None),
            (1, 5, day(11, 29), "on_leave", None, None), (1, 5, day(11, 30), "absent", at(30, 9), at(30, 9, 0, 18)), (1, 6, day(11, 4), "half_day", None, None)]
    t = tables(spark, leave_requests=("tenant_id long, user_id long, start_date date, end_date date, status string", leave),
               attendance=("tenant_id long, user_id long, date date, status string, clock_in timestamp_ntz, clock_out timestamp_ntz", rows))
    found = sorted((*x[:-1], float(x[-1])) for x in attendance.monthly_timesheets(t).collect())
    assert found == [(1, 5, "2024-11", 1, 1, 0, 1, 2, 8.34), (1, 5, "2024-12", 0, 0, 0, 0, 4, 0.0), (1, 6, "2024-11", 0, 0, 1, 0, 0, 0.0),
                     (2, 5, "2024-12", 0, 0, 0, 0, 1, 0.0), (2, 5, "2025-01", 0, 0, 0, 0, 1, 0.0)]
