"""Attendance: rosters, hours, nightly check-out, punch folding and leave days.

Clock times are wall-clock (timestamp without zone); dates are calendar
dates. Attendance is naturally laid out by date, so every job that looks at a
window of days filters on ``date`` first and the filter reaches the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.columns import ADMIN, EMPLOYEE, MANAGER, full_name, role_name

_CLOSE_OF_DAY = dt.time(23, 59, 59)


def roster_window(period: str, as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Dates covered by a roster period: '7days' and '30days' include both
    ends (8 and 31 dates); any other value means ``as_of`` alone."""
    days = {"7days": 7, "30days": 30}.get(period, 0)
    return as_of - dt.timedelta(days=days), as_of


def _attendance_in(t, first: dt.date, last: dt.date) -> DataFrame:
    return (t.attendance.filter((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(last)))
            .select("user_id", "date", "clock_in", "clock_out", "status"))


def org_attendance_roster(t, period: str, as_of: dt.date) -> DataFrame:
    """Every user (roles 1-3), per membership, against attendance in the period.

    The attendance window is applied before the left join, so a user with no
    attendance in it keeps a single NULL-padded row per membership.
    """
    first, last = roster_window(period, as_of)
    users = t.users.filter(F.col("role_id").isin(ADMIN, MANAGER, EMPLOYEE)).select(
        "tenant_id", "user_id", full_name().alias("name"), role_name().alias("role"))
    teams = (t.team_members.select(F.col("employee_id").alias("user_id"), "team_id")
             .join(t.teams.select("team_id", F.col("team_name").alias("team")), "team_id", "left"))
    return (users.join(teams, "user_id", "left")
            .join(_attendance_in(t, first, last), "user_id", "left")
            .select("tenant_id", "user_id", "name", "role", "team", "date", "clock_in", "clock_out", "status"))


ORG_ATTENDANCE_ROSTER_SQL = """
SELECT u.tenant_id, u.user_id, u.first_name || ' ' || u.last_name AS name,
       CASE u.role_id WHEN 1 THEN 'admin' WHEN 2 THEN 'manager' ELSE 'employee' END AS role,
       tm.team_name AS team, a.date, a.clock_in, a.clock_out, a.status
FROM users u LEFT JOIN team_members m ON m.employee_id = u.user_id
LEFT JOIN teams tm ON tm.team_id = m.team_id
LEFT JOIN (SELECT * FROM attendance WHERE date BETWEEN DATE '{first}' AND DATE '{last}') a ON a.user_id = u.user_id
WHERE u.role_id IN (1, 2, 3)
"""


def team_attendance_roster(t, period: str, as_of: dt.date) -> DataFrame:
    """Per team, every member of any role against their attendance in the period."""
    first, last = roster_window(period, as_of)
    members = (t.team_members.select("team_id", F.col("employee_id").alias("user_id"))
               .join(t.users.select("user_id", full_name().alias("name")), "user_id"))
    return (members.join(_attendance_in(t, first, last), "user_id", "left")
            .select("team_id", "user_id", "name", "date", "clock_in", "clock_out", "status"))


TEAM_ATTENDANCE_ROSTER_SQL = """
SELECT m.team_id, u.user_id, u.first_name || ' ' || u.last_name AS name, a.date, a.clock_in, a.clock_out, a.status
FROM team_members m JOIN users u ON u.user_id = m.employee_id
LEFT JOIN (SELECT * FROM attendance WHERE date BETWEEN DATE '{first}' AND DATE '{last}') a ON a.user_id = u.user_id
"""


def work_hours(t) -> DataFrame:
    """Hours between clock-in and clock-out, rounded half up to two decimals.

    No break is deducted; a row missing either time has 0 hours. Durations
    are taken in microseconds and divided as decimals, so the rounding is
    exact. A duration beyond the column's range (100 hours) is NULL.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("clock_in"), F.col("clock_out"))
    hours = F.round(micros.cast("decimal(20,0)") / F.lit(3_600_000_000), 2)
    value = (F.when(F.col("clock_in").isNull() | F.col("clock_out").isNull(), F.lit(0))
             .when(F.abs(hours) < 100, hours))
    return t.attendance.select("attendance_id", "user_id", "date", value.cast("decimal(4,2)").alias("work_hours"))


WORK_HOURS_SQL = """
SELECT attendance_id, user_id, date,
       CAST(CASE WHEN clock_in IS NULL OR clock_out IS NULL THEN 0
                 ELSE round(CAST(epoch_us(clock_out) - epoch_us(clock_in) AS DECIMAL(20,0)) / 3600000000, 2) END
            AS DECIMAL(4,2)) AS work_hours
FROM attendance
"""


def daily_auto_checkout(t, day: dt.date) -> DataFrame:
    """The day's attendance rows with open rows closed at 23:59:59.

    Rows lacking a clock-out get the close of day even without a clock-in;
    other days are not touched. Running it again changes nothing.
    """
    close = F.make_timestamp_ntz(F.lit(day.year), F.lit(day.month), F.lit(day.day), F.lit(_CLOSE_OF_DAY.hour),
                                 F.lit(_CLOSE_OF_DAY.minute), F.lit(_CLOSE_OF_DAY.second))
    rows = t.attendance.filter(F.col("date") == F.lit(day))
    return rows.select("attendance_id", "user_id", "date", "clock_in",
                       F.coalesce(F.col("clock_out"), close).alias("clock_out"),
                       F.col("clock_out").isNull().alias("changed"))


DAILY_AUTO_CHECKOUT_SQL = """
SELECT attendance_id, user_id, date, clock_in,
       COALESCE(clock_out, CAST(DATE '{day}' AS TIMESTAMP) + INTERVAL '23 hours 59 minutes 59 seconds') AS clock_out,
       clock_out IS NULL AS changed
FROM attendance WHERE date = DATE '{day}'
"""


def attendance_after_checkout(t, day: dt.date) -> DataFrame:
    """The whole attendance table with the day's open rows closed."""
    closed = daily_auto_checkout(t, day).select("attendance_id", F.col("clock_out").alias("_closed"))
    return (t.attendance.join(closed, "attendance_id", "left")
            .withColumn("clock_out", F.coalesce(F.col("_closed"), F.col("clock_out")))
            .select(*t.attendance.columns))


_PUNCH_STATE = ("struct<has_row:boolean,clock_in:timestamp_ntz,clock_out:timestamp_ntz,"
                "rejected:array<struct<ts:timestamp_ntz,seq:bigint,action:string,reason:string>>>")


def fold_punches(punches: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Fold punches (tenant_id, user_id, ts, seq, action) per user and day.

    The day is the punch's ``date`` column when given, else the wall-clock
    date of its time. Starting from the stored row of
    the day, if any, punches apply in (ts, seq) order:
    check_in creates a row if none exists; check_out closes a row that has no
    clock-out; undo_check_in deletes a row that has no clock-out;
    undo_check_out clears the clock-out of an existing row. Anything else is
    rejected with a reason and changes nothing. The fold is a built-in
    ``aggregate`` over the day's sorted punches, so it runs in the JVM; a
    user-day holds a handful of punches.

    Returns one row per (user_id, date) with its final state and the array of
    rejected punches.
    """
    p = punches if "date" in punches.columns else punches.withColumn("date", F.col("ts").cast("date"))
    grouped = p.groupBy("user_id", "date").agg(
        F.first("tenant_id", ignorenulls=True).alias("tenant_id"),
        F.sort_array(F.collect_list(F.struct("ts", "seq", "action"))).alias("punches"))
    if stored is not None:
        s = stored.select("user_id", "date", F.col("tenant_id").alias("_s_tenant"),
                          F.col("clock_in").alias("_s_in"), F.col("clock_out").alias("_s_out"),
                          F.lit(True).alias("_s_has"))
        grouped = grouped.join(s, ["user_id", "date"], "left")
        init = F.struct(F.coalesce("_s_has", F.lit(False)).alias("has_row"), F.col("_s_in").alias("clock_in"),
                        F.col("_s_out").alias("clock_out"),
                        F.array().cast("array<struct<ts:timestamp_ntz,seq:bigint,action:string,reason:string>>")
                        .alias("rejected"))
        grouped = grouped.withColumn("tenant_id", F.coalesce("tenant_id", "_s_tenant"))
    else:
        init = F.struct(F.lit(False).alias("has_row"), F.lit(None).cast("timestamp_ntz").alias("clock_in"),
                        F.lit(None).cast("timestamp_ntz").alias("clock_out"),
                        F.array().cast("array<struct<ts:timestamp_ntz,seq:bigint,action:string,reason:string>>")
                        .alias("rejected"))
    init = init.cast(_PUNCH_STATE)

    def step(acc, x):
        action, ts = x["action"], x["ts"]
        has, cin, cout = acc["has_row"], acc["clock_in"], acc["clock_out"]
        open_row = has & cout.isNull()
        reason = (F.when(action == "check_in", F.when(has, F.lit("already_checked_in")))
                  .when(action == "check_out",
                        F.when(~has, F.lit("not_checked_in")).when(cout.isNotNull(), F.lit("already_checked_out")))
                  .when(action == "undo_check_in", F.when(~open_row, F.lit("nothing_to_undo")))
                  .when(action == "undo_check_out", F.when(~has, F.lit("no_record")))
                  .otherwise(F.lit("unknown_action")))
        ok = reason.isNull()
        new_has = (F.when(~ok, has).when(action == "check_in", F.lit(True))
                   .when(action == "undo_check_in", F.lit(False)).otherwise(has))
        new_in = (F.when(~ok, cin).when(action == "check_in", ts)
                  .when(action == "undo_check_in", F.lit(None).cast("timestamp_ntz")).otherwise(cin))
        new_out = (F.when(~ok, cout).when(action == "check_out", ts)
                   .when(action.isin("undo_check_out", "undo_check_in", "check_in"),
                         F.lit(None).cast("timestamp_ntz")).otherwise(cout))
        rejected = F.when(ok, acc["rejected"]).otherwise(F.concat(acc["rejected"], F.array(
            F.struct(ts.alias("ts"), x["seq"].alias("seq"), action.alias("action"), reason.alias("reason")))))
        return F.struct(new_has.alias("has_row"), new_in.alias("clock_in"), new_out.alias("clock_out"),
                        rejected.alias("rejected"))

    folded = grouped.withColumn("_s", F.aggregate("punches", init, step))
    return folded.select("tenant_id", "user_id", "date", F.col("_s.has_row").alias("has_row"),
                         F.col("_s.clock_in").alias("clock_in"), F.col("_s.clock_out").alias("clock_out"),
                         F.col("_s.rejected").alias("rejected"))


def attendance_from_punches(punches: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Attendance rows left after folding the punches: one per user and day."""
    return (fold_punches(punches, stored).filter(F.col("has_row"))
            .select("tenant_id", "user_id", "date", "clock_in", "clock_out", F.lit("present").alias("status")))


def rejected_punches(punches: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Every rejected punch with its reason."""
    return (fold_punches(punches, stored).select("tenant_id", "user_id", "date", F.explode("rejected").alias("r"))
            .select("tenant_id", "user_id", "date", "r.ts", "r.seq", "r.action", "r.reason"))


def leave_calendar(t, leave: DataFrame) -> DataFrame:
    """Expand approved leave into on-leave attendance days.

    ``leave`` has (id, tenant_id, user_id, start_date, end_date, status).
    total_days counts calendar days with both ends included. Each approved
    request becomes one row per day (an explode of the date range, then an
    equi-join, instead of a range join); a stored attendance row for the same
    user and date wins, so those days are left out. A day that several requests
    cover appears once, under the lowest request id.
    """
    approved = leave.filter(F.col("status") == "approved").withColumn(
        "total_days", (F.datediff("end_date", "start_date") + 1).cast("decimal(4,1)"))
    days = approved.select("id", "tenant_id", "user_id", "total_days",
                           F.explode(F.sequence("start_date", "end_date")).alias("date"))
    stored = t.attendance.select("user_id", "date")
    once = days.groupBy("tenant_id", "user_id", "date").agg(F.min(F.struct("id", "total_days")).alias("first")).select(
        "tenant_id", "user_id", "date", "first.*")
    return (once.join(stored, ["user_id", "date"], "left_anti")
            .select(F.col("id").alias("leave_id"), "tenant_id", "user_id", "date", "total_days",
                    F.lit("on_leave").alias("status")))


def leave_attendance_rows(calendar: DataFrame) -> DataFrame:
    """Leave days in the attendance table's shape (no clock times)."""
    return calendar.select("tenant_id", "user_id", "date",
                           F.lit(None).cast("timestamp_ntz").alias("clock_in"),
                           F.lit(None).cast("timestamp_ntz").alias("clock_out"), "status")


__all__ = [
    "roster_window", "org_attendance_roster", "team_attendance_roster", "work_hours", "daily_auto_checkout",
    "attendance_after_checkout", "fold_punches", "attendance_from_punches", "rejected_punches", "leave_calendar",
    "leave_attendance_rows",
]


def leave_spans(leave: DataFrame) -> DataFrame:
    """Approved leave per person as spans without overlaps: (tenant_id, user_id, start_date, end_date)."""
    own = Window.partitionBy("tenant_id", "user_id").orderBy("start_date", "end_date")
    before = F.max("end_date").over(own.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start_date") > F.date_add(before, 1), F.lit(True))
    return (leave.filter((F.col("status") == "approved") & (F.col("end_date") >= F.col("start_date")))
            .withColumn("_apart", apart.cast("int")).withColumn("_span", F.sum("_apart").over(own))
            .groupBy("tenant_id", "user_id", "_span").agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
            .drop("_span"))


def monthly_timesheets(t) -> DataFrame:
    """Per person and month: days by attendance status, leave days and hours worked.

    A day of approved leave counts once, however many requests cover it, and
    not at all where there is an attendance row: that row's status counts.
    Overlapping requests are merged into spans and cut at the ends of months,
    so no row per day is made. Hours are summed before they are rounded, half
    up, to two decimals.
    """
    keys = ["tenant_id", "user_id", "month"]
    spans = leave_spans(t.leave_requests).withColumn(
        "_first", F.explode(F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("interval 1 month"))))
    spans = spans.select(
        "tenant_id", "user_id", F.date_format("_first", "yyyy-MM").alias("month"),
        F.greatest("start_date", "_first").alias("start_date"), F.least("end_date", F.last_day("_first")).alias("end_date"))
    days = t.attendance.select(*keys[:2], F.date_format("date", "yyyy-MM").alias("month"), "date", "status",
                               F.timestamp_diff("MICROSECOND", F.col("clock_in"), F.col("clock_out")).alias("_worked"))
    covered = (days.join(spans, keys).filter(F.col("date").between(F.col("start_date"), F.col("end_date")))
               .groupBy(*keys).agg(F.count_distinct("date").alias("_covered")))
    leave = spans.groupBy(*keys).agg(F.sum(F.date_diff("end_date", "start_date") + 1).alias("_leave"))
    counts = {"present_days": "present", "late_days": "late", "half_days": "half_day", "absent_days": "absent", "_on_leave": "on_leave"}
    hours = F.round(F.sum("_worked").cast("decimal(28,0)") / F.lit(3_600_000_000), 2)
    sheets = (days.groupBy(*keys).agg(*[F.count_if(F.col("status") == status).alias(name) for name, status in counts.items()], hours.alias("_hours"))
              .join(leave, keys, "full").join(covered, keys, "left"))
    whole = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return sheets.select(
        *keys, *[whole(name).alias(name) for name in counts if name != "_on_leave"],
        (whole("_on_leave") + whole("_leave") - whole("_covered")).alias("leave_days"),
        F.coalesce("_hours", F.lit(0)).cast("decimal(18,2)").alias("hours"))


MONTHLY_TIMESHEETS_SQL = """
WITH off AS (SELECT DISTINCT tenant_id, user_id, CAST(UNNEST(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
             FROM leave_requests WHERE status = 'approved' AND end_date >= start_date),
days AS (SELECT tenant_id, user_id, date, status, clock_in, clock_out FROM attendance
         UNION ALL SELECT tenant_id, user_id, date, 'on_leave', NULL, NULL FROM off
         WHERE NOT EXISTS (SELECT 1 FROM attendance a WHERE a.tenant_id = off.tenant_id AND a.user_id = off.user_id AND a.date = off.date))
SELECT tenant_id, user_id, strftime(date, '%Y-%m') AS month, COUNT(*) FILTER (status = 'present') AS present_days,
       COUNT(*) FILTER (status = 'late') AS late_days, COUNT(*) FILTER (status = 'half_day') AS half_days,
       COUNT(*) FILTER (status = 'absent') AS absent_days, COUNT(*) FILTER (status = 'on_leave') AS leave_days,
       CAST(ROUND(CAST(COALESCE(SUM(epoch_us(clock_out) - epoch_us(clock_in)), 0) AS DECIMAL(20,0)) / 3600000000, 2) AS DECIMAL(18,2)) AS hours
FROM days GROUP BY ALL
"""
