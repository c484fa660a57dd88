"""Rows and columns that jobs must not lose on the way to their written tables."""

# Names, e-mail addresses, phone numbers and messages in this module are made up for the test.

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from helpers import tables, ts
from worklens.plans import attendance, billing, commits, reports, requests
from worklens.sources.loader import load_tables
from worklens.sources.validate import check_constraints, split_clean

ACTOR = ("user_id long, tenant_id long, role_id long, first_name string, last_name string, email string", [(1, 9, 1, "Al", "Wu", "al@x.test")])


def test_only_optional_tables_may_be_missing(spark, scratch):
    t = load_tables(spark, scratch)
    assert t.queries.count() == 0
    with pytest.raises(AnalysisException):
        t.tasks.count()


def test_files_with_old_and_new_column_names_load_together(spark, scratch):
    folder = os.path.join(scratch, "attendance.parquet")
    at = dt.datetime(2024, 1, 1, 9)
    spark.createDataFrame([(1, at)], "attendance_id long, clock_in timestamp_ntz").write.parquet(folder)
    spark.createDataFrame([(2, at)], "id long, check_in timestamp_ntz").write.mode("append").parquet(folder)
    rows = load_tables(spark, scratch).attendance.select("attendance_id", "clock_in").collect()
    assert sorted(map(tuple, rows)) == [(1, at), (2, at)]


def test_a_row_without_a_key_is_quarantined(spark):
    t = tables(spark, teams=("team_id long, tenant_id long, team_name string, manager_id long", [(None, 9, "A", 1)]),
               tenants=("tenant_id long", [(9,)]), users=ACTOR)
    clean, quarantine = split_clean(t, check_constraints(t, ["teams"]), "teams")
    assert (clean.count(), quarantine.count()) == (0, 1)


def test_organisation_status_is_that_of_its_subscription(spark):
    t = tables(spark, tenants=("tenant_id long, name string, subscription_status string", [(1, "A", "trial"), (2, "B", "expired")]),
               subscriptions=("id long, tenant_id long, subscription_status string, is_active boolean", [(1, 1, "past_due", True)]))
    cards = reports.organisation_details(t, reports.owner_organisations_report(t)).collect()
    assert {x.tenant_id: x.status for x in cards} == {1: "past_due", 2: "active"}


def test_plan_changes_leave_the_billing_cycle(spark):
    t = tables(spark, users=ACTOR, tenants=("tenant_id long, plan string, billing_cycle string", [(9, "free", "annual")]))
    reqs = spark.createDataFrame([(1, ts(2025, 1, 1), 9, 1, "pro", "lifetime"), (2, ts(2025, 2, 1), 9, 1, "pro", "")],
                                 "seq long, ts timestamp, tenant_id long, actor_id long, plan string, billing_cycle string")
    out = billing.change_plans(t, reqs)
    assert {x.seq: x.cycle for x in out.collect()} == {1: "lifetime", 2: "monthly"}
    tenant = billing.plans_after_changes(t, out).first()
    assert (tenant.plan, tenant.billing_cycle) == ("pro", "annual")


def test_overlapping_leave_gives_a_day_once(spark):
    day = lambda n: dt.date(2024, 12, n)
    leave = spark.createDataFrame([(10, 1, 5, day(2), day(3), "approved"), (11, 1, 5, day(3), day(4), "approved")],
                                  "id long, tenant_id long, user_id long, start_date date, end_date date, status string")
    rows = attendance.leave_calendar(tables(spark), leave).collect()
    assert sorted((x.date, x.leave_id) for x in rows) == [(day(2), 10), (day(3), 10), (day(4), 11)]


def test_project_updates_reject_another_tenants_team(spark):
    t = tables(spark, users=ACTOR, projects=("project_id long, tenant_id long, name string, status string", [(5, 9, "P", "active")]),
               teams=("team_id long, tenant_id long", [(1, 9), (2, 8)]))
    reqs = spark.createDataFrame(
        [(n, ts(2025, 1, 1), 9, 1, 5, "P", None, None, "low", "active", None, team) for n, team in ((1, 2), (2, 3), (3, 1), (4, None))],
        "seq long, ts timestamp, tenant_id long, actor_id long, project_id long, name string, description string, type string, "
        "priority string, status string, est_end_date date, team_id long")
    assert {x.seq: x.reason for x in requests.update_projects(t, reqs).collect()} == {1: "foreign_team", 2: "foreign_team", 3: None, 4: None}


def test_new_projects_name_their_actor_in_the_feed(spark, scratch):
    t = tables(spark, users=ACTOR, tenants=("tenant_id long, plan string", [(9, "pro")]))
    reqs = spark.createDataFrame([(1, ts(2025, 1, 1), 9, 1, "P", None, None, None, None, None)],
                                 "seq long, ts timestamp, tenant_id long, actor_id long, name string, description string, type string, "
                                 "priority string, est_end_date date, team_id long")
    commits.admitted_projects(t, reqs, f"{scratch}/run")
    assert [x.actor_id for x in spark.read.parquet(f"{scratch}/run/changes_added.parquet").collect()] == [1]


def test_sign_ups_keep_the_second_address_and_phone(spark, scratch):
    reqs = spark.createDataFrame([(1, ts(2025, 1, 1), "Org", None, "Bo Li", "bo@x.test", " bo2@x.test", "+4912345678")],
                                 "seq long, ts timestamp, org_name string, plan string, admin_name string, admin_email string, "
                                 "secondary_email string, phone string")
    commits.registered_tenants(tables(spark), reqs, f"{scratch}/run")
    admin = spark.read.parquet(f"{scratch}/run/users_added.parquet").first()
    assert (admin.secondary_email, admin.phone) == ("bo2@x.test", "+4912345678")


def test_replies_quote_only_the_own_team(spark, scratch):
    t = tables(spark, users=ACTOR, team_members=("team_id long, employee_id long", [(3, 1)]),
               team_messages=("message_id long, team_id long, sender_id long, message string, is_deleted boolean",
                              [(1, 3, 1, "one", None), (2, 3, 8, "two", True), (3, 4, 1, "three", False)]))
    reqs = spark.createDataFrame([(1, 1, " a ", 1), (2, 1, "b", 2), (3, 1, "c", 3), (4, 1, "d", None), (5, 7, "e", 1), (6, 1, " ", None)],
                                 "seq long, sender_id long, message string, reply_to_id long")
    out = commits.posts(t, reqs, f"{scratch}/run", ts(2025, 1, 1)).collect()
    assert sorted(tuple(x)[0:1] + tuple(x)[2:] for x in out) == [
        (1, None, 3, "a", 1, "one", "Al Wu"), (2, None, 3, "b", 2, None, None), (3, "bad_reply", None, None, None, None, None),
        (4, None, 3, "d", None, None, None), (5, "no_team", None, None, None, None, None), (6, "blank", None, None, None, None, None)]
    added = spark.read.parquet(f"{scratch}/run/team_messages_added.parquet").collect()
    assert {x.message: x.reply_to_id for x in added} == {"a": 1, "b": 2, "d": None}


def test_stored_hides_and_receipts_stay(spark, scratch):
    t = tables(spark, users=ACTOR, team_members=("team_id long, employee_id long", [(3, 1), (3, 2)]),
               team_messages=("message_id long, team_id long, sender_id long, message string, created_at timestamp",
                              [(1, 3, 2, "one", ts(2025, 1, 1)), (2, 3, 2, "two", ts(2025, 1, 1))]),
               team_message_deletions=("message_id long, user_id long, deleted_at timestamp", [(1, 1, ts(2024, 1, 1)), (9, 9, ts(2024, 1, 1))]),
               team_message_reads=("message_id long, user_id long, read_at timestamp", [(1, 1, ts(2024, 1, 1)), (9, 9, ts(2024, 1, 1))]))
    reqs = spark.createDataFrame([(n, ts(2025, 1, 1), 1, n, "me") for n in (1, 2)], "seq long, ts timestamp, actor_id long, message_id long, type string")
    commits.message_deletes(t, reqs, f"{scratch}/deletes")
    opens = spark.createDataFrame([(3, 1, ts(2025, 1, 1))], "team_id long, user_id long, ts timestamp")
    assert commits.read_receipts(t, opens, f"{scratch}/reads").count() == 2
    for path in ("deletes/team_message_deletions", "reads/team_message_reads"):
        rows = spark.read.parquet(f"{scratch}/{path}.parquet").collect()
        assert sorted((x[0], x[1], x[2].year) for x in rows) == [(1, 1, 2024), (2, 1, 2025), (9, 9, 2024)]


def test_missing_bills_count_by_utc_months(spark):
    t = tables(spark, tenants=("tenant_id long, created_at timestamp", [(1, ts(2024, 12, 1, 2))]))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert [x.billing_period for x in billing.reconcile_billing(t, "2024-12").collect()] == ["2024-12"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
