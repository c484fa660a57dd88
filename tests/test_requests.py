"""Rule-checked bulk changes: every rejection reason, and the batch result
equal to applying the requests one at a time."""

# Names, e-mail addresses, phone numbers and messages in this module are made up for the test.

import datetime as dt
import random

import pytest

from helpers import tables, ts
from worklens.functions.rates import USER_LIMIT
from worklens.plans import billing, requests

TENANTS = "tenant_id long, name string, plan string"
USERS = "user_id long, tenant_id long, role_id long, first_name string, last_name string, email string, is_active boolean"
ADMIT = "seq long, tenant_id long, actor_id long, name string, email string, role string"


def serial_admit_users(plans, stored, reqs):
    """Requests applied one at a time, as an interactive service would."""
    held = {}
    for _, tenant in stored:
        held[tenant] = held.get(tenant, 0) + 1
    emails = {e.lower().rstrip(" ") for e, _ in stored}
    out = {}
    for seq, tenant, _, name, email, _ in sorted(reqs):
        limit = USER_LIMIT.get(plans[tenant], USER_LIMIT["free"])
        if not (name or "").strip() or not (email or "").strip():
            out[seq] = "missing_field"
        elif limit >= 0 and held.get(tenant, 0) >= limit:
            out[seq] = "quota"
        elif email.lower().rstrip(" ") in emails:
            out[seq] = "email_taken"
        else:
            out[seq] = None
            held[tenant] = held.get(tenant, 0) + 1
            emails.add(email.lower().rstrip(" "))
    return out


@pytest.mark.parametrize("seed", [11, 12, 13, 14])
def test_admit_users_matches_serial_application(spark, seed):
    rng = random.Random(seed)
    plans = {1: "free", 2: "free", 3: "pro", 4: "enterprise", 5: "legacy"}
    stored = [(f"s{i}@x.test", rng.choice(list(plans))) for i in range(8)]
    pool = [f"p{i}@x.test" for i in range(6)] + ["S1@X.TEST ", "s2@x.test"]
    reqs = []
    for seq in rng.sample(range(1000), 40):
        tenant = rng.choice(list(plans))
        name = rng.choice(["Ana Lee", "Bo", "   ", None, "Cy  Dee "])
        email = rng.choice(pool + [None, ""])
        reqs.append((seq, tenant, 1, name, email, rng.choice(["manager", "staff", "admin"])))
    t = tables(spark,
               tenants=(TENANTS, [(k, f"T{k}", v) for k, v in plans.items()]),
               users=(USERS, [(100 + i, tn, 3, "A", "B", e, True) for i, (e, tn) in enumerate(stored)]))
    got = {r["seq"]: r["reason"] for r in requests.admit_users(t, spark.createDataFrame(reqs, ADMIT)).collect()}
    assert got == serial_admit_users(plans, stored, reqs)


def test_admit_users_names_roles_and_ids(spark):
    t = tables(spark, tenants=(TENANTS, [(1, "T", "enterprise")]),
               users=(USERS, [(7, 1, 1, "A", "B", "a@x.test", True)]))
    reqs = spark.createDataFrame([(1, 1, 7, "  Ana  Maria Lee ", "ana@x.test", "manager"),
                                  (2, 1, 7, "Bo", "bo@x.test", "staff")], ADMIT)
    out = {r["seq"]: r for r in requests.admit_users(t, reqs).collect()}
    assert (out[1]["first_name"], out[1]["last_name"], out[1]["role_id"]) == ("Ana", " Maria Lee", 2)
    assert (out[2]["first_name"], out[2]["last_name"], out[2]["role_id"]) == ("Bo", "", 3)
    assert sorted([out[1]["new_user_id"], out[2]["new_user_id"]]) == [8, 9]


def test_admit_teams_reasons(spark):
    t = tables(spark,
               users=(USERS, [(1, 1, 1, "A", "Admin", "a@x", True), (2, 1, 2, "M", "Two", "m2@x", True),
                              (3, 1, 2, "M", "Three", "m3@x", True), (4, 2, 2, "M", "Four", "m4@x", True)]),
               teams=("team_id long, tenant_id long, team_name string, manager_id long", [(50, 1, "Old", 3)]))
    reqs = spark.createDataFrame([
        (1, 1, 1, "Team Two", 2), (2, 1, 1, "Team Two again", 2), (3, 1, 1, "Team Three", 3),
        (4, 1, 1, "Team Four", 4), (5, 1, 1, "  ", 2), (6, 2, 99, "Team Four", 4)],
        "seq long, tenant_id long, actor_id long, team_name string, manager_id long")
    out = {r["seq"]: r for r in requests.admit_teams(t, reqs).collect()}
    assert {k: v["reason"] for k, v in out.items()} == {
        1: None, 2: "manager_busy", 3: "manager_busy", 4: "foreign_manager", 5: "missing_field", 6: None}
    assert sorted(v["new_team_id"] for v in out.values() if v["reason"] is None) == [51, 52]


def test_admit_projects_quota_and_busy_team(spark):
    t = tables(spark,
               tenants=(TENANTS, [(1, "T", "free")]),
               users=(USERS, [(1, 1, 1, "A", "B", "a@x", True), (2, 1, 3, "E", "F", "e@x", True)]),
               teams=("team_id long, tenant_id long, team_name string, manager_id long",
                      [(10, 1, "A", 1), (11, 1, "B", 1), (12, 2, "Other", 9)]),
               projects=("project_id long, tenant_id long, name string, status string, team_id long",
                         [(100, 1, "P1", "completed", 10), (101, 1, "P2", "active", 11), (102, 1, "P3", "cancelled", None)]))
    ddl = ("seq long, ts timestamp, tenant_id long, actor_id long, name string, description string, type string, "
           "priority string, est_end_date date, team_id long")
    rows = [(1, ts(2025, 1, 1), 1, 1, "New A", None, None, "", None, 10),
            (2, ts(2025, 1, 1), 1, 1, "New A2", None, None, None, None, 10),
            (3, ts(2025, 1, 1), 1, 1, "New B", None, None, None, None, 11),
            (4, ts(2025, 1, 1), 1, 2, "By employee", None, None, None, None, None),
            (5, ts(2025, 1, 1), 1, 1, "Foreign", None, None, None, None, 12),
            (6, ts(2025, 1, 1), 1, 1, "Free", None, None, "high", None, None),
            (7, ts(2025, 1, 1), 1, 1, "Over", None, None, None, None, None)]
    out = {r["seq"]: r for r in requests.admit_projects(t, spark.createDataFrame(rows, ddl)).collect()}
    assert {k: v["reason"] for k, v in out.items()} == {
        1: None, 2: "team_busy", 3: "team_busy", 4: "not_admin", 5: "foreign_team", 6: None, 7: "quota"}
    assert out[1]["priority"] == "medium" and out[1]["status"] == "active" and out[1]["new_project_id"] == 103


def test_assign_tasks_reasons_and_changes(spark):
    t = tables(spark,
               users=(USERS, [(1, 1, 2, "M", "A", "m@x", True), (2, 1, 3, "E", "B", "e@x", True),
                              (3, 1, 3, "E", "C", "f@x", True), (4, 2, 3, "E", "D", "g@x", True),
                              (5, 1, 1, "A", "D", "h@x", True)]),
               projects=("project_id long, tenant_id long, name string", [(10, 1, "P")]),
               tasks=("task_id long, project_id long, assigned_by long, assigned_to long, name string",
                      [(100, 10, 1, 2, "T"), (101, 10, 5, None, "U"), (102, 99, 1, None, "V")]))
    ddl = "seq long, ts timestamp, tenant_id long, actor_id long, task_id long, user_id long"
    rows = [(1, ts(2025, 1, 1), 1, 1, 100, 3), (2, ts(2025, 1, 1), 1, 1, 100, 3), (3, ts(2025, 1, 1), 1, 1, 101, 3),
            (4, ts(2025, 1, 1), 1, 1, 100, 4), (5, ts(2025, 1, 1), 1, 1, 102, 3), (6, ts(2025, 1, 1), 1, 1, 100, 5)]
    out = {r["seq"]: r for r in requests.assign_tasks(t, spark.createDataFrame(rows, ddl)).collect()}
    assert {k: v["reason"] for k, v in out.items()} == {
        1: None, 2: None, 3: "not_owner", 4: "bad_assignee", 5: "not_found", 6: "bad_assignee"}
    assert out[1]["changed"] is True and out[2]["changed"] is False


def test_apply_task_status(spark):
    t = tables(spark, tasks=("task_id long, project_id long, assigned_by long, assigned_to long, name string, "
                             "status string, completion_pct int",
                             [(1, 1, 9, 5, "A", "pending", 0), (2, 1, 9, 5, "B", "completed", 100)]))
    ddl = "seq long, ts timestamp, actor_id long, task_id long, status string"
    rows = [(1, ts(2025, 1, 1), 5, 1, "completed"), (2, ts(2025, 1, 1), 5, 2, "in_progress"),
            (3, ts(2025, 1, 1), 6, 1, "completed"), (4, ts(2025, 1, 1), 5, 1, "done"), (5, ts(2025, 1, 1), 5, 9, "completed")]
    out = {r["seq"]: r for r in requests.apply_task_status(t, spark.createDataFrame(rows, ddl)).collect()}
    assert out[1]["reason"] is None and out[1]["completion_pct"] == 100 and out[1]["completed_at"] is not None
    assert out[2]["reason"] is None and out[2]["completion_pct"] == 30 and out[2]["completed_at"] is None
    assert out[3]["reason"] == "not_found" and out[3]["status"] is None
    assert out[4]["reason"] == "bad_status"
    assert out[5]["reason"] == "not_found"


def test_delete_messages_fifteen_minute_edge(spark):
    t = tables(spark,
               team_messages=("message_id long, team_id long, sender_id long, message string, created_at timestamp",
                              [(1, 7, 5, "hi", ts(2024, 1, 1, 10)), (2, 7, 5, "yo", ts(2024, 1, 1, 10))]),
               team_members=("team_id long, employee_id long", [(7, 5), (7, 6)]))
    ddl = "seq long, ts timestamp, actor_id long, message_id long, type string"
    rows = [(1, ts(2024, 1, 1, 10, 15), 5, 1, "everyone"), (2, ts(2024, 1, 1, 10, 15, 1), 5, 2, "everyone"),
            (3, ts(2024, 1, 1, 11), 6, 1, "everyone"), (4, ts(2024, 1, 1, 11), 6, 2, "me"),
            (5, ts(2024, 1, 1, 11), 8, 2, "me")]
    out = {r["seq"]: (r["reason"], r["effect"]) for r in
           requests.delete_messages(t, spark.createDataFrame(rows, ddl)).collect()}
    assert out == {1: (None, "deleted"), 2: ("too_late", None), 3: ("not_sender", None), 4: (None, "hidden"),
                   5: ("not_found", None)}


def test_post_messages_trims_tabs_and_needs_a_team(spark):
    t = tables(spark, team_members=("team_id long, employee_id long", [(9, 1), (4, 1)]))
    rows = [(1, 1, "  hi\t\n"), (2, 1, "\t"), (3, 2, "hello")]
    out = {r["seq"]: r for r in requests.post_messages(
        t, spark.createDataFrame(rows, "seq long, sender_id long, message string")).collect()}
    assert (out[1]["message"], out[1]["team_id"], out[1]["reason"]) == ("hi", 4, None)
    assert out[2]["reason"] == "blank" and out[3]["reason"] == "no_team"


def test_apply_memberships_keeps_join_time(spark):
    t = tables(spark,
               teams=("team_id long, tenant_id long, team_name string, manager_id long", [(1, 1, "A", 9), (2, 2, "B", 9)]),
               users=(USERS, [(5, 1, 3, "A", "B", "a@x", True), (6, 1, 3, "C", "D", "c@x", True),
                              (7, 2, 3, "E", "F", "e@x", True)]),
               team_members=("team_id long, employee_id long, joined_at timestamp",
                             [(1, 5, ts(2023, 1, 1)), (1, 6, ts(2023, 2, 1))]))
    ddl = "seq long, ts timestamp, team_id long, employee_id long, op string"
    rows = [(1, ts(2025, 1, 1), 1, 5, "add"), (2, ts(2025, 1, 1), 1, 6, "add"), (3, ts(2025, 1, 1), 1, 6, "remove"),
            (4, ts(2025, 1, 1), 1, 7, "add"), (5, ts(2025, 1, 2), 2, 7, "add")]
    out = {(r["team_id"], r["employee_id"]): r["joined_at"] for r in
           requests.apply_memberships(t, spark.createDataFrame(rows, ddl)).collect()}
    assert set(out) == {(1, 5), (2, 7)}
    assert out[(1, 5)].year == 2023


def test_update_profiles_defaults(spark):
    t = tables(spark, users=(USERS + ", timezone string, theme_preference string",
                             [(1, 1, 3, "Ana", "Lee", "a@x", True, "UTC", "dark")]))
    ddl = ("seq long, user_id long, first_name string, last_name string, department string, job_title string, "
           "timezone string, theme_preference string, notification_email boolean, notification_sms boolean")
    rows = [(1, 1, " Ana\t", " Lee ", "", None, None, None, None, True), (2, 1, "\t", "Lee", "Ops", None, "UTC", None, None, None)]
    out = {r["seq"]: r for r in requests.update_profiles(t, spark.createDataFrame(rows, ddl)).collect()}
    assert (out[1]["first_name"], out[1]["last_name"], out[1]["department"], out[1]["timezone"],
            out[1]["theme_preference"], out[1]["notification_email"], out[1]["notification_sms"]) == (
        "Ana", "Lee", None, "Asia/Kolkata", "system", False, True)
    assert out[2]["reason"] == "missing_name" and out[2]["theme_preference"] == "dark"


def test_update_contacts_reasons(spark):
    t = tables(spark, users=(USERS + ", secondary_email string",
                             [(1, 1, 3, "A", "B", "a@x.test", True, None), (2, 1, 3, "C", "D", "c@x.test", True, "alt@x.test")]))
    ddl = "seq long, user_id long, secondary_email string, phone string, two_factor_enabled boolean"
    rows = [(1, 1, "A@X.TEST", None, True), (2, 1, "bad", None, None), (3, 1, "alt@x.test", None, None),
            (4, 1, "new@x.test", "n/a", None), (5, 1, "new@x.test", "+91 22 1234 5678", None),
            (7, 2, "other@x.test", "+91 (22) 1234-5678", None),
            (6, 2, "new@x.test", None, None)]
    out = {r["seq"]: r["reason"] for r in requests.update_contacts(t, spark.createDataFrame(rows, ddl)).collect()}
    assert out == {1: "same_as_email", 2: "bad_email", 3: "address_taken", 4: "bad_phone", 5: None, 6: "address_taken",
                   7: "bad_phone"}


def test_route_and_answer_questions(spark):
    t = tables(spark,
               users=(USERS, [(5, 1, 3, "E", "F", "e@x", True), (6, 1, 3, "G", "H", "g@x", True)]),
               teams=("team_id long, tenant_id long, team_name string, manager_id long", [(3, 1, "A", 90), (4, 1, "B", 91)]),
               team_members=("team_id long, employee_id long", [(4, 5), (3, 5), (99, 6)]))
    rows = [(1, ts(2025, 1, 1), 5, "Q", "Help"), (2, ts(2025, 1, 1), 5, "Q", " "), (3, ts(2025, 1, 1), 6, "Q", "Hi")]
    routed = requests.route_questions(t, spark.createDataFrame(
        rows, "seq long, ts timestamp, employee_id long, subject string, message string"))
    out = {r["seq"]: r for r in routed.collect()}
    assert (out[1]["team_id"], out[1]["manager_id"], out[1]["reason"]) == (3, 90, None)
    assert out[2]["reason"] == "missing_field" and out[3]["reason"] == "no_team"
    questions = requests.questions_from_routes(routed, 0)
    answers = spark.createDataFrame([(1, ts(2025, 1, 2), 90, 0, "Sure"), (2, ts(2025, 1, 2), 90, 0, "Again"),
                                     (3, ts(2025, 1, 2), 91, 0, "Me"), (4, ts(2025, 1, 2), 90, 0, " ")],
                                    "seq long, ts timestamp, actor_id long, id long, reply string")
    got = {r["seq"]: r["reason"] for r in requests.answer_questions(questions, answers).collect()}
    assert got == {1: None, 2: "already_answered", 3: "not_found", 4: "empty_reply"}


def test_erase_users_blocks_and_cascades(spark):
    t = tables(spark,
               users=(USERS, [(1, 1, 1, "A", "B", "a@x", True), (2, 1, 2, "M", "N", "m@x", True),
                              (3, 1, 3, "E", "F", "e@x", True), (4, 1, 3, "G", "H", "g@x", True)]),
               teams=("team_id long, tenant_id long, team_name string, manager_id long", [(7, 1, "T", 2)]),
               tasks=("task_id long, project_id long, assigned_by long, assigned_to long, name string",
                      [(1, 1, 2, 3, "x"), (2, 1, 4, 3, "y")]),
               team_members=("team_id long, employee_id long", [(7, 3), (7, 4)]),
               notifications=("id long, user_id long, type string, title string, message string",
                              [(1, 3, "new_task", "t", "m"), (2, 4, "new_task", "t", "m")]),
               team_messages=("message_id long, team_id long, sender_id long, message string, reply_to_id long",
                              [(1, 7, 3, "a", None), (2, 7, 4, "b", 1), (3, 7, 4, "c", 2)]),
               team_message_reads=("message_id long, user_id long", [(1, 4), (2, 3), (2, 4)]),
               team_message_deletions=("message_id long, user_id long", [(1, 4), (2, 3), (3, 4)]),
               leave_requests=("id long, user_id long, approved_by long", [(1, 3, 1), (2, 4, 3), (3, 4, 1)]),
               activity_logs=("id long, actor_id long", [(1, 3), (2, 4), (3, None)]))
    reqs = spark.createDataFrame([(1, 1, 1, 3), (2, 1, 1, 2), (3, 1, 1, 1), (4, 1, 1, 4), (5, 1, 3, 3), (6, 1, 1, 99)],
                                 "seq long, tenant_id long, actor_id long, user_id long")
    outcomes = requests.erase_users(t, reqs)
    got = {r["seq"]: r["reason"] for r in outcomes.collect()}
    assert got == {1: None, 2: "manages_team", 3: "is_admin", 4: "assigned_tasks", 5: "not_admin", 6: "not_found"}
    out = requests.tables_after_erasure(t, outcomes)
    assert list(out) == requests.ERASED_FROM
    assert sorted(r["user_id"] for r in out["users"].collect()) == [1, 2, 4]
    assert {r["task_id"]: r["assigned_to"] for r in out["tasks"].collect()} == {1: None, 2: None}
    assert [r["employee_id"] for r in out["team_members"].collect()] == [4]
    assert [r["id"] for r in out["notifications"].collect()] == [2]
    assert sorted(map(tuple, out["team_messages"].select("message_id", "reply_to_id").collect())) == [(2, None), (3, 2)]
    assert [tuple(r)[:2] for r in out["team_message_reads"].collect()] == [(2, 4)]
    assert [tuple(r)[:2] for r in out["team_message_deletions"].collect()] == [(3, 4)]
    assert {r["id"]: r["approved_by"] for r in out["leave_requests"].collect()} == {2: None, 3: 1}
    assert sorted(r["id"] for r in out["activity_logs"].collect()) == [2, 3]


def test_apply_payments_and_renewals(spark):
    t = tables(spark,
               billing_summary=("id long, tenant_id long, billing_period string, status string",
                                [(1, 1, "2024-12", "pending"), (2, 1, "2024-11", "paid"), (3, 2, "2024-12", "pending")]),
               tenants=(TENANTS, [(1, "T", "pro"), (2, "U", "ultra")]),
               users=(USERS, [(10, 1, 1, "A", "B", "a@x", True), (11, 2, 2, "M", "N", "m@x", True),
                              (12, 2, 1, "C", "D", "c@x", True)]))
    reqs = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 2, 1), (5, 2, 3)],
                                 "seq long, tenant_id long, bill_id long")
    out = billing.apply_payments(t, reqs)
    assert {r["seq"]: r["reason"] for r in out.collect()} == {
        1: None, 2: "already_paid", 3: "already_paid", 4: "not_found", 5: None}
    assert {r["id"]: r["status"] for r in billing.paid_bills(t, out).collect()} == {1: "paid", 2: "paid", 3: "paid"}
    renew = spark.createDataFrame([(1, ts(2025, 1, 1), 1, 10, "pro"), (2, ts(2025, 1, 1), 2, 11, "pro"),
                                   (3, ts(2025, 1, 1), 2, 12, "ultra")],
                                  "seq long, ts timestamp, tenant_id long, actor_id long, plan string")
    got = {r["tenant_id"]: r for r in billing.renew_subscriptions(t, renew).collect()}
    assert got[1]["subscription_end"] == dt.date(2026, 1, 1)
    assert got[2]["plan"] == "ultra" and got[2]["subscription_end"] == dt.date(2025, 1, 31)


def test_change_plans_bills_first_request_of_month(spark):
    t = tables(spark,
               billing_summary=("id long, tenant_id long, billing_period string", [(5, 2, "2025-01")]),
               tenants=(TENANTS + ", billing_cycle string", [(1, "T", "free", None), (2, "U", "pro", "monthly")]),
               users=(USERS, [(10, 1, 1, "A", "B", "a@x", True), (11, 2, 1, "C", "D", "c@x", True)]))
    ddl = "seq long, ts timestamp, tenant_id long, actor_id long, plan string, billing_cycle string"
    rows = [(1, ts(2025, 1, 31, 10), 1, 10, "pro", "annual"), (2, ts(2025, 1, 31, 11), 1, 10, "ultra", None),
            (3, ts(2025, 1, 5), 1, 10, "gold", None), (4, ts(2025, 1, 5), 2, 11, "ultra", "lifetime")]
    out = {r["seq"]: r for r in billing.change_plans(t, spark.createDataFrame(rows, ddl)).collect()}
    assert out[3]["reason"] == "bad_plan"
    assert out[1]["bill_id"] == 6 and float(out[1]["total_due"]) == 2999.0
    assert out[2]["bill_id"] is None and out[4]["bill_id"] is None
    assert out[1]["period_end"].year == 2026
    plans = {r["tenant_id"]: (r["plan"], r["billing_cycle"]) for r in
             billing.plans_after_changes(t, billing.change_plans(t, spark.createDataFrame(rows, ddl))).collect()}
    assert plans == {1: ("ultra", None), 2: ("ultra", "monthly")}
