"""Report semantics on small invented tenants: empty groups, exact rounding,
no fan-out, nested lists."""

# Names, e-mail addresses, phone numbers and messages in this module are made up for the test.

import datetime as dt

from helpers import tables, ts
from worklens.plans import metrics, reports

PROJECTS = "project_id long, tenant_id long, name string, status string, team_id long, created_at timestamp"
TASKS = "task_id long, project_id long, assigned_by long, assigned_to long, name string, status string, created_at timestamp, completed_at timestamp"
USERS = "user_id long, tenant_id long, role_id long, first_name string, last_name string, email string, is_active boolean"


def small(spark):
    tasks = [(i, 10, 1, 5, f"t{i}", "completed" if i < 23 else "pending", ts(2024, 1, 3), None) for i in range(80)]
    tasks.append((100, 11, 1, None, "x", "in_progress", ts(2024, 2, 3), ts(2024, 3, 1)))
    return tables(
        spark,
        tenants=("tenant_id long, name string, plan string, created_at timestamp, subscription_status string",
                 [(1, "Acme Laboratories", "pro", ts(2023, 1, 1), None), (2, "Empty", "free", ts(2023, 1, 1), "trial")]),
        users=(USERS, [(1, 1, 1, "Ad", "Min", "a@x", True), (5, 1, 3, "Ana", "Lee", "n@x", True),
                       (6, 1, 3, "Bo", "Ray", "b@x", False)]),
        teams=("team_id long, tenant_id long, team_name string, manager_id long", [(7, 1, "Core", 1)]),
        team_members=("team_id long, employee_id long", [(7, 5), (7, 6)]),
        projects=(PROJECTS, [(10, 1, "Big", "active", 7, ts(2024, 1, 1)), (11, 1, "Small", "on_hold", None, ts(2024, 2, 1)),
                             (12, 1, "None", "active", 99, ts(2024, 3, 1))]),
        tasks=(TASKS, tasks),
    )


def test_project_progress_empty_project_has_null_status_counts(spark):
    out = {r["project_id"]: r for r in reports.project_progress(small(spark)).collect()}
    assert (out[12]["total_tasks"], out[12]["completed_tasks"], out[12]["team_name"]) == (0, None, None)
    assert (out[10]["total_tasks"], out[10]["completed_tasks"], out[10]["team_name"]) == (80, 23, "Core")


def test_completion_pct_is_exact_decimal(spark):
    out = {r["user_id"]: r for r in reports.team_completion(small(spark)).collect()}
    assert str(out[5]["completion_pct"]) == "28.8"
    assert out[6]["total_tasks"] == 0 and out[6]["completion_pct"] is None


def test_overview_counts_without_fan_out(spark):
    t = small(spark)
    row = {r["tenant_id"]: r for r in reports.owner_organisations_report(t).collect()}[1]
    assert (row["total_users"], row["total_projects"], row["total_tasks"], row["total_teams"]) == (3, 3, 81, 1)
    kpis = reports.platform_kpis(t, reports.owner_organisations_report(t)).first()
    assert (kpis["organisations"], kpis["paid_plans"], kpis["free_plans"], float(kpis["revenue"])) == (2, 1, 1, 0.0)
    plans = {r["plan"]: r["tenants"] for r in reports.plan_distribution(t).collect()}
    assert plans == {"free": 1, "pro": 1, "ultra": 0, "enterprise": 0}


def test_organisation_details_nesting_and_label(spark):
    t = small(spark)
    card = {r["tenant_id"]: r for r in reports.organisation_details(t, reports.owner_organisations_report(t)).collect()}
    assert card[1]["label"] == "Acme Laborat" and card[1]["status"] == "active"
    assert [m["user_id"] for m in card[1]["members"]] == [1, 5, 6]
    assert [p["project_id"] for p in card[1]["projects"]] == [12, 11, 10]
    assert card[2]["members"] == [] and card[2]["projects"] == []


def test_monthly_metrics_are_cumulative(spark):
    t = small(spark)
    m = {(r["tenant_id"], r["period"]): r for r in metrics.tenant_metrics(t, "2023-12", "2024-03").collect()}
    assert m[(1, "2023-12")]["total_tasks"] == 0 and m[(1, "2024-01")]["total_tasks"] == 80
    assert m[(1, "2024-02")]["total_tasks"] == 81 and m[(1, "2024-03")]["tasks_completed"] == 1
    assert m[(1, "2024-03")]["created_at"] == dt.datetime(2024, 4, 1) or m[(1, "2024-03")]["created_at"].month == 4
    rep = {(r["tenant_id"], r["month"]): r for r in
           metrics.monthly_reports(t, metrics.tenant_metrics(t, "2023-12", "2024-03")).collect()}
    assert rep[(1, "2024-02")]["active_projects"] == 1 and rep[(1, "2024-03")]["active_projects"] == 2
    assert rep[(1, "2023-12")]["completion_rate"] is None


def test_top_employees_and_visibility(spark):
    t = small(spark)
    top = reports.top_employees(t, 5).collect()
    assert [(r["user_id"], r["completed"], r["name"]) for r in top] == [(5, 23, "Ana Lee")]
