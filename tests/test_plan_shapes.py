"""Physical plans: no Cartesian products or nested-loop joins, no Python UDFs,
no window without a partition key; top-k feeds limit rows before shuffling."""

import datetime as dt
import os
import re

import pytest

from worklens.plans import attendance, billing, changes, directory, export, feeds, metrics, reports, requests
from worklens.sources.loader import load_tables

PLANS = {
    "project_progress": reports.project_progress,
    "manager_project_progress": reports.manager_project_progress,
    "team_sizes": reports.team_sizes,
    "task_status_counts": reports.task_status_counts,
    "team_workload": reports.team_workload,
    "team_completion": reports.team_completion,
    "top_employees": reports.top_employees,
    "owner_organisations_report": reports.owner_organisations_report,
    "platform_kpis": lambda t: reports.platform_kpis(t, reports.owner_organisations_report(t)),
    "plan_distribution": reports.plan_distribution,
    "organisation_details": lambda t: reports.organisation_details(t, reports.owner_organisations_report(t)),
    "tenant_summary": lambda t: reports.tenant_summary(t, changes.summary_from_changes(t.changes, chunk=1 << 40)),
    "visible_tasks": directory.visible_tasks,
    "tenant_tasks": directory.tenant_tasks,
    "employee_directory": directory.employee_directory,
    "messages_with_replies": directory.messages_with_replies,
    "chat_feed": feeds.chat_feed,
    "notification_feed": feeds.notification_feed,
    "attendance_history": feeds.attendance_history,
    "billing_history": billing.billing_history,
    "tenant_usage": billing.tenant_usage,
    "subscription_overview": billing.subscription_overview,
    "tenant_metrics": metrics.tenant_metrics,
    "monthly_reports": lambda t: metrics.monthly_reports(t, metrics.tenant_metrics(t)),
    "user_performance": metrics.user_performance,
    "org_attendance_roster": lambda t: attendance.org_attendance_roster(t, "7days", dt.date(2024, 12, 31)),
    "work_hours": attendance.work_hours,
    "summary_from_changes": lambda t: changes.summary_from_changes(t.changes, chunk=1 << 40),
    "audit_from_changes": lambda t: changes.audit_from_changes(t.changes),
    "notifications_from_changes": lambda t: changes.notifications_from_changes(t, t.changes),
    "admin_insights": lambda t: export.admin_insights(t, changes.summary_from_changes(t.changes, chunk=1 << 40)),
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_shape(spark, data_root, name):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(PLANS[name](t))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", text):
        assert not spec.startswith(("specifiedwindowframe", "unspecifiedframe")), f"{name}: window without partition"


@pytest.mark.parametrize("name", ["chat_feed", "notification_feed", "attendance_history", "billing_history",
                                  "top_employees"])
def test_top_k_limits_before_the_shuffle(spark, data_root, name):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(PLANS[name](t))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_filters_and_columns_reach_the_scan(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(directory.manager_tasks(t, priority="high"))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "tasks.parquet" in line]
    assert scans and "PushedFilters: [IsNotNull(priority), EqualTo(priority,high)" in scans[0]
    assert "description" not in scans[0]


def test_messages_without_a_reply_are_spread(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feed = plan_text(feeds.chat_feed(t))
        receipts = plan_text(requests.mark_messages_read(t, t.team_members.selectExpr("team_id", "employee_id user_id", "current_timestamp() ts")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"hashpartitioning\(reply_to_id#\d+L, coalesce\(reply_to_id#\d+L, viewer_id#\d+L\)", feed)
    assert "reply_to_id" not in receipts
