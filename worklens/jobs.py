"""Runnable jobs: each takes a session and a snapshot folder and returns a DataFrame.

The folder holds one Parquet file or folder per table (``tenants.parquet``,
``tasks.parquet``, ...). Jobs with parameters use the defaults a scheduled
run would use; call the functions in ``worklens.plans`` directly for other
values. Jobs that need a working folder (streams, exports) use the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from pyspark.sql import functions as F

from worklens.operators.ids import assign_ids, fresh_id
from worklens.operators.snapshots import commit, commit_partition, run_folder
from worklens.plans import archives, attendance, billing, changes, directory, export, feeds, metrics, reports
from worklens.sources.loader import load_tables
from worklens.sources.validate import check_constraints, write_validated

# Default run parameters of the scheduled jobs.
BILLING_PERIOD = "2025-01"
CLOSE_MONTH = "2024-12"
METRIC_MONTHS = ("2023-01", "2024-12")
RUN_DATE = dt.date(2025, 1, 1)
CHECK_TIME = dt.datetime(2025, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
ROSTER_DAY = dt.date(2024, 12, 31)


def _t(spark: SparkSession, data_dir: str):
    return load_tables(spark, data_dir)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _bills_appended(t, created_at: dt.datetime):
    """Builds the next billing_summary snapshot from written new bills."""
    return lambda bills: t.billing_summary.unionByName(billing.bills_as_rows(bills, created_at))


def tenant_usage(spark, data_dir):
    """All-time task count and active users per tenant: the inputs of usage billing."""
    return billing.tenant_usage(_t(spark, data_dir))


def monthly_billing_run(spark, data_dir):
    """Bill every tenant not yet billed for the period; the new bills and the
    billing_summary snapshot with them appended go to a new run folder."""
    t = _t(spark, data_dir)
    return commit(run_folder(spark, "monthly_billing_run"), "bills", billing.monthly_billing_run(t, BILLING_PERIOD),
                  {"billing_summary": _bills_appended(t, _now())})


def metrics_billing_run(spark, data_dir):
    """The invoice run priced from each tenant's latest monthly snapshot."""
    t = _t(spark, data_dir)
    bills = billing.metrics_billing_run(t, metrics.tenant_metrics(t, *METRIC_MONTHS), BILLING_PERIOD)
    return commit(run_folder(spark, "metrics_billing_run"), "bills", bills,
                  {"billing_summary": _bills_appended(t, _now())})


def billing_history(spark, data_dir):
    """Each tenant's twelve most recent bills, newest period first."""
    return billing.billing_history(_t(spark, data_dir), 12)


def backfill_trials(spark, data_dir):
    """Trials for tenants without an end date, and the tenants snapshot."""
    t = _t(spark, data_dir)
    cols = ["subscription_status", "subscription_start", "subscription_end"]

    def tenants(result):
        return (t.tenants.drop(*cols).join(result.select("tenant_id", *cols), "tenant_id")
                .select(*t.tenants.columns))
    return commit(run_folder(spark, "backfill_trials"), "backfill", billing.backfill_trials(t, RUN_DATE),
                  {"tenants": tenants})


def subscription_expiry_check(spark, data_dir):
    """Subscription state at the check time; newly expired statuses are
    written back in a new tenants snapshot."""
    t = _t(spark, data_dir)

    def tenants(check):
        expired = billing.expired_status_patches(check).withColumnRenamed("subscription_status", "_new")
        return (t.tenants.join(expired, "tenant_id", "left")
                .withColumn("subscription_status", F.coalesce("_new", "subscription_status"))
                .select(*t.tenants.columns))
    return commit(run_folder(spark, "subscription_expiry_check"), "check",
                  billing.subscription_expiry_check(t, CHECK_TIME, "UTC"), {"tenants": tenants})


def expiry_alerts(spark, data_dir):
    """Tenants needing a subscription banner: expired, or ending within three or seven days."""
    return billing.expiry_alerts(billing.subscription_expiry_check(_t(spark, data_dir), CHECK_TIME, "UTC"))


def subscription_overview(spark, data_dir):
    """Per tenant: displayed plan, subscription period, status and plan limits."""
    return billing.subscription_overview(_t(spark, data_dir))


def employee_directory(spark, data_dir):
    """Each tenant's people of every role with their teams, one row per membership."""
    return directory.employee_directory(_t(spark, data_dir))


def member_directory(spark, data_dir):
    """All users of all tenants with name, e-mail and role."""
    return directory.member_directory(_t(spark, data_dir))


def user_profiles(spark, data_dir):
    """Each user's profile with role, organisation name and plan."""
    return directory.user_profiles(_t(spark, data_dir))


def messages_with_replies(spark, data_dir):
    """Chat messages with sender names and quoted parents, deleted text masked."""
    return directory.messages_with_replies(_t(spark, data_dir))


def visible_tasks(spark, data_dir):
    """Which tasks each user may see in their task list, by role."""
    return directory.visible_tasks(_t(spark, data_dir))


def search_organisations(spark, data_dir):
    """Organisations on the pro plan whose name contains 'lab', any case."""
    return directory.search_organisations(_t(spark, data_dir), "pro", "LAB")


def attendance_today(spark, data_dir):
    """Each attendance row of the roster day."""
    return directory.attendance_today(_t(spark, data_dir), ROSTER_DAY)


def unassigned_tasks(spark, data_dir):
    """Per assigner, the tasks without an assignee, with project names."""
    return directory.unassigned_tasks(_t(spark, data_dir))


def project_directory(spark, data_dir):
    """All projects across tenants with their headline columns."""
    return directory.project_directory(_t(spark, data_dir))


def tenant_tasks(spark, data_dir):
    """All tasks of each tenant with their project names."""
    return directory.tenant_tasks(_t(spark, data_dir))


def manager_tasks(spark, data_dir):
    """Per assigner, their high-priority tasks with project and assignee names."""
    return directory.manager_tasks(_t(spark, data_dir), priority="high")


def employee_tasks(spark, data_dir):
    """Per assignee, their tasks with project name and the assigner's name."""
    return directory.employee_tasks(_t(spark, data_dir))


def org_attendance_roster(spark, data_dir):
    """Every user with role and team against attendance in the last seven days."""
    return attendance.org_attendance_roster(_t(spark, data_dir), "7days", ROSTER_DAY)


def team_attendance_roster(spark, data_dir):
    """Per team, every member against attendance in the last seven days."""
    return attendance.team_attendance_roster(_t(spark, data_dir), "7days", ROSTER_DAY)


def work_hours(spark, data_dir):
    """Hours worked on each attendance row."""
    return attendance.work_hours(_t(spark, data_dir))


def daily_auto_checkout(spark, data_dir):
    """Close the day's open rows; only that date's partition is rewritten."""
    t = _t(spark, data_dir)
    folder = run_folder(spark, "daily_auto_checkout")
    out = commit(folder, "checked_out", attendance.daily_auto_checkout(t, ROSTER_DAY))
    day_rows = (t.attendance.filter(F.col("date") == F.lit(ROSTER_DAY)).drop("clock_out")
                .join(out.select("attendance_id", "clock_out"), "attendance_id").select(*t.attendance.columns))
    commit_partition(day_rows, folder, "attendance", "date", ROSTER_DAY.isoformat())
    return out


def apply_change_feed(spark, data_dir):
    """Counters from the feed, published as a new summary snapshot."""
    return commit(run_folder(spark, "apply_change_feed"), "analytics_summary",
                  changes.summary_from_changes(_t(spark, data_dir).changes))


def task_status_times(spark, data_dir):
    """Time in each status per task, up to the run date."""
    as_of = dt.datetime.combine(RUN_DATE, dt.time(), dt.timezone.utc)
    return changes.task_status_times(_t(spark, data_dir).changes, as_of)


def reconcile_billing(spark, data_dir):
    """Missing and repeated bills up to the month that closes."""
    return billing.reconcile_billing(_t(spark, data_dir), CLOSE_MONTH)


def audit_from_changes(spark, data_dir):
    """Audit rows from the feed, and the same rows with fresh ids to append
    to the activity log."""
    t = _t(spark, data_dir)

    def logged(audit):
        return assign_ids(audit, "change_id", fresh_id(t, "activity_logs", "id"), "id").select(
            "id", "tenant_id", "action", "entity_type", "entity_id", "actor_id", "created_at")
    return commit(run_folder(spark, "audit_from_changes"), "audit", changes.audit_from_changes(t.changes),
                  {"activity_logs_added": logged})


def notifications_from_changes(spark, data_dir):
    """Notifications from the feed, and the same unread with fresh ids to
    append to notifications."""
    t = _t(spark, data_dir)
    return commit(run_folder(spark, "notifications_from_changes"), "derived",
                  changes.notifications_from_changes(t, t.changes),
                  {"notifications_added": lambda n: changes.notification_rows(n, fresh_id(t, "notifications", "id"))})


def tenant_summary(spark, data_dir):
    """Summary counters rebuilt from the tables, flagged where the feed-kept ones drifted."""
    t = _t(spark, data_dir)
    return reports.tenant_summary(t, changes.summary_from_changes(t.changes))


def admin_insights_export(spark, data_dir):
    """Build the per-tenant insights documents, write them as JSON (one
    document per tenant) and return the documents as written."""
    t = _t(spark, data_dir)
    docs = export.admin_insights(t, changes.summary_from_changes(t.changes))
    path = f"{run_folder(spark, 'admin_insights_export')}/insights"
    export.export_insights(docs, path)
    return spark.read.schema(docs.schema).json(path)


def export_tenant_archives(spark, data_dir):
    """An archive of all tables per organisation; returns their manifest."""
    return archives.export_archives(_t(spark, data_dir), run_folder(spark, "tenant_archives"))


def load_and_validate(spark, data_dir):
    """Violations of every rule; clean and quarantined rows of each table
    are written beside them."""
    t = _t(spark, data_dir)
    return write_validated(t, check_constraints(t), run_folder(spark, "load_and_validate"))


def team_completion(spark, data_dir):
    """Per team, each employee member's task counts and completion percentage."""
    return reports.team_completion(_t(spark, data_dir))


def top_employees(spark, data_dir):
    """Per tenant, the five assignees with the most completed tasks."""
    return reports.top_employees(_t(spark, data_dir), 5)


def attendance_history(spark, data_dir):
    """Per user, the last seven attendance rows."""
    return feeds.attendance_history(_t(spark, data_dir), 7)


def notification_feed(spark, data_dir):
    """Per user, the fifty newest notifications."""
    return feeds.notification_feed(_t(spark, data_dir), 50)


def monthly_timesheets(spark, data_dir):
    """Days by status, leave and hours worked per person and month, for payroll."""
    return attendance.monthly_timesheets(_t(spark, data_dir))


def chat_feed(spark, data_dir):
    """Per team member, the first fifty messages of their team."""
    return feeds.chat_feed(_t(spark, data_dir), 50)


def tenant_metrics(spark, data_dir):
    """Monthly per-tenant snapshots from 2023-01 to 2024-12."""
    return metrics.tenant_metrics(_t(spark, data_dir), *METRIC_MONTHS)


def latest_metrics(spark, data_dir):
    """Per tenant, its newest monthly snapshot."""
    return metrics.latest_metrics(metrics.tenant_metrics(_t(spark, data_dir), *METRIC_MONTHS))


def monthly_reports(spark, data_dir):
    """Per tenant and month: task total, active projects and completion rate."""
    t = _t(spark, data_dir)
    return metrics.monthly_reports(t, metrics.tenant_metrics(t, *METRIC_MONTHS))


def user_performance(spark, data_dir):
    """Per assignee and month of completion: tasks completed and mean days taken."""
    return metrics.user_performance(_t(spark, data_dir))


def month_end_close(spark, data_dir):
    """Close the month: metrics snapshot, monthly report and new bills
    (appended to billing_summary), all from one snapshot of the inputs."""
    t = _t(spark, data_dir)
    plan = metrics.month_end_close(t, CLOSE_MONTH)
    created = _now()
    return commit(run_folder(spark, "month_end_close"), "summary", plan["summary"], {
        "tenant_metrics": lambda _: plan["metrics"],
        "monthly_reports": lambda _: plan["report"],
        "billing_summary": lambda _: _bills_appended(t, created)(plan["bills"])})


def owner_organisations_report(spark, data_dir):
    """The owner's overview, with the member and project directories of the
    same snapshot written beside it."""
    t = _t(spark, data_dir)
    return commit(run_folder(spark, "owner_organisations_report"), "organisations",
                  reports.owner_organisations_report(t), {
                      "member_directory": lambda _: directory.member_directory(t),
                      "project_directory": lambda _: directory.project_directory(t)})


def platform_kpis(spark, data_dir):
    """One row of platform totals for the owner."""
    t = _t(spark, data_dir)
    return reports.platform_kpis(t, reports.owner_organisations_report(t))


def plan_distribution(spark, data_dir):
    """Organisations per plan, standard plans always shown."""
    return reports.plan_distribution(_t(spark, data_dir))


def organisation_details(spark, data_dir):
    """Organisation cards with nested member and project lists."""
    t = _t(spark, data_dir)
    return reports.organisation_details(t, reports.owner_organisations_report(t))


def project_progress(spark, data_dir):
    """Each project with its team and total and completed task counts."""
    return reports.project_progress(_t(spark, data_dir))


def manager_project_progress(spark, data_dir):
    """Per manager, the projects of the team they lead, with task counts."""
    return reports.manager_project_progress(_t(spark, data_dir))


def team_sizes(spark, data_dir):
    """Each team with its manager's name and member count."""
    return reports.team_sizes(_t(spark, data_dir))


def project_status_counts(spark, data_dir):
    """Projects per tenant and status."""
    return reports.project_status_counts(_t(spark, data_dir))


def task_status_counts(spark, data_dir):
    """Tasks per tenant and status."""
    return reports.task_status_counts(_t(spark, data_dir))


def team_workload(spark, data_dir):
    """Per team, each employee member's task load, with the manager's name and e-mail."""
    return reports.team_workload(_t(spark, data_dir))
