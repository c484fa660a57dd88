"""Batch jobs that apply requests and commit the new table snapshots.

Each function runs one of the rule-checked jobs, writes its outcomes to the
run folder, and from the written outcomes builds the tables that change: the
next snapshot of an updated table, or the rows to append to it (with fresh
ids), plus change-feed rows and notifications where the service emits them.
It returns the outcomes as written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.operators.ids import assign_ids, fresh_id
from worklens.operators.snapshots import commit
from worklens.operators.writes import insert_ignore, update_rows
from worklens.plans import attendance, billing, changes, requests


def admitted_users(t, reqs: DataFrame, folder: str, ts: dt.datetime) -> DataFrame:
    """Accepted users appended to ``users`` (new rows in ``users_added``)."""
    return commit(folder, "outcomes", requests.admit_users(t, reqs),
                  {"users_added": lambda out: requests.new_user_rows(out, ts)})


def admitted_teams(t, reqs: DataFrame, folder: str, ts: dt.datetime) -> DataFrame:
    """Accepted teams as rows to append to ``teams``."""
    return commit(folder, "outcomes", requests.admit_teams(t, reqs), {
        "teams_added": lambda out: out.filter(F.col("reason").isNull()).select(
            F.col("new_team_id").alias("team_id"), "tenant_id", "team_name", "manager_id",
            F.lit(ts).cast("timestamp").alias("created_at"))})


def memberships(t, reqs: DataFrame, folder: str) -> DataFrame:
    """The new team_members snapshot."""
    return commit(folder, "team_members", requests.apply_memberships(t, reqs))


def payments(t, reqs: DataFrame, folder: str) -> DataFrame:
    """Payment outcomes and the billing_summary snapshot with bills paid."""
    return commit(folder, "outcomes", billing.apply_payments(t, reqs),
                  {"billing_summary": lambda out: billing.paid_bills(t, out)})


def task_statuses(t, reqs: DataFrame, folder: str, ts: dt.datetime) -> DataFrame:
    """Status outcomes, the tasks snapshot and the change rows (before and
    after images) of every task that changed."""
    new_tasks = {}

    def tasks(out: DataFrame) -> DataFrame:
        new_tasks["df"] = requests.tasks_after_status(t, out, ts)
        return new_tasks["df"]

    def feed(out: DataFrame) -> DataFrame:
        partial = requests.task_change_images(t, t.tasks, new_tasks["df"]).withColumn("actor_id", F.lit(None))
        return changes.feed_rows(t, partial, "_order", ts)

    return commit(folder, "outcomes", requests.apply_task_status(t, reqs), {"tasks": tasks, "changes_added": feed})


def assignments(t, reqs: DataFrame, folder: str) -> DataFrame:
    """Reassignment outcomes, the tasks snapshot and new_task notifications
    for assignees that changed."""
    def tasks(out: DataFrame) -> DataFrame:
        ok = out.filter(F.col("reason").isNull()).select("task_id", "seq", "assigned_to")
        return update_rows(t.tasks, ok, ["task_id"], ["assigned_to"])

    def notes(out: DataFrame) -> DataFrame:
        new = requests.assignment_notifications(t, out)
        return assign_ids(new, "seq", fresh_id(t, "notifications", "id"), "id").drop("seq")

    return commit(folder, "outcomes", requests.assign_tasks(t, reqs), {"tasks": tasks, "notifications_added": notes})


def punches(punch_rows: DataFrame, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Attendance rows folded from punches, and every rejected punch."""
    return commit(folder, "attendance", attendance.attendance_from_punches(punch_rows, stored),
                  {"rejected": lambda _: attendance.rejected_punches(punch_rows, stored)})


def message_deletes(t, reqs: DataFrame, folder: str) -> DataFrame:
    """Delete outcomes, team_messages with is_deleted set and the hides, stored ones kept."""
    return commit(folder, "outcomes", requests.delete_messages(t, reqs), {
        "team_messages": lambda out: requests.messages_after_deletes(t, out),
        "team_message_deletions": lambda out: requests.hides_after_deletes(t.team_message_deletions, out)})


def project_deletes(t, reqs: DataFrame, folder: str, ts: dt.datetime) -> DataFrame:
    """Deleted rows, the projects and tasks snapshots without them, and one
    delete change per deleted project and task."""
    plan = changes.delete_projects_cascade(t, reqs)
    return commit(folder, "deleted", plan["deleted"], {
        "projects": lambda _: plan["projects"],
        "tasks": lambda _: plan["tasks"],
        "changes_added": lambda _: changes.feed_rows(t, plan["changes"], "_order", ts)})


def task_deletes(t, reqs: DataFrame, folder: str, ts: dt.datetime) -> DataFrame:
    """Delete outcomes, the tasks snapshot and one delete change per deleted task."""
    return commit(folder, "outcomes", changes.delete_tasks(t, reqs), {
        "tasks": lambda out: changes.tasks_after_deletes(t, out),
        "changes_added": lambda out: changes.feed_rows(t, changes.task_delete_changes(t, out), "_order", ts)})


def team_deletes(t, reqs: DataFrame, folder: str) -> DataFrame:
    """Delete outcomes and the six tables that a deleted team changes."""
    tables = ["teams", "team_members", "team_messages", "team_message_reads", "team_message_deletions", "projects"]
    return commit(folder, "outcomes", changes.delete_teams(t, reqs), {
        name: (lambda out, name=name: changes.tables_after_team_deletes(t, out)[name]) for name in tables})


def monthly_bills(t, period: str, folder: str, ts: dt.datetime) -> DataFrame:
    """The period's new bills, also as rows to append to billing_summary."""
    return commit(folder, "bills", billing.monthly_billing_run(t, period),
                  {"billing_summary_added": lambda bills: billing.bills_as_rows(bills, ts)})


def read_receipts(t, opens: DataFrame, folder: str) -> DataFrame:
    """The receipts of these openings, and the receipts table with the new ones among them."""
    return commit(folder, "receipts", requests.mark_messages_read(t, opens), {
        "team_message_reads": lambda out: insert_ignore(t.team_message_reads, out, ["message_id", "user_id"])})


def notification_reads(t, reqs: DataFrame, folder: str) -> DataFrame:
    """Read flags of every notification, and the notifications snapshot."""
    return commit(folder, "flags", requests.mark_notifications_read(t, reqs), {
        "notifications": lambda out: t.notifications.drop("is_read").join(out.select("id", "is_read"), "id")
        .select(*t.notifications.columns)})


def posts(t, reqs: DataFrame, folder: str, ts: dt.datetime) -> DataFrame:
    """Post outcomes and the accepted messages with fresh ids.

    Requests with a reply_to_id are checked for what they quote.
    """
    def added(out: DataFrame) -> DataFrame:
        ok = out.filter(F.col("reason").isNull())
        return assign_ids(ok, "seq", fresh_id(t, "team_messages", "message_id"), "message_id").select(
            "message_id", "team_id", "sender_id", "message", F.lit(ts).cast("timestamp").alias("created_at"),
            reply.alias("reply_to_id"), F.lit(False).alias("is_deleted"))

    quoting = "reply_to_id" in reqs.columns
    reply = F.col("reply_to_id") if quoting else F.lit(None).cast("bigint")
    post = requests.post_replies if quoting else requests.post_messages
    return commit(folder, "outcomes", post(t, reqs), {"team_messages_added": added})


def team_renames(t, patches: DataFrame, folder: str) -> DataFrame:
    """Renamed teams and the teams snapshot."""
    return commit(folder, "renamed", requests.rename_teams(t, patches), {
        "teams": lambda out: t.teams.drop("team_name").join(out.select("team_id", "team_name"), "team_id")
        .select(*t.teams.columns)})


def renewals(t, reqs: DataFrame, folder: str) -> DataFrame:
    """Renewed subscriptions and the tenants snapshot."""
    def tenants(out: DataFrame) -> DataFrame:
        patch = out.withColumn("seq", F.lit(0))
        return update_rows(t.tenants, patch, ["tenant_id"],
                           ["plan", "subscription_status", "subscription_start", "subscription_end"])
    return commit(folder, "renewed", billing.renew_subscriptions(t, reqs), {"tenants": tenants})


def routed_questions(t, reqs: DataFrame, folder: str, first_id: int = 0) -> DataFrame:
    """Routing outcomes and the accepted questions, unanswered, with fresh ids."""
    return commit(folder, "outcomes", requests.route_questions(t, reqs),
                  {"queries_added": lambda out: requests.questions_from_routes(out, first_id)})


def profile_updates(t, reqs: DataFrame, folder: str, ts: dt.datetime) -> DataFrame:
    """Profile outcomes and the users snapshot with accepted edits and a new
    updated_at."""
    fields = ["first_name", "last_name", "department", "job_title", "timezone", "theme_preference",
              "notification_email", "notification_sms"]

    def users(out: DataFrame) -> DataFrame:
        ok = out.filter(F.col("reason").isNull()).select("user_id", "seq", *fields)
        return update_rows(t.users, ok, ["user_id"], fields, touched="updated_at", touched_value=ts)
    return commit(folder, "outcomes", requests.update_profiles(t, reqs), {"users": users})


def registered_tenants(t, reqs: DataFrame, folder: str) -> DataFrame:
    """Sign-up outcomes; new tenants, their admins and zeroed summary rows."""
    def tenants(out: DataFrame) -> DataFrame:
        return out.filter(F.col("reason").isNull()).select(
            F.col("new_tenant_id").alias("tenant_id"), F.col("org_name").alias("name"), "plan",
            F.lit(True).alias("is_active"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
            F.lit("trial").alias("subscription_status"))

    def admins(out: DataFrame) -> DataFrame:
        return out.filter(F.col("reason").isNull()).select(
            F.col("new_user_id").alias("user_id"), F.col("new_tenant_id").alias("tenant_id"), "secondary_email", "phone",
            F.lit(1).cast("long").alias("role_id"), "first_name", "last_name", F.col("admin_email").alias("email"),
            F.lit(True).alias("is_active"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
            F.lit(False).alias("two_factor_enabled"), F.lit(False).alias("notification_email"),
            F.lit(False).alias("notification_sms"), F.lit("system").alias("theme_preference"))

    def summary(out: DataFrame) -> DataFrame:
        return out.filter(F.col("reason").isNull()).select(
            F.col("new_tenant_id").alias("tenant_id"), *[F.lit(0).cast("long").alias(c) for c in changes.COUNTERS])

    return commit(folder, "outcomes", requests.register_tenants(t, reqs),
                  {"tenants_added": tenants, "users_added": admins, "analytics_summary_added": summary})


def admitted_projects(t, reqs: DataFrame, folder: str) -> DataFrame:
    """Project admission outcomes, the new project rows and their insert
    changes for the feed."""
    def feed(out: DataFrame) -> DataFrame:
        ok = out.filter(F.col("reason").isNull()).join(reqs.select("seq", "actor_id"), "seq")
        partial = ok.select(
            F.lit("project").alias("entity"), F.lit("insert").alias("op"), "tenant_id",
            "actor_id", F.lit(None).cast(changes.FEED_IMAGE).alias("before"),
            F.struct(F.col("new_project_id").alias("project_id"), F.lit(None).cast("bigint").alias("task_id"),
                     "team_id", "name", "status", F.lit(None).cast("bigint").alias("assigned_by"),
                     F.lit(None).cast("bigint").alias("assigned_to")).alias("after"),
            F.col("new_project_id").alias("_order"))
        return changes.feed_rows(t, partial, "_order", dt.datetime.now(dt.timezone.utc))

    return commit(folder, "outcomes", requests.admit_projects(t, reqs),
                  {"projects_added": requests.new_project_rows, "changes_added": feed})


def project_updates(t, reqs: DataFrame, folder: str) -> DataFrame:
    """Project update outcomes and the projects snapshot."""
    return commit(folder, "outcomes", requests.update_projects(t, reqs),
                  {"projects": lambda out: requests.projects_after_updates(t, out)})


def admitted_tasks(t, reqs: DataFrame, folder: str) -> DataFrame:
    """Task admission outcomes, the new task rows and task_assigned
    notifications for tasks created with an assignee."""
    def notes(out: DataFrame) -> DataFrame:
        return assign_ids(requests.new_task_notifications(out), "seq", fresh_id(t, "notifications", "id"), "id").drop("seq")

    return commit(folder, "outcomes", requests.admit_tasks(t, reqs),
                  {"tasks_added": requests.new_task_rows, "notifications_added": notes})


def task_edits(t, reqs: DataFrame, folder: str, ts: dt.datetime) -> DataFrame:
    """Task edit outcomes and the tasks snapshot (completion left as it was)."""
    fields = ["name", "description", "priority", "deadline", "status", "completed_at"]

    def tasks(out: DataFrame) -> DataFrame:
        ok = out.filter(F.col("reason").isNull()).select("task_id", "seq", *fields)
        return update_rows(t.tasks, ok, ["task_id"], fields, touched="updated_at", touched_value=ts)
    return commit(folder, "outcomes", requests.edit_tasks(t, reqs), {"tasks": tasks})


def plan_changes(t, reqs: DataFrame, folder: str) -> DataFrame:
    """Plan change outcomes, the tenants snapshot and the issued bills
    appended to billing_summary."""
    def bills(out: DataFrame) -> DataFrame:
        issued = out.filter(F.col("bill_id").isNotNull())
        return t.billing_summary.unionByName(issued.select(
            F.col("bill_id").alias("id"), "tenant_id", "billing_period",
            F.col("total_due").cast("decimal(10,2)").alias("base_charge"),
            F.lit(0).cast("decimal(10,2)").alias("usage_charge"), F.lit(0).cast("decimal(8,2)").alias("storage_gb"),
            F.lit(0).cast("long").alias("api_calls_used"), F.col("total_due").cast("decimal(10,2)").alias("total_due"),
            F.lit("pending").alias("status"), F.col("period_start").alias("created_at"), "period_start", "period_end"))
    return commit(folder, "outcomes", billing.change_plans(t, reqs), {
        "tenants": lambda out: billing.plans_after_changes(t, out), "billing_summary": bills})


def erasures(t, reqs: DataFrame, folder: str) -> DataFrame:
    """Erase outcomes and, built from them as written, every table the erasure changes."""
    tables = {name: (lambda out, name=name: requests.tables_after_erasure(t, out)[name]) for name in requests.ERASED_FROM}
    return commit(folder, "outcomes", requests.erase_users(t, reqs), tables)


def answers(questions: DataFrame, reqs: DataFrame, folder: str) -> DataFrame:
    """Reply outcomes and the questions table with accepted replies."""
    return commit(folder, "outcomes", requests.answer_questions(questions, reqs),
                  {"queries": lambda out: requests.questions_after_answers(questions, out)})


def contact_updates(t, reqs: DataFrame, folder: str, ts: dt.datetime) -> DataFrame:
    """Contact edit outcomes and the users snapshot."""
    fields = ["secondary_email", "phone", "two_factor_enabled"]

    def users(out: DataFrame) -> DataFrame:
        ok = out.filter(F.col("reason").isNull()).select("user_id", "seq", *fields)
        return update_rows(t.users, ok, ["user_id"], fields, touched="updated_at", touched_value=ts)
    return commit(folder, "outcomes", requests.update_contacts(t, reqs), {"users": users})
