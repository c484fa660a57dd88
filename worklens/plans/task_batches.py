"""A batch of mixed task requests, applied in order.

Requests create, edit, reassign and delete tasks and set their status. Each
one meets its task as the requests before it have left it. What a request
needs to know of them, the last assignee, status and name and whether the task
still exists, are running values over the task's requests in order of ``seq``;
all of them share one sort, and a task with very many requests is never held
as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.columns import EMPLOYEE, first_reason, is_blank
from worklens.operators.ids import assign_ids, fresh_id
from worklens.operators.snapshots import commit
from worklens.plans import changes
from worklens.plans.requests import TASK_STATUSES, admit_tasks

REQUEST = (
    "seq long, ts timestamp, op string, tenant_id long, actor_id long, task_id long, project_id long, user_id long, "
    "name string, description string, priority string, deadline date, status string"
)
#: Columns of a task that requests change.
FIELDS = ["name", "description", "priority", "deadline", "status", "completion_pct", "completed_at", "assigned_to"]


def _later(t, requests: DataFrame) -> DataFrame:
    """Outcomes of all requests but creations."""
    stored = t.tasks.select("task_id", F.struct("project_id", "assigned_by", *FIELDS).alias("old"))
    projects = t.projects.select(F.col("project_id").alias("_project"), F.col("tenant_id").alias("_tenant"), "end_date")
    people = t.users.filter(F.col("role_id") == EMPLOYEE).select("user_id", F.col("tenant_id").alias("_employer"))
    found = (requests.join(stored, "task_id", "left").withColumn("_project", F.col("old.project_id"))
             .join(projects, "_project", "left").join(people, "user_id", "left"))
    op, owner = F.col("op"), F.coalesce(F.col("old.assigned_by") == F.col("actor_id"), F.lit(False))
    fixed = first_reason(
        (F.col("old").isNull() | (~owner & (op == "delete")), "not_found"),
        (~owner & op.isin("edit", "assign"), "not_owner"),
        ((op == "assign") & ~F.coalesce(F.col("_employer") == F.col("_tenant"), F.lit(False)), "bad_assignee"),
        ((op == "edit") & is_blank("name"), "missing_field"),
        (op.isin("edit", "status") & ~F.coalesce(F.col("status").isin(TASK_STATUSES), F.lit(False)), "bad_status"),
        ((op == "edit") & F.coalesce(F.col("deadline") > F.col("end_date"), F.lit(False)), "deadline_after_end"),
        (~F.coalesce(op.isin("edit", "assign", "delete", "status"), F.lit(False)), "bad_op"))
    earlier = Window.partitionBy("task_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)

    def last(condition: Column, value: Column, default: Column) -> Column:
        """The value of the last earlier request that the condition holds for."""
        return F.coalesce(F.last(F.when(condition, F.struct(value.alias("x"))), ignorenulls=True).over(earlier), F.struct(default.alias("x")))["x"]

    # Who may edit, reassign and delete never changes, so their outcome depends on nothing but an earlier deletion.
    sound = F.col("_fixed").isNull()
    placed = (
        found.withColumns({"_fixed": fixed, "_owner": owner})
        .withColumn("_gone", F.coalesce(F.max(sound & (op == "delete")).over(earlier), F.lit(False)))
        .withColumn("to_before", last(sound & (op == "assign"), F.col("user_id"), F.col("old.assigned_to"))))
    assignee = F.coalesce(F.col("to_before") == F.col("actor_id"), F.lit(False))
    by_assignee = (op == "status") & ~F.col("_owner")
    reason = F.when(F.col("_gone"), "not_found").otherwise(F.coalesce(
        F.col("_fixed"), F.when(by_assignee & ~assignee, "not_found").when(by_assignee & (F.col("status") == "pending"), "bad_status")))
    decided = placed.withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    edited, moved = accepted & (op == "edit"), accepted & op.isin("edit", "status")
    done = F.col("status") == "completed"
    states = decided.withColumns({
        "status_before": last(moved, F.col("status"), F.col("old.status")),
        "name_before": last(edited, F.col("name"), F.col("old.name"))})
    now = {
        "status": F.when(moved, F.col("status")).otherwise(F.col("status_before")),
        "assigned_to": F.when(accepted & (op == "assign"), F.col("user_id")).otherwise(F.col("to_before")),
        "name": F.when(edited, F.col("name")).otherwise(F.col("name_before"))}

    def image(name: Column, status: Column, assigned_to: Column) -> Column:
        none = F.lit(None).cast("bigint").alias("team_id")
        return F.struct(F.col("_project").alias("project_id"), "task_id", none, name.alias("name"), status.alias("status"),
                        F.col("old.assigned_by").alias("assigned_by"), assigned_to.alias("assigned_to")).cast(changes.FEED_IMAGE)

    return states.select(
        "seq", "ts", "op", F.col("_tenant").alias("tenant_id"), "actor_id", "task_id", "reason",
        F.when(accepted, image(F.col("name_before"), F.col("status_before"), F.col("to_before"))).alias("before"),
        F.when(accepted & (op != "delete"), image(now["name"], now["status"], now["assigned_to"])).alias("after"),
        F.when(edited, F.struct("name", "description", "priority", "deadline")).alias("edit"),
        # An assignee's update also sets how much is done; the assigner leaves it as it is.
        F.when(accepted & by_assignee, F.when(done, 100).otherwise(30)).alias("completion_pct"),
        F.when(moved, F.struct("status", F.when(done & (F.col("status_before") != "completed"), F.col("ts")).alias("since"),
                               (done & (F.col("status_before") == "completed")).alias("same"))).alias("move"))


def run_task_requests(t, requests: DataFrame) -> DataFrame:
    """Decide a batch of task requests (columns of REQUEST), one row per request.

    ``create`` follows the rules of ``admit_tasks``, with user_id as assignee.
    ``edit`` (name, description, priority, deadline and status), ``assign`` (to
    user_id) and ``delete`` are the assigner's. ``status`` comes from the
    assigner, or from the current assignee, who can only start or complete.
    Reasons, besides those of creations: not_found (no such task, or deleted
    before; for delete and status also not the actor's), not_owner,
    bad_assignee, missing_field, bad_status, deadline_after_end, bad_op.
    Accepted rows carry the task's images before and after; new tasks have ids.
    """
    created = admit_tasks(t, requests.filter("op = 'create'").withColumn("assigned_to", F.col("user_id")).select(
        "seq", "ts", "tenant_id", "actor_id", "project_id", "name", "description", "assigned_to", "priority", "deadline"))
    after = F.struct("project_id", F.col("new_task_id").alias("task_id"), F.lit(None).cast("bigint").alias("team_id"), "name", "status",
                     "assigned_by", "assigned_to").cast(changes.FEED_IMAGE)
    new = created.select(
        "seq", "ts", F.lit("create").alias("op"), "tenant_id", F.col("assigned_by").alias("actor_id"), F.col("new_task_id").alias("task_id"), "reason",
        F.when(F.col("reason").isNull(), after).alias("after"),
        F.when(F.col("reason").isNull(), F.struct("name", "description", "priority", "deadline")).alias("edit"))
    return _later(t, requests.filter("op != 'create' or op is null")).unionByName(new, allowMissingColumns=True)


def tasks_after_requests(t, outcomes: DataFrame) -> DataFrame:
    """tasks with the accepted requests applied."""
    accepted = outcomes.filter(F.col("reason").isNull())
    created = accepted.filter("op = 'create'").select(
        "task_id", "after.project_id", "after.assigned_by", "after.assigned_to", "edit.*", "after.status", F.lit(0).alias("completion_pct"),
        F.lit(None).cast("timestamp").alias("completed_at"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    latest = lambda value: F.max_by(value, F.when(F.col(value).isNotNull(), F.col("seq")))
    # The time of completion is that of the last request that completed the task anew.
    since = F.max_by("move.since", F.when(F.col("move").isNotNull() & ~F.col("move.same"), F.col("seq")))
    last = accepted.filter("op != 'create'").groupBy("task_id").agg(
        F.max(F.col("op") == "delete").alias("_gone"), latest("after").alias("_after"), latest("edit").alias("_edit"),
        latest("completion_pct").alias("_pct"), F.max(F.col("move").isNotNull() & ~F.col("move.same")).alias("_moved"), since.alias("_since"),
        F.max("ts").alias("_ts"))
    joined = t.tasks.join(last, "task_id", "left").filter("_gone is null or not _gone")
    touched, edited = F.col("_after").isNotNull(), F.col("_edit").isNotNull()
    values = {name: F.when(edited, F.col(f"_edit.{name}")).otherwise(F.col(name)) for name in ("name", "description", "priority", "deadline")}
    values |= {name: F.when(touched, F.col(f"_after.{name}")).otherwise(F.col(name)) for name in ("status", "assigned_to")}
    values |= {"completion_pct": F.coalesce("_pct", "completion_pct"), "updated_at": F.coalesce("_ts", "updated_at"),
               "completed_at": F.when(F.col("_moved"), F.col("_since")).otherwise(F.col("completed_at"))}
    return joined.select(*(values.get(name, F.col(name)).alias(name) for name in t.tasks.columns)).unionByName(created)


def task_changes(outcomes: DataFrame) -> DataFrame:
    """Outcomes that create or delete a task or really change its status or assignee, as (seq, op, ..., before, after)."""
    differs = lambda name: ~F.col(f"before.{name}").eqNullSafe(F.col(f"after.{name}"))
    op = F.when(F.col("op") == "create", "insert").when(F.col("op") == "delete", "delete").otherwise("update")
    return outcomes.filter(F.col("reason").isNull()).withColumn("op", op).filter((F.col("op") != "update") | differs("status") | differs("assigned_to"))


def commit_task_requests(t, requests: DataFrame, folder: str) -> DataFrame:
    """Run a batch and write all that follows from it; returns the requests that changed a task's existence, status or assignee.

    Writes the tasks snapshot and one feed change per change, and from these
    rows the tenants' counters carried forward, audit rows and notifications.
    """
    outcomes = commit(folder, "outcomes", run_task_requests(t, requests), {"tasks": lambda out: tasks_after_requests(t, out)})
    found = task_changes(outcomes)
    commit(folder, "changes_added", changes.feed_rows(t, found.withColumn("entity", F.lit("task")), "seq", F.col("ts")), {
        "analytics_summary": lambda new: changes.resume_summary(t.analytics_summary, t.changes.unionByName(new)).drop("changes_applied"),
        "activity_logs_added": lambda new: assign_ids(
            changes.audit_from_changes(new), "change_id", fresh_id(t, "activity_logs", "id"), "id").drop("change_id"),
        "notifications_added": lambda new: changes.notification_rows(changes.notifications_from_changes(t, new), fresh_id(t, "notifications", "id"))})
    return found
