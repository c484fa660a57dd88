"""Rule-checked bulk changes: a batch of requests in, outcomes and new rows out.

Each job takes a request frame with a unique ``seq`` (the order the requests
apply in), a ``ts`` where time matters, the caller's ``tenant_id`` and
``actor_id`` plus the fields of the change. It returns one row per request
with a ``reason``: NULL when accepted, else the first rule it breaks. Helper
functions turn the accepted requests into the new table snapshots.

Conflicts inside a batch are resolved in ``seq`` order: first claim per key
wins, decided with keyed aggregates and joins rather than a serial loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.columns import (
    ADMIN, EMAIL_PATTERN, EMPLOYEE, MANAGER, PHONE_PATTERN, address_key, empty_as_null, first_reason,
    full_name, is_blank, lookup, trim_all,
)
from worklens.functions.rates import PROJECT_LIMIT, USER_LIMIT, quota
from worklens.operators.claims import resolve_claims
from worklens.operators.ids import assign_ids, fresh_id
from worklens.operators.writes import clear_references, insert_ignore, update_rows
from worklens.plans.changes import NOTIFICATION_TITLES, notification_message
from worklens.plans.directory import own_team
from worklens.plans.feeds import visible_messages

ROLE_IDS = {"admin": ADMIN, "manager": MANAGER, "employee": EMPLOYEE}


def actor_roles(t, requests: DataFrame) -> DataFrame:
    """Requests with ``actor_role``: the actor's role if the actor is a user of
    the request's tenant, else NULL."""
    actors = t.users.select(F.col("user_id").alias("actor_id"), F.col("tenant_id").alias("_actor_tenant"),
                            F.col("role_id").alias("_actor_role"))
    return (requests.join(actors, "actor_id", "left")
            .withColumn("actor_role", F.when(F.col("_actor_tenant") == F.col("tenant_id"), F.col("_actor_role")))
            .drop("_actor_tenant", "_actor_role"))


def _room(t, stored: DataFrame, limits: dict) -> DataFrame:
    """How many more rows each tenant may add under its plan; NULL = no limit."""
    held = stored.groupBy("tenant_id").agg(F.count("*").alias("_held"))
    return (t.tenants.select("tenant_id", quota("plan", limits).alias("_limit"))
            .join(held, "tenant_id", "left")
            .select("tenant_id", (F.col("_limit") - F.coalesce("_held", F.lit(0))).alias("room")))


# ---------------------------------------------------------------- users

def admit_users(t, requests: DataFrame) -> DataFrame:
    """Add users from admin requests (seq, tenant_id, actor_id, name, email, role).

    Reasons, first that applies: missing_field (blank name or e-mail); quota
    (stored users, inactive included, plus users accepted earlier in the batch
    reach the plan's limit); email_taken (the address, ignoring case and
    trailing spaces, is stored or was accepted earlier). Accepted names split
    at the first space of the trimmed name; 'admin' and 'manager' map to their
    roles, anything else to employee. New users get fresh ids in seq order.
    """
    stored_emails = t.users.select(address_key("email").alias("claim")).distinct().withColumn("_stored", F.lit(True))
    req = (requests.withColumn("claim", address_key("email"))
           .join(stored_emails, "claim", "left")
           .withColumn("stored_conflict", F.coalesce(F.col("_stored"), F.lit(False)))
           .withColumn("pre_reason", first_reason((is_blank("name") | is_blank("email"), "missing_field"))))
    decided = resolve_claims(req, _room(t, t.users, USER_LIMIT), "email_taken")
    out = requests.join(decided, "seq")
    name = trim_all("name")
    parts = F.split(name, " ", 2)
    accepted = F.col("reason").isNull()
    out = out.select(
        "seq", "tenant_id", "reason",
        F.when(accepted, F.coalesce(F.nullif(parts.getItem(0), F.lit("")), name)).alias("first_name"),
        F.when(accepted, F.coalesce(F.get(parts, 1), F.lit(""))).alias("last_name"),
        F.when(accepted, lookup(F.lower(F.col("role")), ROLE_IDS, EMPLOYEE)).cast("long").alias("role_id"),
        F.when(accepted, F.col("email")).alias("email"))
    numbered = assign_ids(out.filter(accepted).select("seq"), "seq", fresh_id(t, "users", "user_id"), "new_user_id")
    return (out.join(numbered, "seq", "left")
            .select("seq", "tenant_id", "reason", "first_name", "last_name", "role_id", "new_user_id", "email"))


def new_user_rows(admitted: DataFrame, ts: dt.datetime) -> DataFrame:
    """Accepted users in the stored users shape, active, with defaults."""
    now = F.lit(ts).cast("timestamp")
    return admitted.filter(F.col("reason").isNull()).select(
        F.col("new_user_id").alias("user_id"), "tenant_id", "role_id", "first_name", "last_name", "email",
        F.lit(True).alias("is_active"), now.alias("created_at"), now.alias("updated_at"),
        F.lit(False).alias("two_factor_enabled"), F.lit(False).alias("notification_email"),
        F.lit(False).alias("notification_sms"), F.lit("system").alias("theme_preference"))


# ---------------------------------------------------------------- projects

def open_project(status: str = "status") -> Column:
    """A project still open: neither completed nor cancelled."""
    return ~F.col(status).isin("completed", "cancelled")


def admit_projects(t, requests: DataFrame) -> DataFrame:
    """Create projects from admin requests.

    requests: seq, ts, tenant_id, actor_id, name, description, type, priority,
    est_end_date, team_id. Reasons in order: not_admin; missing_field (blank
    name); foreign_team (a team of another tenant); quota (projects stored,
    closed ones included, plus earlier accepted ones reach the plan's limit);
    team_busy (the team holds a project neither completed nor cancelled,
    stored or accepted earlier in the batch). Priority defaults to medium
    (empty text counts as missing) and status is active.
    """
    teams = t.teams.select("team_id", F.col("tenant_id").alias("_team_tenant"))
    busy = t.projects.filter(open_project() & F.col("team_id").isNotNull()).select(
        F.col("team_id").alias("claim")).distinct().withColumn("_busy", F.lit(True))
    req = (actor_roles(t, requests).join(teams, "team_id", "left")
           .withColumn("claim", F.col("team_id"))
           .join(busy, "claim", "left")
           .withColumn("stored_conflict", F.coalesce(F.col("_busy"), F.lit(False)))
           .withColumn("pre_reason", first_reason(
               (F.col("actor_role").isNull() | (F.col("actor_role") != ADMIN), "not_admin"),
               (is_blank("name"), "missing_field"),
               (F.col("team_id").isNotNull() & ~F.col("_team_tenant").eqNullSafe(F.col("tenant_id")), "foreign_team"))))
    decided = resolve_claims(req, _room(t, t.projects, PROJECT_LIMIT), "team_busy")
    out = requests.join(decided, "seq")
    accepted = F.col("reason").isNull()
    numbered = assign_ids(out.filter(accepted).select("seq"), "seq", fresh_id(t, "projects", "project_id"),
                          "new_project_id")
    return (out.join(numbered, "seq", "left")
            .select("seq", "tenant_id", "reason", "new_project_id", "name", "description", "type",
                    F.coalesce(empty_as_null("priority"), F.lit("medium")).alias("priority"),
                    F.lit("active").alias("status"), "est_end_date", "team_id", "ts"))


def new_project_rows(admitted: DataFrame) -> DataFrame:
    """Accepted projects in the stored projects shape."""
    return admitted.filter(F.col("reason").isNull()).select(
        F.col("new_project_id").alias("project_id"), "tenant_id", "name", "description", "type", "priority",
        "status", F.lit(0).alias("progress"), F.lit(None).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"), "est_end_date", F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"), "team_id")


PROJECT_FIELDS = ["name", "description", "type", "priority", "status", "est_end_date", "team_id"]


def update_projects(t, requests: DataFrame) -> DataFrame:
    """Overwrite project fields and status from admin requests.

    requests: seq, ts, tenant_id, actor_id, project_id and the fields
    name, description, type, priority, status, est_end_date, team_id.
    Reasons: not_admin; not_found (no such project in the tenant);
    missing_field (blank name); foreign_team (a team of another tenant); team_busy when another open project holds
    the requested team, whatever the new status. A team freed by this batch
    is free only for the next batch; two requests moving different projects
    into one free team: the first wins. The last accepted request per project
    sets its fields.
    """
    projects = t.projects.select("project_id", F.col("tenant_id").alias("_p_tenant"))
    holders = t.projects.filter(open_project() & F.col("team_id").isNotNull()).select(
        F.col("team_id").alias("_team"), F.col("project_id").alias("_holder"))
    teams = t.teams.select("team_id", F.col("tenant_id").alias("_team_tenant"))
    req = actor_roles(t, requests).join(projects, "project_id", "left").join(teams, "team_id", "left")
    other_holder = (req.select("seq", "project_id", F.col("team_id").alias("_team")).join(holders, "_team")
                    .filter(F.col("_holder") != F.col("project_id")).select("seq").distinct()
                    .withColumn("_held", F.lit(True)))
    req = req.join(other_holder, "seq", "left").withColumn("reason", first_reason(
        (F.col("actor_role").isNull() | (F.col("actor_role") != ADMIN), "not_admin"),
        (~F.col("_p_tenant").eqNullSafe(F.col("tenant_id")), "not_found"),
        (is_blank("name"), "missing_field"),
        (F.col("team_id").isNotNull() & ~F.col("_team_tenant").eqNullSafe(F.col("tenant_id")), "foreign_team"),
        (F.col("_held").isNotNull(), "team_busy")))
    claims = (req.filter(F.col("reason").isNull() & F.col("team_id").isNotNull() & open_project())
              .groupBy("team_id").agg(F.min_by("project_id", "seq").alias("_winner")))
    req = (req.join(claims, "team_id", "left")
           .withColumn("reason", F.when(F.col("reason").isNull() & open_project() & F.col("_winner").isNotNull()
                                        & (F.col("_winner") != F.col("project_id")), F.lit("team_busy"))
                       .otherwise(F.col("reason"))))
    return req.select("seq", "project_id", "tenant_id", "reason", *PROJECT_FIELDS, "ts")


def projects_after_updates(t, outcomes: DataFrame) -> DataFrame:
    """projects with the last accepted update per project applied."""
    accepted = outcomes.filter(F.col("reason").isNull())
    patched = update_rows(t.projects, accepted.select("project_id", "seq", *PROJECT_FIELDS),
                          ["project_id"], PROJECT_FIELDS)
    last_ts = accepted.groupBy("project_id").agg(F.max_by("ts", "seq").alias("_ts"))
    return (patched.join(last_ts, "project_id", "left")
            .withColumn("updated_at", F.coalesce(F.col("_ts"), F.col("updated_at"))).drop("_ts"))


# ---------------------------------------------------------------- teams

def admit_teams(t, requests: DataFrame) -> DataFrame:
    """Create teams from admin requests (seq, tenant_id, actor_id, team_name, manager_id).

    A request is identified by (seq, tenant_id, manager_id), so a resubmitted
    request may share its seq with another manager's.

    Reasons, in order: missing_field (blank name or no manager);
    manager_busy (a stored team of the tenant, or a request accepted earlier,
    has that manager); foreign_manager (the manager is not a user of the
    tenant). The first request per (tenant, manager) passing the other checks
    is the one accepted; every later one finds the manager busy.
    """
    users = t.users.select(F.col("user_id").alias("manager_id"), F.col("tenant_id").alias("_m_tenant"))
    stored = t.teams.select("tenant_id", "manager_id").distinct().withColumn("_stored", F.lit(True))
    req = (requests.join(users, "manager_id", "left").join(stored, ["tenant_id", "manager_id"], "left")
           .withColumn("_missing", is_blank("team_name") | F.col("manager_id").isNull())
           .withColumn("_foreign", ~F.col("_m_tenant").eqNullSafe(F.col("tenant_id"))))
    first = (req.filter(~F.col("_missing") & F.col("_stored").isNull() & ~F.col("_foreign"))
             .groupBy("tenant_id", "manager_id").agg(F.min("seq").alias("_first")))
    req = req.join(first, ["tenant_id", "manager_id"], "left")
    reason = first_reason(
        (F.col("_missing"), "missing_field"),
        (F.col("_stored").isNotNull() | (F.col("_first").isNotNull() & (F.col("seq") > F.col("_first"))),
         "manager_busy"),
        (F.col("_foreign"), "foreign_manager"))
    out = req.withColumn("reason", reason)
    numbered = assign_ids(out.filter(F.col("reason").isNull()).select("seq", "tenant_id", "manager_id"),
                          ["seq", "tenant_id", "manager_id"], fresh_id(t, "teams", "team_id"), "new_team_id")
    return (out.join(numbered, ["seq", "tenant_id", "manager_id"], "left")
            .select("seq", "tenant_id", "manager_id", "team_name", "reason", "new_team_id"))


def rename_teams(t, patches: DataFrame) -> DataFrame:
    """Apply team renames (seq, tenant_id, team_id, team_name).

    Only patches from the team's own tenant count; per team the one with the
    greatest seq sets the name. One row per team with ``changed`` when the
    name differs from the stored one.
    """
    owned = (patches.join(t.teams.select("team_id", F.col("tenant_id").alias("_owner")), "team_id")
             .filter(F.col("tenant_id") == F.col("_owner")))
    last = owned.groupBy("team_id").agg(F.max_by("team_name", "seq").alias("_new"), F.lit(True).alias("_has"))
    return (t.teams.join(last, "team_id", "left")
            .select("team_id", "tenant_id",
                    F.when(F.col("_has").isNotNull(), F.col("_new")).otherwise(F.col("team_name")).alias("team_name"),
                    (F.col("_has").isNotNull() & ~F.col("_new").eqNullSafe(F.col("team_name"))).alias("changed")))


RENAME_TEAMS_SQL_TEMPLATE = """
WITH owned AS (SELECT p.* FROM patches p JOIN teams t ON t.team_id = p.team_id AND t.tenant_id = p.tenant_id),
     last AS (SELECT team_id, arg_max(team_name, seq) AS new_name FROM owned GROUP BY team_id)
SELECT t.team_id, t.tenant_id, CASE WHEN l.team_id IS NULL THEN t.team_name ELSE l.new_name END AS team_name,
       l.team_id IS NOT NULL AND l.new_name IS DISTINCT FROM t.team_name AS changed
FROM teams t LEFT JOIN last l USING (team_id)
"""


def apply_memberships(t, requests: DataFrame) -> DataFrame:
    """Apply add and remove requests (seq, ts, team_id, employee_id, op).

    Per (team, employee) the request with the greatest seq decides: remove
    drops the pair, add keeps a stored joined_at or starts at the request's
    ts. Requests naming a team and a user of different tenants, or unknown
    ones, are ignored. Returns the whole new team_members table.
    """
    teams = t.teams.select("team_id", F.col("tenant_id").alias("_team_tenant"))
    users = t.users.select(F.col("user_id").alias("employee_id"), F.col("tenant_id").alias("_user_tenant"))
    valid = (requests.join(teams, "team_id").join(users, "employee_id")
             .filter(F.col("_team_tenant") == F.col("_user_tenant")))
    if "tenant_id" in requests.columns:
        valid = valid.filter(F.col("tenant_id").isNull() | (F.col("tenant_id") == F.col("_team_tenant")))
    last = valid.groupBy("team_id", "employee_id").agg(F.max_by(F.struct("op", "ts"), F.col("seq")).alias("_r"))
    stored = t.team_members.dropDuplicates(["team_id", "employee_id"])
    merged = stored.join(last, ["team_id", "employee_id"], "full")
    keep = F.col("_r").isNull() | (F.col("_r.op") == "add")
    return (merged.filter(keep)
            .select("team_id", "employee_id", F.coalesce(F.col("joined_at"), F.col("_r.ts")).alias("joined_at")))


# ---------------------------------------------------------------- tasks

def _task_context(t) -> DataFrame:
    return (t.tasks.select("task_id", "project_id", "assigned_by", "assigned_to", "status", "completed_at")
            .join(t.projects.select("project_id", F.col("tenant_id").alias("_p_tenant"),
                                    F.col("end_date").alias("_p_end")), "project_id", "left"))


def admit_tasks(t, requests: DataFrame) -> DataFrame:
    """Create tasks from admin or manager requests.

    requests: seq, ts, tenant_id, actor_id, project_id, name, description,
    assigned_to, priority, deadline. Reasons: not_allowed (actor neither
    admin nor manager of the tenant); missing_field (no project or blank
    name); not_found (project not in the tenant); from an admin, bad_assignee
    (assignee not a user of the tenant); from a manager, deadline_after_end
    (deadline after the project's end_date; no end date passes), and the task
    starts unassigned. Tasks start pending at 0% with priority medium unless
    given.
    """
    projects = t.projects.select("project_id", F.col("tenant_id").alias("_p_tenant"), F.col("end_date").alias("_p_end"))
    assignees = t.users.select(F.col("user_id").alias("assigned_to"), F.col("tenant_id").alias("_a_tenant"))
    req = actor_roles(t, requests).join(projects, "project_id", "left").join(assignees, "assigned_to", "left")
    is_admin = F.col("actor_role") == ADMIN
    reason = first_reason(
        (F.col("actor_role").isNull() | ~F.col("actor_role").isin(ADMIN, MANAGER), "not_allowed"),
        (F.col("project_id").isNull() | is_blank("name"), "missing_field"),
        (~F.col("_p_tenant").eqNullSafe(F.col("tenant_id")), "not_found"),
        (is_admin & F.col("assigned_to").isNotNull() & ~F.col("_a_tenant").eqNullSafe(F.col("tenant_id")),
         "bad_assignee"),
        (~is_admin & F.col("deadline").isNotNull() & F.col("_p_end").isNotNull()
         & (F.col("deadline") > F.col("_p_end")), "deadline_after_end"))
    out = req.withColumn("reason", reason).withColumn(
        "assigned_to", F.when(is_admin, F.col("assigned_to")))
    numbered = assign_ids(out.filter(F.col("reason").isNull()).select("seq"), "seq", fresh_id(t, "tasks", "task_id"),
                          "new_task_id")
    return (out.join(numbered, "seq", "left")
            .select("seq", "tenant_id", "project_id", "reason", "new_task_id", "name", "description",
                    F.col("actor_id").alias("assigned_by"), "assigned_to",
                    F.lit("pending").alias("status"),
                    F.coalesce(empty_as_null("priority"), F.lit("medium")).alias("priority"), "deadline", "ts"))


def new_task_rows(admitted: DataFrame) -> DataFrame:
    """Accepted tasks in the stored tasks shape."""
    return admitted.filter(F.col("reason").isNull()).select(
        F.col("new_task_id").alias("task_id"), "project_id", "assigned_by", "assigned_to", "name", "description",
        "status", "priority", "deadline", F.lit(0).alias("completion_pct"),
        F.lit(None).cast("timestamp").alias("completed_at"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"))


def new_task_notifications(admitted: DataFrame) -> DataFrame:
    """task_assigned notifications for accepted tasks created with an
    assignee, keyed by the request's seq."""
    return admitted.filter(F.col("reason").isNull() & F.col("assigned_to").isNotNull()).select(
        "seq", F.col("assigned_to").alias("user_id"), F.lit("task_assigned").alias("type"),
        F.lit(NOTIFICATION_TITLES["task_assigned"]).alias("title"),
        notification_message("task_assigned", F.col("name")).alias("message"),
        F.to_json(F.struct(F.col("new_task_id").alias("task_id"), F.col("project_id"))).alias("data"),
        F.lit(False).alias("is_read"), F.col("ts").alias("created_at"))


def assign_tasks(t, requests: DataFrame) -> DataFrame:
    """Reassign tasks from manager requests (seq, ts, tenant_id, actor_id, task_id, user_id).

    Reasons: not_found (the task's project is not in the tenant); not_owner
    (the actor did not assign the task); bad_assignee (not an employee of the
    tenant). None of these checks depends on earlier requests, so the batch
    is decided in one pass; ``changed`` tells whether the assignee differs
    from the one before the request (stored or set by an earlier accepted
    request), which is when the new assignee is notified.
    """
    ctx = _task_context(t).select("task_id", "assigned_by", F.col("assigned_to").alias("_stored_to"), "_p_tenant")
    employees = (t.users.filter(F.col("role_id") == EMPLOYEE)
                 .select("user_id", F.col("tenant_id").alias("_u_tenant")))
    req = requests.join(ctx, "task_id", "left").join(employees, "user_id", "left")
    reason = first_reason(
        (~F.col("_p_tenant").eqNullSafe(F.col("tenant_id")), "not_found"),
        (~F.col("assigned_by").eqNullSafe(F.col("actor_id")), "not_owner"),
        (~F.col("_u_tenant").eqNullSafe(F.col("tenant_id")), "bad_assignee"))
    out = req.withColumn("reason", reason)
    accepted = out.filter(F.col("reason").isNull()).select("task_id", "seq", "user_id", "_stored_to")
    w = Window.partitionBy("task_id").orderBy("seq")
    prev = accepted.withColumn("_before", F.coalesce(F.lag("user_id").over(w), F.col("_stored_to"))) \
        .withColumn("_prev_set", F.lag("seq").over(w).isNotNull())
    prev = prev.select("seq", F.when(F.col("_prev_set"), F.col("_before")).otherwise(F.col("_stored_to"))
                       .alias("_before"))
    return (out.join(prev, "seq", "left")
            .select("seq", "task_id", "reason", F.when(F.col("reason").isNull(), F.col("user_id")).alias("assigned_to"),
                    F.col("_before").alias("previous_assignee"),
                    (F.col("reason").isNull() & ~F.col("_before").eqNullSafe(F.col("user_id"))).alias("changed"),
                    "ts"))


def assignment_notifications(t, outcomes: DataFrame) -> DataFrame:
    """new_task notifications for accepted reassignments that changed the assignee."""
    names = t.tasks.select("task_id", "name")
    return (outcomes.filter(F.col("changed")).join(names, "task_id").select(
        "seq", F.col("assigned_to").alias("user_id"), F.lit("new_task").alias("type"), F.lit(NOTIFICATION_TITLES["new_task"]).alias("title"),
        notification_message("new_task", F.col("name")).alias("message"),
        F.to_json(F.struct("task_id")).alias("data"), F.lit(False).alias("is_read"),
        F.col("ts").alias("created_at")))


TASK_EDIT_FIELDS = ["name", "description", "priority", "deadline", "status"]
TASK_STATUSES = ["pending", "in_progress", "completed"]


def edit_tasks(t, requests: DataFrame) -> DataFrame:
    """Let the assigner overwrite task fields (seq, ts, tenant_id, actor_id,
    task_id, name, description, priority, deadline, status).

    Reasons: not_found (task not in the tenant); not_owner (actor is not the
    assigner); missing_field (blank name); bad_status (status outside the
    task statuses); deadline_after_end (after the project's end_date).
    completion_pct is left as it was; completed_at is set on completion and
    cleared when a task is reopened.
    """
    ctx = _task_context(t).select("task_id", "assigned_by", "_p_tenant", "_p_end",
                                  F.col("status").alias("_old_status"), F.col("completed_at").alias("_old_done"))
    req = requests.join(ctx, "task_id", "left")
    reason = first_reason(
        (~F.col("_p_tenant").eqNullSafe(F.col("tenant_id")), "not_found"),
        (~F.col("assigned_by").eqNullSafe(F.col("actor_id")), "not_owner"),
        (is_blank("name"), "missing_field"),
        (~F.col("status").isin(TASK_STATUSES) | F.col("status").isNull(), "bad_status"),
        (F.col("deadline").isNotNull() & F.col("_p_end").isNotNull() & (F.col("deadline") > F.col("_p_end")),
         "deadline_after_end"))
    done_at = (F.when(F.col("status") != "completed", F.lit(None).cast("timestamp"))
               .when(F.col("_old_status") == "completed", F.coalesce(F.col("_old_done"), F.col("ts")))
               .otherwise(F.col("ts")))
    return req.select("seq", "task_id", reason.alias("reason"), *TASK_EDIT_FIELDS, done_at.alias("completed_at"), "ts")


def apply_task_status(t, requests: DataFrame) -> DataFrame:
    """Apply assignees' status updates (seq, ts, actor_id, task_id, status).

    Reasons: not_found (the actor is not the task's assignee); bad_status
    (neither in_progress nor completed). in_progress sets 30%, completed sets
    100% and stamps completed_at with the request time; reopening clears it.
    """
    tasks = t.tasks.select("task_id", F.col("assigned_to").alias("_assignee"))
    req = requests.join(tasks, "task_id", "left")
    reason = first_reason(
        (~F.col("_assignee").eqNullSafe(F.col("actor_id")) | F.col("_assignee").isNull(), "not_found"),
        (~F.coalesce(F.col("status").isin("in_progress", "completed"), F.lit(False)), "bad_status"))
    ok = reason.isNull()
    return req.select(
        "seq", "task_id", reason.alias("reason"),
        F.when(ok, F.col("status")).alias("status"),
        F.when(ok, F.when(F.col("status") == "completed", F.lit(100)).otherwise(F.lit(30))).cast("int")
        .alias("completion_pct"),
        F.when(ok & (F.col("status") == "completed"), F.col("ts")).cast("timestamp").alias("completed_at"))


def tasks_after_status(t, outcomes: DataFrame, ts: dt.datetime) -> DataFrame:
    """tasks with the last accepted status update per task applied."""
    fields = ["status", "completion_pct", "completed_at"]
    accepted = outcomes.filter(F.col("reason").isNull()).select("task_id", "seq", *fields)
    return update_rows(t.tasks, accepted, ["task_id"], fields, touched="updated_at", touched_value=ts)


def task_change_images(t, before: DataFrame, after: DataFrame) -> DataFrame:
    """Change-feed rows (entity, op, tenant_id, before, after) for tasks whose
    status or assignee differs between two snapshots of the tasks table."""
    image = ("struct<project_id:bigint,task_id:bigint,team_id:bigint,name:string,status:string,"
             "assigned_by:bigint,assigned_to:bigint>")

    def img(df: DataFrame, alias: str) -> DataFrame:
        return df.select("task_id", F.struct("project_id", "task_id", F.lit(None).cast("bigint").alias("team_id"),
                                             "name", "status", "assigned_by", "assigned_to").cast(image).alias(alias))

    pairs = (img(before, "before").join(img(after, "after"), "task_id")
             .filter(~F.col("before.status").eqNullSafe(F.col("after.status"))
                     | ~F.col("before.assigned_to").eqNullSafe(F.col("after.assigned_to"))))
    tenants = t.projects.select(F.col("project_id").alias("_pid"), "tenant_id")
    return (pairs.join(tenants, F.col("after.project_id") == F.col("_pid"), "left")
            .select(F.lit("task").alias("entity"), F.lit("update").alias("op"), "tenant_id", "before", "after",
                    F.col("task_id").alias("_order")))


# ---------------------------------------------------------------- people

#: Tables with rows that go, or columns that become NULL, when users are erased.
ERASED_FROM = ["users", "tasks", "team_members", "team_messages", "team_message_reads", "team_message_deletions",
               "notifications", "attendance", "leave_requests", "activity_logs"]


def erase_users(t, requests: DataFrame) -> DataFrame:
    """Erase users from admin requests (seq, tenant_id, actor_id, user_id).

    Reasons: not_admin; not_found (user not in the tenant); is_admin;
    manages_team, assigned_tasks (restrict rules: still a team manager or a
    task assigner). All or nothing per user: the blocking rules are checked
    first and only unblocked users are removed (``tables_after_erasure``).
    """
    targets = t.users.select("user_id", F.col("tenant_id").alias("_u_tenant"), F.col("role_id").alias("_u_role"))
    managers = t.teams.select(F.col("manager_id").alias("user_id")).distinct().withColumn("_manages", F.lit(True))
    assigners = t.tasks.select(F.col("assigned_by").alias("user_id")).distinct().withColumn("_assigns", F.lit(True))
    req = (actor_roles(t, requests).join(targets, "user_id", "left").join(managers, "user_id", "left")
           .join(assigners, "user_id", "left"))
    reason = first_reason(
        (F.col("actor_role").isNull() | (F.col("actor_role") != ADMIN), "not_admin"),
        (~F.col("_u_tenant").eqNullSafe(F.col("tenant_id")), "not_found"),
        (F.col("_u_role") == ADMIN, "is_admin"),
        (F.col("_manages").isNotNull(), "manages_team"),
        (F.col("_assigns").isNotNull(), "assigned_tasks"))
    return req.select("seq", "tenant_id", "user_id", reason.alias("reason"))


def tables_after_erasure(t, outcomes: DataFrame) -> dict[str, DataFrame]:
    """The tables of ERASED_FROM without the erased users and every row that cascades from them.

    Their memberships, messages with all receipts and hides of these, receipts,
    hides, notifications, attendance, leave and activity rows go. Tasks lose
    them as assignee, leave requests as approver, and replies the deleted
    message they quote.
    """
    gone = outcomes.filter(F.col("reason").isNull()).select("user_id").distinct()
    lost_messages = t.team_messages.join(gone.withColumnRenamed("user_id", "sender_id"), "sender_id", "left_semi").select("message_id")

    def without(df: DataFrame, column: str, ids: DataFrame = gone) -> DataFrame:
        return df.join(ids.select(F.col(ids.columns[0]).alias(column)), column, "left_anti").select(*df.columns)

    return {
        "users": without(t.users, "user_id"), "tasks": clear_references(t.tasks, "assigned_to", gone),
        "team_members": without(t.team_members, "employee_id"),
        "team_messages": clear_references(without(t.team_messages, "sender_id"), "reply_to_id", lost_messages),
        "team_message_reads": without(without(t.team_message_reads, "user_id"), "message_id", lost_messages),
        "team_message_deletions": without(without(t.team_message_deletions, "user_id"), "message_id", lost_messages),
        "notifications": without(t.notifications, "user_id"), "attendance": without(t.attendance, "user_id"),
        "leave_requests": clear_references(without(t.leave_requests, "user_id"), "approved_by", gone),
        "activity_logs": without(t.activity_logs, "actor_id"),
    }


def update_profiles(t, requests: DataFrame) -> DataFrame:
    """Apply profile edits (seq, user_id, first_name, last_name, department,
    job_title, timezone, theme_preference, notification_email, notification_sms).

    missing_name when a trimmed name is empty. Accepted edits trim names,
    turn empty department or job title into NULL and default the zone to
    Asia/Kolkata, the theme to system and the flags to false. Rejected rows
    keep the stored values.
    """
    stored = t.users.select("user_id", *[F.col(c).alias(f"_s_{c}") for c in (
        "first_name", "last_name", "department", "job_title", "timezone", "theme_preference",
        "notification_email", "notification_sms")])
    req = requests.join(stored, "user_id", "left")
    first, last = trim_all("first_name"), trim_all("last_name")
    reason = first_reason((F.coalesce(first, F.lit("")) == "", "missing_name"),
                          (F.coalesce(last, F.lit("")) == "", "missing_name"))
    ok = reason.isNull()

    def pick(new: Column, name: str) -> Column:
        return F.when(ok, new).otherwise(F.col(f"_s_{name}")).alias(name)

    return req.select(
        "seq", "user_id", reason.alias("reason"),
        pick(first, "first_name"), pick(last, "last_name"),
        pick(empty_as_null(trim_all("department")), "department"),
        pick(empty_as_null(trim_all("job_title")), "job_title"),
        pick(F.coalesce(empty_as_null("timezone"), F.lit("Asia/Kolkata")), "timezone"),
        pick(F.coalesce(empty_as_null("theme_preference"), F.lit("system")), "theme_preference"),
        pick(F.coalesce(F.col("notification_email"), F.lit(False)), "notification_email"),
        pick(F.coalesce(F.col("notification_sms"), F.lit(False)), "notification_sms"))


def update_contacts(t, requests: DataFrame) -> DataFrame:
    """Change contact details (seq, user_id, secondary_email, phone, two_factor_enabled).

    Reasons: same_as_email (secondary equals the work address); bad_email,
    bad_phone (formats); address_taken (the secondary address is another
    user's work or secondary address, or an earlier request of the batch
    claimed it). Empty text clears a field.
    """
    users = t.users.select("user_id", address_key("email").alias("_own"))
    held = (t.users.select("user_id", address_key("email").alias("claim"))
            .unionByName(t.users.filter(F.col("secondary_email").isNotNull())
                         .select("user_id", address_key("secondary_email").alias("claim")))
            .withColumnRenamed("user_id", "_holder"))
    sec = empty_as_null(trim_all("secondary_email"))
    phone = empty_as_null(trim_all("phone"))
    req = (requests.withColumn("_sec", sec).withColumn("_phone", phone).join(users, "user_id", "left")
           .withColumn("claim", address_key("_sec")))
    taken = (req.select("seq", "user_id", "claim").join(held, "claim")
             .filter(F.col("_holder") != F.col("user_id")).select("seq").distinct().withColumn("_taken", F.lit(True)))
    req = req.join(taken, "seq", "left")
    pre = first_reason(
        (F.col("_sec").isNotNull() & (F.col("claim") == F.col("_own")), "same_as_email"),
        (F.col("_sec").isNotNull() & ~F.col("_sec").rlike(EMAIL_PATTERN), "bad_email"),
        (F.col("_phone").isNotNull() & ~F.col("_phone").rlike(PHONE_PATTERN), "bad_phone"),
        (F.col("_taken").isNotNull(), "address_taken"))
    req = req.withColumn("_pre", pre)
    first = (req.filter(F.col("_pre").isNull() & F.col("claim").isNotNull())
             .groupBy("claim").agg(F.min_by("user_id", "seq").alias("_claimer")))
    req = req.join(first, "claim", "left")
    reason = F.coalesce(F.col("_pre"), F.when(F.col("_claimer").isNotNull() & (F.col("_claimer") != F.col("user_id")),
                                              F.lit("address_taken")))
    ok = reason.isNull()
    return req.select("seq", "user_id", reason.alias("reason"),
                      F.when(ok, F.col("_sec")).alias("secondary_email"), F.when(ok, F.col("_phone")).alias("phone"),
                      F.when(ok, F.coalesce(F.col("two_factor_enabled"), F.lit(False))).alias("two_factor_enabled"))


def register_tenants(t, requests: DataFrame) -> DataFrame:
    """Sign up organisations (seq, ts, org_name, plan, admin_name, admin_email,
    secondary_email, phone).

    Reasons: missing_field; same_secondary (secondary equals the work
    address); bad_phone; email_taken (the work address is held by anyone, as
    work or secondary address); secondary_taken (likewise for the secondary
    address); within the batch the first request claiming an address wins
    it, even when that request fails a later rule. Accepted requests get a
    tenant (plan defaults to free), its admin user and a zeroed summary row.
    """
    held = (t.users.select(address_key("email").alias("_a"))
            .unionByName(t.users.filter(F.col("secondary_email").isNotNull())
                         .select(address_key("secondary_email").alias("_a"))).distinct())
    req = requests.withColumn("_work", address_key("admin_email")).withColumn(
        "_second", address_key(empty_as_null(trim_all("secondary_email"))))
    claims = (req.select("seq", F.col("_work").alias("_a")).unionByName(
        req.filter(F.col("_second").isNotNull()).select("seq", F.col("_second").alias("_a"))))
    first = claims.groupBy("_a").agg(F.min("seq").alias("_first"))
    held_flag = held.withColumn("_held", F.lit(True))
    work = (req.select("seq", F.col("_work").alias("_a")).join(held_flag, "_a", "left").join(first, "_a", "left")
            .select("seq", (F.col("_held").isNotNull() | (F.col("_first") < F.col("seq"))).alias("_work_taken")))
    second = (req.filter(F.col("_second").isNotNull()).select("seq", F.col("_second").alias("_a"))
              .join(held_flag, "_a", "left").join(first, "_a", "left")
              .select("seq", (F.col("_held").isNotNull() | (F.col("_first") < F.col("seq"))).alias("_second_taken")))
    req = req.join(work, "seq", "left").join(second, "seq", "left")
    reason = first_reason(
        (is_blank("org_name") | is_blank("admin_name") | is_blank("admin_email"), "missing_field"),
        (F.col("_second").isNotNull() & (F.col("_second") == F.col("_work")), "same_secondary"),
        (F.col("phone").isNotNull() & ~trim_all("phone").rlike(PHONE_PATTERN), "bad_phone"),
        (F.coalesce(F.col("_work_taken"), F.lit(False)), "email_taken"),
        (F.coalesce(F.col("_second_taken"), F.lit(False)), "secondary_taken"))
    out = req.withColumn("reason", reason)
    accepted = out.filter(F.col("reason").isNull()).select("seq")
    tenants = assign_ids(accepted, "seq", fresh_id(t, "tenants", "tenant_id"), "new_tenant_id")
    admins = assign_ids(accepted, "seq", fresh_id(t, "users", "user_id"), "new_user_id")
    name = trim_all("admin_name")
    parts = F.split(name, " ", 2)
    return (out.join(tenants, "seq", "left").join(admins, "seq", "left")
            .select("seq", "reason", "new_tenant_id", "new_user_id", F.trim(F.col("org_name")).alias("org_name"),
                    F.coalesce(empty_as_null("plan"), F.lit("free")).alias("plan"),
                    F.coalesce(F.nullif(parts.getItem(0), F.lit("")), name).alias("first_name"),
                    F.coalesce(F.get(parts, 1), F.lit("")).alias("last_name"), "admin_email",
                    empty_as_null(trim_all("secondary_email")).alias("secondary_email"),
                    empty_as_null(trim_all("phone")).alias("phone"), "ts"))


# ---------------------------------------------------------------- questions

def route_questions(t, requests: DataFrame) -> DataFrame:
    """Address questions (seq, ts, employee_id, subject, message) to the
    manager of the asker's team: the lowest team_id among their memberships
    whose team exists. Reasons: missing_field (blank subject or message),
    no_team."""
    memberships = (t.team_members.join(t.teams.select("team_id"), "team_id")
                   .groupBy("employee_id").agg(F.min("team_id").alias("team_id")))
    teams = t.teams.select("team_id", "manager_id")
    users = t.users.select(F.col("user_id").alias("employee_id"), "tenant_id")
    req = requests.join(users, "employee_id", "left").join(memberships, "employee_id", "left") \
        .join(teams, "team_id", "left")
    reason = first_reason((is_blank("subject") | is_blank("message"), "missing_field"),
                          (F.col("team_id").isNull(), "no_team"))
    ok = reason.isNull()
    return req.select("seq", "employee_id", "tenant_id", F.when(ok, F.col("team_id")).alias("team_id"),
                      F.when(ok, F.col("manager_id")).alias("manager_id"), reason.alias("reason"),
                      "subject", "message", "ts")


def questions_from_routes(routed: DataFrame, first_id: int) -> DataFrame:
    """Accepted questions as rows of the questions table, unanswered."""
    ok = routed.filter(F.col("reason").isNull())
    return assign_ids(ok, "seq", first_id, "id").select(
        "id", "tenant_id", "employee_id", "manager_id", "subject", "message",
        F.lit(None).cast("string").alias("reply"), F.lit(False).alias("is_answered"), F.col("ts").alias("created_at"))


def answer_questions(questions: DataFrame, requests: DataFrame) -> DataFrame:
    """Record replies (seq, ts, actor_id, id, reply) to questions.

    Reasons: empty_reply; not_found (not a question addressed to the actor);
    already_answered (answered before, or by an earlier reply of the batch).
    The first reply wins.
    """
    q = questions.select("id", "manager_id", F.col("is_answered").alias("_answered"))
    req = requests.join(q, "id", "left")
    pre = first_reason((is_blank("reply"), "empty_reply"),
                       (~F.col("manager_id").eqNullSafe(F.col("actor_id")), "not_found"),
                       (F.coalesce(F.col("_answered"), F.lit(False)), "already_answered"))
    req = req.withColumn("_pre", pre)
    first = req.filter(F.col("_pre").isNull()).groupBy("id").agg(F.min("seq").alias("_first"))
    req = req.join(first, "id", "left")
    reason = F.coalesce(F.col("_pre"), F.when(F.col("seq") > F.col("_first"), F.lit("already_answered")))
    return req.select("seq", "id", "actor_id", reason.alias("reason"), trim_all("reply").alias("reply"), "ts")


def questions_after_answers(questions: DataFrame, outcomes: DataFrame) -> DataFrame:
    ok = outcomes.filter(F.col("reason").isNull()).select("id", F.col("reply").alias("_reply"))
    return (questions.join(ok, "id", "left")
            .withColumn("reply", F.coalesce(F.col("_reply"), F.col("reply")))
            .withColumn("is_answered", F.col("is_answered") | F.col("_reply").isNotNull())
            .select(*questions.columns))


# ---------------------------------------------------------------- chat

def post_messages(t, requests: DataFrame) -> DataFrame:
    """Post chat messages (seq, ts, sender_id, message, reply_to_id).

    Text is trimmed of spaces, tabs and line breaks. Reasons: blank (nothing
    left), no_team (the sender is in no team). A message goes to the sender's
    own team (lowest team_id).
    """
    own = own_team(t).select(F.col("employee_id").alias("sender_id"), F.col("own_team").alias("_team"))
    text = trim_all("message")
    req = requests.join(own, "sender_id", "left")
    reason = first_reason((F.coalesce(text, F.lit("")) == "", "blank"), (F.col("_team").isNull(), "no_team"))
    ok = reason.isNull()
    cols = ["seq", "sender_id", F.when(ok, F.col("_team")).alias("team_id"), F.when(ok, text).alias("message"),
            reason.alias("reason")]
    extra = [c for c in ("reply_to_id", "ts") if c in requests.columns]
    return req.select(*cols, *extra)


def post_replies(t, requests: DataFrame) -> DataFrame:
    """Post chat messages that may quote an earlier one (seq, sender_id, message, reply_to_id).

    Reasons: no_team (the sender is in no team); bad_reply (the quoted message
    is none of the sender's own team, the one with the lowest team_id); blank.
    Accepted rows carry the trimmed text and what they quote: its text, NULL if
    it was deleted, and its sender's name.
    """
    own = own_team(t).select(F.col("employee_id").alias("sender_id"), F.col("own_team").alias("_team"))
    names = t.users.select(F.col("user_id").alias("_quoted_sender"), full_name().alias("reply_to_name"))
    quoted = t.team_messages.select(
        F.col("message_id").alias("reply_to_id"), F.col("team_id").alias("_quoted_team"), F.col("sender_id").alias("_quoted_sender"),
        F.when(~F.coalesce("is_deleted", F.lit(False)), F.col("message")).alias("reply_to_message"))
    plain = requests.filter("reply_to_id is null")
    req = (requests.filter("reply_to_id is not null").join(quoted, "reply_to_id", "left").join(names, "_quoted_sender", "left")
           .unionByName(plain, allowMissingColumns=True).join(own, "sender_id", "left"))
    reason = first_reason(
        (F.col("_team").isNull(), "no_team"),
        (F.col("reply_to_id").isNotNull() & ~F.col("_quoted_team").eqNullSafe(F.col("_team")), "bad_reply"),
        (is_blank("message"), "blank"))
    kept = {"team_id": F.col("_team"), "message": trim_all("message"), "reply_to_id": F.col("reply_to_id"),
            "reply_to_message": F.col("reply_to_message"), "reply_to_name": F.col("reply_to_name")}
    return req.withColumn("reason", reason).select(
        "seq", "sender_id", "reason", *(F.when(F.col("reason").isNull(), value).alias(name) for name, value in kept.items()))


def delete_messages(t, requests: DataFrame) -> DataFrame:
    """Delete for everyone or hide (seq, ts, actor_id, message_id, type).

    Reasons: not_found (the actor is not a member of the message's team);
    for 'everyone', not_sender, then too_late when ts is more than 15
    minutes after posting (exactly 15 is allowed). effect: 'deleted' for an
    accepted 'everyone', 'hidden' for any other accepted type.
    """
    msgs = t.team_messages.select("message_id", "team_id", F.col("sender_id").alias("_sender"),
                                  F.col("created_at").alias("_posted"))
    members = t.team_members.select("team_id", F.col("employee_id").alias("actor_id")).distinct() \
        .withColumn("_member", F.lit(True))
    req = requests.join(msgs, "message_id", "left").join(members, ["team_id", "actor_id"], "left")
    everyone = F.col("type") == "everyone"
    reason = first_reason(
        (F.col("_member").isNull(), "not_found"),
        (everyone & (F.col("_sender") != F.col("actor_id")), "not_sender"),
        (everyone & (F.col("ts") > F.col("_posted") + F.expr("INTERVAL 15 MINUTES")), "too_late"))
    return req.select("seq", "message_id", reason.alias("reason"),
                      F.when(reason.isNull(), F.when(everyone, F.lit("deleted")).otherwise(F.lit("hidden")))
                      .alias("effect"), F.col("actor_id"), "ts")


def messages_after_deletes(t, outcomes: DataFrame) -> DataFrame:
    gone = outcomes.filter(F.col("effect") == "deleted").select("message_id").distinct() \
        .withColumn("_gone", F.lit(True))
    return (t.team_messages.join(gone, "message_id", "left")
            .withColumn("is_deleted", F.when(F.col("_gone"), F.lit(True)).otherwise(F.col("is_deleted")))
            .select(*t.team_messages.columns))


def hides_after_deletes(hidden: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Hide rows (message_id, user_id, deleted_at) with new ones added; an
    existing row keeps its time."""
    new = outcomes.filter(F.col("effect") == "hidden").select(
        "message_id", F.col("actor_id").alias("user_id"), F.col("ts").alias("deleted_at"))
    return insert_ignore(hidden, new, ["message_id", "user_id"], [F.col("deleted_at")])


def mark_messages_read(t, opens: DataFrame, reads: DataFrame | None = None, k: int = 50) -> DataFrame:
    """Read receipts from chat openings (team_id, user_id, ts).

    Opening a team chat marks every message the viewer sees there (their
    chat feed, first k) that someone else sent. One receipt per (message,
    user) with the earliest opening time; stored receipts keep their time.
    """
    feed = visible_messages(t, k).select("team_id", F.col("viewer_id").alias("user_id"), "message_id", "sender_id")
    new = (opens.select("team_id", "user_id", "ts").join(feed, ["team_id", "user_id"])
           .filter(F.col("sender_id") != F.col("user_id"))
           .groupBy("message_id", "user_id").agg(F.min("ts").alias("read_at")))
    if reads is None:
        return new
    return insert_ignore(reads.select("message_id", "user_id", "read_at"), new, ["message_id", "user_id"])


def mark_notifications_read(t, requests: DataFrame) -> DataFrame:
    """Mark notifications read from requests (seq, actor_id, id).

    A request marks the named notification only if it belongs to the actor;
    a NULL id marks all of the actor's notifications. Returns every
    notification's (id, user_id, is_read). Two equi-joins, one per request
    kind, instead of a join with an OR condition.
    """
    one = (requests.filter(F.col("id").isNotNull()).select("id", F.col("actor_id").alias("user_id"))
           .distinct().withColumn("_one", F.lit(True)))
    every = (requests.filter(F.col("id").isNull()).select(F.col("actor_id").alias("user_id")).distinct()
             .withColumn("_all", F.lit(True)))
    return (t.notifications.join(one, ["id", "user_id"], "left").join(every, "user_id", "left")
            .select("id", "user_id", (F.col("is_read") | F.col("_one").isNotNull() | F.col("_all").isNotNull())
                    .alias("is_read")))


MARK_NOTIFICATIONS_READ_SQL_TEMPLATE = """
SELECT n.id, n.user_id,
       n.is_read OR EXISTS (SELECT 1 FROM requests r WHERE r.actor_id = n.user_id AND (r.id IS NULL OR r.id = n.id))
       AS is_read
FROM notifications n
"""
