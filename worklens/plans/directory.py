"""Listings: task lists per role, people directories, profiles, chat threads.

These are projections and equi-joins. Each per-caller list of the service
is returned for every caller at once, with the caller as a key column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import ADMIN, EMPLOYEE, MANAGER, full_name, role_name


def _names(t, key: str, name: str) -> DataFrame:
    return t.users.select(F.col("user_id").alias(key), full_name().alias(name))


def visible_tasks(t) -> DataFrame:
    """Which tasks each user may see in their task list.

    Admins see every task of their tenant's projects, managers the tasks they
    assigned, employees the tasks assigned to them. Three equi-joins, one per
    role, unioned; roles are disjoint so no pair repeats.
    """
    users = t.users.select(F.col("user_id").alias("viewer_id"), "tenant_id", "role_id")
    tasks = t.tasks.select("task_id", "project_id", "assigned_by", "assigned_to")
    tenant_tasks = tasks.join(t.projects.select("project_id", "tenant_id"), "project_id")
    admins = (users.filter(F.col("role_id") == ADMIN).join(tenant_tasks, "tenant_id")
              .select("viewer_id", "task_id"))
    managers = (users.filter(F.col("role_id") == MANAGER)
                .join(tasks, F.col("viewer_id") == F.col("assigned_by")).select("viewer_id", "task_id"))
    employees = (users.filter(F.col("role_id") == EMPLOYEE)
                 .join(tasks, F.col("viewer_id") == F.col("assigned_to")).select("viewer_id", "task_id"))
    return admins.unionByName(managers).unionByName(employees)


VISIBLE_TASKS_SQL = """
SELECT DISTINCT viewer_id, task_id FROM (
  SELECT u.user_id AS viewer_id, k.task_id FROM users u JOIN projects p ON p.tenant_id = u.tenant_id
    JOIN tasks k ON k.project_id = p.project_id WHERE u.role_id = 1
  UNION ALL
  SELECT u.user_id, k.task_id FROM users u JOIN tasks k ON k.assigned_by = u.user_id WHERE u.role_id = 2
  UNION ALL
  SELECT u.user_id, k.task_id FROM users u JOIN tasks k ON k.assigned_to = u.user_id WHERE u.role_id = 3)
"""


def search_organisations(t, plan: str = "all", text: str = "") -> DataFrame:
    """Tenants on ``plan`` ('all' keeps every plan) whose name contains ``text``.

    The match is a case-insensitive literal substring; trailing spaces of
    stored names are kept.
    """
    df = t.tenants.select("tenant_id", F.col("name").alias("org_name"), "plan")
    if plan != "all":
        df = df.filter(F.col("plan") == F.lit(plan))
    if text:
        df = df.filter(F.lower("org_name").contains(F.lit(text.lower())))
    return df


SEARCH_ORGANISATIONS_SQL = """
SELECT tenant_id, name AS org_name, plan FROM tenants
WHERE plan = '{plan}' AND contains(lower(name), lower('{text}'))
"""


def unassigned_tasks(t) -> DataFrame:
    """Per assigner, tasks with no assignee and their project name."""
    projects = t.projects.select("project_id", F.col("name").alias("project_name"))
    return (t.tasks.filter(F.col("assigned_to").isNull()).join(projects, "project_id")
            .select("assigned_by", "task_id", "project_id", "project_name", "name", "status", "priority"))


UNASSIGNED_TASKS_SQL = """
SELECT k.assigned_by, k.task_id, k.project_id, p.name AS project_name, k.name, k.status, k.priority
FROM tasks k JOIN projects p USING (project_id) WHERE k.assigned_to IS NULL
"""


def project_directory(t) -> DataFrame:
    """All projects across tenants with their headline columns."""
    return t.projects.select("project_id", "tenant_id", "name", "type", "priority", "status", "progress",
                             "created_at")


PROJECT_DIRECTORY_SQL = """
SELECT project_id, tenant_id, name, type, priority, status, progress, created_at FROM projects
"""


def tenant_tasks(t) -> DataFrame:
    """All tasks with their project's tenant and name."""
    projects = t.projects.select("project_id", "tenant_id", F.col("name").alias("project_name"))
    return (t.tasks.join(projects, "project_id")
            .select("task_id", "tenant_id", "project_id", "project_name", "assigned_by", "assigned_to", "name",
                    "status", "priority", "deadline", "completion_pct", "created_at"))


TENANT_TASKS_SQL = """
SELECT k.task_id, p.tenant_id, k.project_id, p.name AS project_name, k.assigned_by, k.assigned_to, k.name,
       k.status, k.priority, k.deadline, k.completion_pct, k.created_at
FROM tasks k JOIN projects p USING (project_id)
"""


def manager_tasks(t, project_id: int | None = None, status: str | None = None,
                  priority: str | None = None) -> DataFrame:
    """Per assigner, their tasks with project and assignee names.

    The optional filters are ANDed and applied before the joins, so they
    reach the Parquet scan.
    """
    tasks = t.tasks
    if project_id is not None:
        tasks = tasks.filter(F.col("project_id") == F.lit(project_id))
    if status is not None:
        tasks = tasks.filter(F.col("status") == F.lit(status))
    if priority is not None:
        tasks = tasks.filter(F.col("priority") == F.lit(priority))
    projects = t.projects.select("project_id", F.col("name").alias("project_name"))
    return (tasks.join(projects, "project_id")
            .join(_names(t, "assigned_to", "assigned_to_name"), "assigned_to", "left")
            .select("assigned_by", "task_id", "project_name", "name", "status", "priority", "assigned_to",
                    "assigned_to_name", "created_at"))


MANAGER_TASKS_SQL = """
SELECT k.assigned_by, k.task_id, p.name AS project_name, k.name, k.status, k.priority, k.assigned_to,
       u.first_name || ' ' || u.last_name AS assigned_to_name, k.created_at
FROM tasks k JOIN projects p USING (project_id) LEFT JOIN users u ON u.user_id = k.assigned_to
WHERE k.priority = 'high'
"""


def employee_tasks(t, status: str | None = None, priority: str | None = None,
                   task_id: int | None = None) -> DataFrame:
    """Per assignee, their tasks with project name and the assigner's name."""
    tasks = t.tasks.filter(F.col("assigned_to").isNotNull())
    if status is not None:
        tasks = tasks.filter(F.col("status") == F.lit(status))
    if priority is not None:
        tasks = tasks.filter(F.col("priority") == F.lit(priority))
    if task_id is not None:
        tasks = tasks.filter(F.col("task_id") == F.lit(task_id))
    projects = t.projects.select("project_id", F.col("name").alias("project_name"))
    return (tasks.join(projects, "project_id")
            .join(_names(t, "assigned_by", "assigned_by_name"), "assigned_by")
            .select("assigned_to", "task_id", "project_name", "assigned_by_name", "name", "status", "priority",
                    "deadline", "created_at"))


EMPLOYEE_TASKS_SQL = """
SELECT k.assigned_to, k.task_id, p.name AS project_name, u.first_name || ' ' || u.last_name AS assigned_by_name,
       k.name, k.status, k.priority, k.deadline, k.created_at
FROM tasks k JOIN projects p USING (project_id) JOIN users u ON u.user_id = k.assigned_by
WHERE k.assigned_to IS NOT NULL
"""


def member_tasks(t, members: DataFrame) -> DataFrame:
    """Tasks of chosen (tenant_id, employee_id) pairs within that tenant."""
    projects = t.projects.select("project_id", "tenant_id", F.col("name").alias("project_name"))
    tasks = (t.tasks.filter(F.col("assigned_to").isNotNull())
             .select(F.col("assigned_to").alias("employee_id"), "task_id", "project_id", "name", "status",
                     "created_at")
             .join(projects, "project_id"))
    return (members.select("tenant_id", "employee_id").distinct()
            .join(tasks, ["tenant_id", "employee_id"])
            .select("tenant_id", "employee_id", "task_id", "project_name", "name", "status", "created_at"))


def own_team(t) -> DataFrame:
    """Each user's own team: the lowest team_id among their memberships."""
    return t.team_members.groupBy("employee_id").agg(F.min("team_id").alias("own_team"))


def colleague_open_tasks(t, pairs: DataFrame) -> DataFrame:
    """For (viewer_id, colleague_id) pairs, the colleague's unfinished tasks.

    A pair counts only when the colleague belongs to the viewer's own team
    (the lowest team_id the viewer is in); a pair listed twice counts once.
    """
    own = own_team(t).withColumnRenamed("employee_id", "viewer_id")
    members = t.team_members.select(F.col("team_id").alias("own_team"), F.col("employee_id").alias("colleague_id"))
    counted = (pairs.select("viewer_id", "colleague_id").distinct()
               .join(own, "viewer_id").join(members, ["own_team", "colleague_id"]))
    open_tasks = (t.tasks.filter((F.col("status") != "completed") & F.col("assigned_to").isNotNull())
                  .select(F.col("assigned_to").alias("colleague_id"), "task_id", "name", "status", "priority",
                          "deadline", "project_id"))
    projects = t.projects.select("project_id", F.col("name").alias("project_name"))
    return (counted.select("viewer_id", "colleague_id").join(open_tasks, "colleague_id")
            .join(projects, "project_id", "left")
            .join(_names(t, "colleague_id", "colleague_name"), "colleague_id", "left")
            .select("viewer_id", "colleague_id", "colleague_name", "task_id", "name", "status", "priority",
                    "deadline", "project_name"))


def employee_directory(t) -> DataFrame:
    """Users of every role with their teams, one row per membership.

    A user in no team gets one row with NULL team; a membership of a missing
    team keeps the team id with a NULL name.
    """
    users = t.users.filter(F.col("role_id").isin(ADMIN, MANAGER, EMPLOYEE)).select(
        "tenant_id", "user_id", full_name().alias("name"), "email", role_name().alias("role"), "created_at",
        "is_active")
    members = t.team_members.select(F.col("employee_id").alias("user_id"), "team_id")
    return (users.join(members, "user_id", "left")
            .join(t.teams.select("team_id", "team_name"), "team_id", "left")
            .select("tenant_id", "user_id", "name", "email", "role", "created_at", "is_active", "team_id",
                    "team_name"))


EMPLOYEE_DIRECTORY_SQL = """
SELECT u.tenant_id, u.user_id, u.first_name || ' ' || u.last_name AS name, u.email,
       CASE u.role_id WHEN 1 THEN 'admin' WHEN 2 THEN 'manager' ELSE 'employee' END AS role,
       u.created_at, u.is_active, m.team_id, tm.team_name
FROM users u LEFT JOIN team_members m ON m.employee_id = u.user_id
LEFT JOIN teams tm ON tm.team_id = m.team_id
WHERE u.role_id IN (1, 2, 3)
"""


def member_directory(t) -> DataFrame:
    """All users of all tenants with name, e-mail and role, for the platform owner."""
    return (t.users.filter(F.col("role_id").isin(ADMIN, MANAGER, EMPLOYEE))
            .select("tenant_id", "user_id", full_name().alias("name"), "email", role_name().alias("role"),
                    "created_at"))


MEMBER_DIRECTORY_SQL = """
SELECT tenant_id, user_id, first_name || ' ' || last_name AS name, email,
       CASE role_id WHEN 1 THEN 'admin' WHEN 2 THEN 'manager' ELSE 'employee' END AS role, created_at
FROM users WHERE role_id IN (1, 2, 3)
"""


def user_profiles(t) -> DataFrame:
    """Each user's profile with role, organisation name and plan."""
    tenants = t.tenants.select("tenant_id", F.col("name").alias("org_name"), "plan")
    return (t.users.filter(F.col("role_id").isin(ADMIN, MANAGER, EMPLOYEE)).join(tenants, "tenant_id")
            .select("user_id", "first_name", "last_name", "email", role_name().alias("role"), "org_name", "plan",
                    "phone", "secondary_email", "department", "job_title", "timezone", "theme_preference"))


USER_PROFILES_SQL = """
SELECT u.user_id, u.first_name, u.last_name, u.email,
       CASE u.role_id WHEN 1 THEN 'admin' WHEN 2 THEN 'manager' ELSE 'employee' END AS role,
       t.name AS org_name, t.plan, u.phone, u.secondary_email, u.department, u.job_title, u.timezone,
       u.theme_preference
FROM users u JOIN tenants t USING (tenant_id) WHERE u.role_id IN (1, 2, 3)
"""


def messages_with_replies(t) -> DataFrame:
    """Chat messages with sender names and the quoted parent message.

    Deleted text is masked as NULL, both in the message and where a reply
    quotes it; a NULL is_deleted means not deleted.
    """
    shown = F.when(F.coalesce(F.col("is_deleted"), F.lit(False)), F.lit(None).cast("string")).otherwise(F.col("message"))
    msgs = t.team_messages.select("message_id", "team_id", "sender_id", shown.alias("message"), "created_at",
                                  "reply_to_id")
    parents = msgs.select(F.col("message_id").alias("reply_to_id"), F.col("message").alias("reply_to_message"),
                          F.col("sender_id").alias("_parent_sender"))
    return (msgs.join(_names(t, "sender_id", "sender_name"), "sender_id", "left")
            .join(parents, "reply_to_id", "left")
            .join(_names(t, "_parent_sender", "reply_to_name"), "_parent_sender", "left")
            .select("message_id", "team_id", "sender_id", "sender_name", "message", "created_at", "reply_to_id",
                    "reply_to_message", "reply_to_name"))


MESSAGES_WITH_REPLIES_SQL = """
SELECT m.message_id, m.team_id, m.sender_id, s.first_name || ' ' || s.last_name AS sender_name,
       CASE WHEN COALESCE(m.is_deleted, FALSE) THEN NULL ELSE m.message END AS message, m.created_at,
       m.reply_to_id,
       CASE WHEN COALESCE(p.is_deleted, FALSE) THEN NULL ELSE p.message END AS reply_to_message,
       ps.first_name || ' ' || ps.last_name AS reply_to_name
FROM team_messages m LEFT JOIN users s ON s.user_id = m.sender_id
LEFT JOIN team_messages p ON p.message_id = m.reply_to_id
LEFT JOIN users ps ON ps.user_id = p.sender_id
"""


def read_receipts(t, reads: DataFrame) -> DataFrame:
    """Per sender and message, who read it and when, latest first."""
    msgs = t.team_messages.select("message_id", "sender_id", "team_id")
    return (reads.join(msgs, "message_id")
            .join(_names(t, "user_id", "reader_name"), "user_id")
            .select("sender_id", "message_id", "team_id", F.col("user_id").alias("reader_id"), "reader_name",
                    "read_at")
            .orderBy("sender_id", "message_id", F.col("read_at").desc(), "reader_id"))


def manager_inbox(t, questions: DataFrame) -> DataFrame:
    """Per manager, the questions addressed to them with sender name and e-mail."""
    senders = t.users.select(F.col("user_id").alias("employee_id"), full_name().alias("from_name"),
                             F.col("email").alias("from_email"))
    return (questions.join(senders, "employee_id")
            .select("manager_id", "id", "tenant_id", "employee_id", "from_name", "from_email", "subject", "message",
                    "reply", "is_answered", "created_at")
            .orderBy("manager_id", F.col("created_at").desc(), F.col("id").desc()))


def employee_questions(t, questions: DataFrame) -> DataFrame:
    """Per employee, their questions with the answering manager's name."""
    managers = _names(t, "manager_id", "manager_name")
    return (questions.join(managers, "manager_id")
            .select("employee_id", "id", "tenant_id", "manager_id", "manager_name", "subject", "message", "reply",
                    "is_answered", "created_at")
            .orderBy("employee_id", F.col("created_at").desc(), F.col("id").desc()))


def attendance_today(t, day: dt.date) -> DataFrame:
    """Each attendance row dated ``day``; the date filter reaches the scan."""
    return (t.attendance.filter(F.col("date") == F.lit(day))
            .select("attendance_id", "tenant_id", "user_id", "clock_in", "clock_out", "status"))


ATTENDANCE_TODAY_SQL = """
SELECT attendance_id, tenant_id, user_id, clock_in, clock_out, status FROM attendance WHERE date = DATE '{day}'
"""
