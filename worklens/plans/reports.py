"""Progress, workload and organisation reports for every tenant at once.

Child tables are aggregated to one row per key before they are joined, so no
report multiplies users by tasks by teams and counts back down; the task
table, the largest, is always reduced by its own key first (partial
aggregation map-side keeps a hot project cheap).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import EMPLOYEE, MANAGER, count_status, full_name, pct, role_name
from worklens.functions.rates import PLANS
from worklens.operators.topk import top_k


def _task_counts(tasks: DataFrame, key: str) -> DataFrame:
    """total, completed, in-progress and pending tasks per key value."""
    return tasks.groupBy(key).agg(
        F.count("*").alias("total_tasks"),
        count_status("completed").alias("completed_tasks"),
        count_status("in_progress").alias("inprogress_tasks"),
        count_status("pending").alias("pending_tasks"),
    )


def _zero_total(df: DataFrame) -> DataFrame:
    return df.withColumn("total_tasks", F.coalesce(F.col("total_tasks"), F.lit(0)).cast("long"))


def project_progress(t) -> DataFrame:
    """Each project with its team name and counts of total and completed tasks.

    With no tasks the total is 0 while the completed count stays NULL.
    """
    teams = t.teams.select(F.col("team_id").alias("assigned_team_id"), "team_name")
    counts = _task_counts(t.tasks, "project_id")
    out = (t.projects.select("project_id", "tenant_id", "name", "status", F.col("team_id").alias("assigned_team_id"))
           .join(teams, "assigned_team_id", "left")
           .join(counts, "project_id", "left"))
    return _zero_total(out).select("project_id", "tenant_id", "name", "status", "assigned_team_id", "team_name",
                                   "total_tasks", "completed_tasks")


PROJECT_PROGRESS_SQL = """
SELECT p.project_id, p.tenant_id, p.name, p.status, p.team_id AS assigned_team_id, tm.team_name,
       CAST(COUNT(k.task_id) AS BIGINT) AS total_tasks,
       CAST(SUM(CASE WHEN k.status = 'completed' THEN 1 WHEN k.task_id IS NOT NULL THEN 0 END) AS BIGINT) AS completed_tasks
FROM projects p
LEFT JOIN teams tm ON tm.team_id = p.team_id
LEFT JOIN tasks k ON k.project_id = p.project_id
GROUP BY ALL
"""


def manager_project_progress(t) -> DataFrame:
    """Per manager, the projects of the team they lead, with task counts.

    A manager who leads no team in their tenant sees all of the tenant's
    projects. The two cases are two equi-joins (on team, and on tenant)
    unioned, never one join with an OR condition.
    """
    managers = t.users.filter(F.col("role_id") == MANAGER).select(F.col("user_id").alias("manager_id"), "tenant_id")
    led = (t.teams.select(F.col("manager_id"), F.col("tenant_id"), F.col("team_id").alias("led_team"))
           .groupBy("manager_id", "tenant_id").agg(F.min("led_team").alias("led_team")))
    with_team = managers.join(led, ["manager_id", "tenant_id"], "left")
    projects = t.projects.select("project_id", "tenant_id", "team_id")
    by_team = (with_team.filter(F.col("led_team").isNotNull())
               .join(projects, (F.col("led_team") == projects.team_id) & (with_team.tenant_id == projects.tenant_id))
               .select("manager_id", "project_id", projects.team_id))
    by_tenant = (with_team.filter(F.col("led_team").isNull()).join(projects, "tenant_id")
                 .select("manager_id", "project_id", "team_id"))
    pairs = by_team.unionByName(by_tenant)
    out = (pairs.join(t.teams.select("team_id", "team_name"), "team_id", "left")
           .join(_task_counts(t.tasks, "project_id"), "project_id", "left"))
    return _zero_total(out).select("manager_id", "project_id", "team_name", "total_tasks", "completed_tasks",
                                   "inprogress_tasks", "pending_tasks")


MANAGER_PROJECT_PROGRESS_SQL = """
WITH m AS (SELECT u.user_id AS manager_id, u.tenant_id,
                  (SELECT MIN(team_id) FROM teams tm WHERE tm.manager_id = u.user_id AND tm.tenant_id = u.tenant_id) AS led
           FROM users u WHERE role_id = 2),
     pairs AS (SELECT m.manager_id, p.project_id, p.team_id FROM m JOIN projects p
               ON p.tenant_id = m.tenant_id AND (m.led IS NULL OR p.team_id = m.led)),
     c AS (SELECT project_id, COUNT(*) AS total,
                  SUM(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS done,
                  SUM(CASE WHEN status = 'in_progress' THEN 1 ELSE 0 END) AS prog,
                  SUM(CASE WHEN status = 'pending' THEN 1 ELSE 0 END) AS pend
           FROM tasks GROUP BY project_id)
SELECT pairs.manager_id, pairs.project_id, tm.team_name,
       CAST(COALESCE(c.total, 0) AS BIGINT) AS total_tasks, CAST(c.done AS BIGINT) AS completed_tasks,
       CAST(c.prog AS BIGINT) AS inprogress_tasks, CAST(c.pend AS BIGINT) AS pending_tasks
FROM pairs LEFT JOIN teams tm ON tm.team_id = pairs.team_id
LEFT JOIN c ON c.project_id = pairs.project_id
"""


def team_sizes(t) -> DataFrame:
    """Each team with its manager's name and its number of member rows."""
    managers = t.users.select(F.col("user_id").alias("manager_id"), full_name().alias("manager_name"))
    sizes = t.team_members.groupBy("team_id").agg(F.count("*").alias("member_count"))
    return (t.teams.select("team_id", "tenant_id", "team_name", "manager_id")
            .join(managers, "manager_id", "left")
            .join(sizes, "team_id", "left")
            .select("team_id", "tenant_id", "team_name", "manager_id", "manager_name",
                    F.coalesce("member_count", F.lit(0)).cast("long").alias("member_count")))


TEAM_SIZES_SQL = """
SELECT tm.team_id, tm.tenant_id, tm.team_name, tm.manager_id,
       u.first_name || ' ' || u.last_name AS manager_name,
       CAST((SELECT COUNT(*) FROM team_members m WHERE m.team_id = tm.team_id) AS BIGINT) AS member_count
FROM teams tm LEFT JOIN users u ON u.user_id = tm.manager_id
"""


def project_status_counts(t) -> DataFrame:
    """Projects per tenant and status; statuses with no project have no row."""
    return t.projects.groupBy("tenant_id", "status").agg(F.count("*").alias("count"))


PROJECT_STATUS_COUNTS_SQL = """
SELECT tenant_id, status, CAST(COUNT(*) AS BIGINT) AS count FROM projects GROUP BY tenant_id, status
"""


def task_status_counts(t) -> DataFrame:
    """Tasks per tenant and status, the tenant taken from the task's project."""
    per_project = t.tasks.groupBy("project_id", "status").agg(F.count("*").alias("n"))
    return (per_project.join(t.projects.select("project_id", "tenant_id"), "project_id")
            .groupBy("tenant_id", "status").agg(F.sum("n").cast("long").alias("count")))


TASK_STATUS_COUNTS_SQL = """
SELECT p.tenant_id, k.status, CAST(COUNT(*) AS BIGINT) AS count
FROM tasks k JOIN projects p USING (project_id) GROUP BY p.tenant_id, k.status
"""


def _employee_members(t) -> DataFrame:
    """Membership rows whose user has the employee role, with the member's name."""
    members = t.team_members.select("team_id", F.col("employee_id").alias("user_id"))
    users = t.users.filter(F.col("role_id") == EMPLOYEE).select("user_id", full_name().alias("member_name"))
    return members.join(users, "user_id")


def team_workload(t) -> DataFrame:
    """Per team, each employee member's total, completed and in-progress tasks.

    Tasks count over every project; the manager's name and e-mail come with
    each row.
    """
    managers = (t.teams.select("team_id", "manager_id")
                .join(t.users.select(F.col("user_id").alias("manager_id"), full_name().alias("manager_name"),
                                     F.col("email").alias("manager_email")), "manager_id", "left"))
    counts = _task_counts(t.tasks.filter(F.col("assigned_to").isNotNull()), "assigned_to") \
        .withColumnRenamed("assigned_to", "user_id")
    out = (_employee_members(t).join(managers, "team_id", "left").join(counts, "user_id", "left"))
    return _zero_total(out).select("team_id", "manager_name", "manager_email", "user_id", "member_name",
                                   "total_tasks", "completed_tasks", "inprogress_tasks")


_MEMBER_COUNTS_SQL = """
c AS (SELECT assigned_to AS user_id, COUNT(*) AS total,
             SUM(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS done,
             SUM(CASE WHEN status = 'in_progress' THEN 1 ELSE 0 END) AS prog,
             SUM(CASE WHEN status = 'pending' THEN 1 ELSE 0 END) AS pend
      FROM tasks WHERE assigned_to IS NOT NULL GROUP BY assigned_to),
em AS (SELECT m.team_id, u.user_id, u.first_name || ' ' || u.last_name AS member_name
       FROM team_members m JOIN users u ON u.user_id = m.employee_id WHERE u.role_id = 3)
"""

TEAM_WORKLOAD_SQL = "WITH " + _MEMBER_COUNTS_SQL + """
SELECT em.team_id, mu.first_name || ' ' || mu.last_name AS manager_name, mu.email AS manager_email,
       em.user_id, em.member_name, CAST(COALESCE(c.total, 0) AS BIGINT) AS total_tasks,
       CAST(c.done AS BIGINT) AS completed_tasks, CAST(c.prog AS BIGINT) AS inprogress_tasks
FROM em LEFT JOIN teams tm ON tm.team_id = em.team_id
LEFT JOIN users mu ON mu.user_id = tm.manager_id
LEFT JOIN c ON c.user_id = em.user_id
"""


def team_completion(t) -> DataFrame:
    """Per team, each employee member's status counts and completion percentage.

    completion_pct = 100 * completed / total rounded half up to one decimal in
    exact decimal arithmetic (23 of 80 gives 28.8); NULL with no tasks.
    """
    counts = _task_counts(t.tasks.filter(F.col("assigned_to").isNotNull()), "assigned_to") \
        .withColumnRenamed("assigned_to", "user_id")
    out = _zero_total(_employee_members(t).join(counts, "user_id", "left"))
    return out.select("team_id", "user_id", F.col("member_name").alias("name"), "total_tasks", "completed_tasks",
                      "inprogress_tasks", "pending_tasks",
                      pct("completed_tasks", "total_tasks", 1, 4).alias("completion_pct"))


TEAM_COMPLETION_SQL = "WITH " + _MEMBER_COUNTS_SQL + """
SELECT em.team_id, em.user_id, em.member_name AS name, CAST(COALESCE(c.total, 0) AS BIGINT) AS total_tasks,
       CAST(c.done AS BIGINT) AS completed_tasks, CAST(c.prog AS BIGINT) AS inprogress_tasks,
       CAST(c.pend AS BIGINT) AS pending_tasks,
       CAST(CASE WHEN COALESCE(c.total, 0) = 0 THEN NULL
                 ELSE ((2000 * c.done + c.total) // (2 * c.total)) / 10 END AS DECIMAL(4,1)) AS completion_pct
FROM em LEFT JOIN c ON c.user_id = em.user_id
"""


def top_employees(t, k: int = 5) -> DataFrame:
    """Per tenant, the k assignees with most completed tasks (ties by user id)."""
    done = (t.tasks.filter((F.col("status") == "completed") & F.col("assigned_to").isNotNull())
            .groupBy("project_id", "assigned_to").agg(F.count("*").alias("n")))
    per_user = (done.join(t.projects.select("project_id", "tenant_id"), "project_id")
                .groupBy("tenant_id", F.col("assigned_to").alias("user_id")).agg(F.sum("n").cast("long").alias("completed"))
                .join(t.users.select("user_id", full_name().alias("name")), "user_id"))
    ranked = top_k(per_user, ["tenant_id"], [F.col("completed").desc(), F.col("user_id").asc()], k)
    return ranked.select("tenant_id", "rank", "user_id", "name", "completed")


TOP_EMPLOYEES_SQL = """
SELECT tenant_id, CAST(rank AS INTEGER) AS rank, user_id, name, completed FROM (
  SELECT p.tenant_id, k.assigned_to AS user_id, u.first_name || ' ' || u.last_name AS name,
         CAST(COUNT(*) AS BIGINT) AS completed,
         ROW_NUMBER() OVER (PARTITION BY p.tenant_id ORDER BY COUNT(*) DESC, k.assigned_to) AS rank
  FROM tasks k JOIN projects p USING (project_id) JOIN users u ON u.user_id = k.assigned_to
  WHERE k.status = 'completed'
  GROUP BY p.tenant_id, k.assigned_to, u.first_name, u.last_name)
WHERE rank <= 5
"""


def _zero(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)


def owner_organisations_report(t) -> DataFrame:
    """Per organisation: plan, sizes, active subscription and last bill.

    Every child table is reduced to one row per tenant before the joins, so
    counts are never inflated by a fan-out. The active subscription is the
    active one with the greatest id; the last bill is the one with the
    greatest billing period, then id.
    """
    users = t.users.groupBy("tenant_id").agg(F.count_distinct("user_id").alias("total_users"))
    projects = t.projects.groupBy("tenant_id").agg(F.count_distinct("project_id").alias("total_projects"))
    teams = t.teams.groupBy("tenant_id").agg(F.count_distinct("team_id").alias("total_teams"))
    per_project = t.tasks.select("project_id", "task_id").distinct() \
        .groupBy("project_id").agg(F.count("*").alias("n"))
    tasks = (per_project.join(t.projects.select("project_id", "tenant_id").distinct(), "project_id")
             .groupBy("tenant_id").agg(F.sum("n").cast("long").alias("total_tasks")))
    subs = (t.subscriptions.filter(F.col("is_active")).groupBy("tenant_id")
            .agg(F.max_by(F.struct("subscription_status", "current_period_end"), F.col("id")).alias("s")))
    bills = (t.billing_summary.groupBy("tenant_id")
             .agg(F.max_by(F.col("total_due"), F.struct("billing_period", "id")).alias("last_billing")))
    out = t.tenants.select("tenant_id", F.col("name").alias("org_name"), "plan", "created_at")
    for child in (users, projects, tasks, teams, subs, bills):
        out = out.join(child, "tenant_id", "left")
    return out.select("tenant_id", "org_name", "plan", "created_at", _zero("total_users"), _zero("total_projects"),
                      _zero("total_tasks"), _zero("total_teams"),
                      F.col("s.subscription_status").alias("subscription_status"),
                      F.col("s.current_period_end").alias("current_period_end"),
                      F.col("last_billing").cast("decimal(10,2)").alias("last_billing"))


OWNER_ORGANISATIONS_REPORT_SQL = """
WITH s AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_id ORDER BY id DESC) AS rn
                          FROM subscriptions WHERE is_active) WHERE rn = 1),
     b AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_id ORDER BY billing_period DESC, id DESC) AS rn
                          FROM billing_summary) WHERE rn = 1)
SELECT t.tenant_id, t.name AS org_name, t.plan, t.created_at,
       CAST((SELECT COUNT(DISTINCT user_id) FROM users u WHERE u.tenant_id = t.tenant_id) AS BIGINT) AS total_users,
       CAST((SELECT COUNT(DISTINCT project_id) FROM projects p WHERE p.tenant_id = t.tenant_id) AS BIGINT) AS total_projects,
       CAST((SELECT COUNT(DISTINCT k.task_id) FROM tasks k JOIN projects p USING (project_id)
             WHERE p.tenant_id = t.tenant_id) AS BIGINT) AS total_tasks,
       CAST((SELECT COUNT(DISTINCT team_id) FROM teams tm WHERE tm.tenant_id = t.tenant_id) AS BIGINT) AS total_teams,
       s.subscription_status, s.current_period_end, b.total_due AS last_billing
FROM tenants t LEFT JOIN s USING (tenant_id) LEFT JOIN b USING (tenant_id)
"""


def platform_kpis(t, overview: DataFrame) -> DataFrame:
    """One row of platform totals; revenue sums last bills, NULL as 0.

    The four inputs are stacked into one narrow frame and reduced by a single
    global aggregate, so no join is needed to put the totals side by side.
    """
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("decimal(10,2)")
    stacked = (t.tenants.select(F.lit("t").alias("k"), "plan", null_d.alias("bill"))
               .unionByName(t.users.select(F.lit("u").alias("k"), null_s.alias("plan"), null_d.alias("bill")))
               .unionByName(t.projects.select(F.lit("p").alias("k"), null_s.alias("plan"), null_d.alias("bill")))
               .unionByName(overview.select(F.lit("r").alias("k"), null_s.alias("plan"),
                                            F.col("last_billing").cast("decimal(10,2)").alias("bill"))))
    kind = F.col("k")
    return stacked.agg(
        F.count_if(kind == "t").cast("long").alias("organisations"),
        F.count_if(kind == "u").cast("long").alias("users"),
        F.count_if(kind == "p").cast("long").alias("projects"),
        F.count_if((kind == "t") & ~F.col("plan").eqNullSafe("free")).cast("long").alias("paid_plans"),
        F.count_if((kind == "t") & (F.col("plan") == "free")).cast("long").alias("free_plans"),
        F.coalesce(F.sum("bill"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


PLATFORM_KPIS_SQL = """
WITH b AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tenant_id ORDER BY billing_period DESC, id DESC) AS rn
                          FROM billing_summary) WHERE rn = 1)
SELECT CAST((SELECT COUNT(*) FROM tenants) AS BIGINT) AS organisations,
       CAST((SELECT COUNT(*) FROM users) AS BIGINT) AS users,
       CAST((SELECT COUNT(*) FROM projects) AS BIGINT) AS projects,
       CAST((SELECT COUNT(*) FROM tenants WHERE plan IS DISTINCT FROM 'free') AS BIGINT) AS paid_plans,
       CAST((SELECT COUNT(*) FROM tenants WHERE plan = 'free') AS BIGINT) AS free_plans,
       CAST((SELECT COALESCE(SUM(b.total_due), 0) FROM tenants t JOIN b USING (tenant_id)) AS DECIMAL(18,2)) AS revenue
"""


def plan_distribution(t) -> DataFrame:
    """Tenants per plan; the standard plans always appear, other values as found."""
    counts = t.tenants.groupBy("plan").agg(F.count("*").alias("tenants"))
    spark = t.tenants.sparkSession
    standard = spark.createDataFrame([(p,) for p in PLANS], "plan string")
    return (standard.join(counts, "plan", "full")
            .select("plan", F.coalesce("tenants", F.lit(0)).cast("long").alias("tenants")))


PLAN_DISTRIBUTION_SQL = """
SELECT p.plan, CAST(COUNT(t.tenant_id) AS BIGINT) AS tenants
FROM (SELECT * FROM (VALUES ('free'), ('pro'), ('ultra'), ('enterprise')) v(plan)
      UNION SELECT DISTINCT plan FROM tenants) p
LEFT JOIN tenants t ON t.plan = p.plan
GROUP BY p.plan
"""


def organisation_details(t, overview: DataFrame) -> DataFrame:
    """Organisation cards: overview counts with nested members and projects.

    Members are sorted by role id then user id; projects newest first, then by
    id. Each list is built per tenant from one small struct per row, sorted by
    a key carried in the struct and then projected away.
    """
    members = (t.users.groupBy("tenant_id").agg(F.sort_array(F.collect_list(F.struct(
        "role_id", "user_id", full_name().alias("name"), "email", role_name().alias("role")))).alias("m"))
        .select("tenant_id", F.transform("m", lambda x: F.struct(
            x["user_id"].alias("user_id"), x["name"].alias("name"), x["email"].alias("email"),
            x["role"].alias("role"))).alias("members")))
    projects = (t.projects.groupBy("tenant_id").agg(F.sort_array(F.collect_list(F.struct(
        (-F.unix_micros("created_at")).alias("k"), "project_id", "name", "status", "progress"))).alias("p"))
        .select("tenant_id", F.transform("p", lambda x: F.struct(
            x["project_id"].alias("project_id"), x["name"].alias("name"), x["status"].alias("status"),
            x["progress"].alias("progress"))).alias("projects")))
    return (overview.select("tenant_id", "org_name", "total_projects", "total_tasks", "subscription_status")
            .join(members, "tenant_id", "left")
            .join(projects, "tenant_id", "left")
            .select("tenant_id", "org_name", "total_projects", "total_tasks",
                    F.coalesce("subscription_status", F.lit("active")).alias("status"),
                    F.substring("org_name", 1, 12).alias("label"),
                    F.coalesce("members", F.array()).cast(
                        "array<struct<user_id:bigint,name:string,email:string,role:string>>").alias("members"),
                    F.coalesce("projects", F.array()).cast(
                        "array<struct<project_id:bigint,name:string,status:string,progress:int>>").alias("projects")))


def tenant_summary(t, maintained: DataFrame) -> DataFrame:
    """Rebuild each tenant's eight summary counters and flag drift.

    ``maintained`` is the counter table kept from the change feed; a tenant
    has drifted when it has no maintained row or any of the six maintained
    counters differs from the rebuilt one.
    """
    per_project = t.tasks.groupBy("project_id").agg(
        F.count("*").alias("t"), count_status("completed").alias("c"),
        count_status("pending").alias("p"), count_status("in_progress").alias("i"))
    tasks = (per_project.join(t.projects.select("project_id", "tenant_id"), "project_id")
             .groupBy("tenant_id").agg(F.sum("t").alias("total_tasks"), F.sum("c").alias("completed_tasks"),
                                       F.sum("p").alias("pending_tasks"), F.sum("i").alias("inprogress_tasks")))
    projects = t.projects.groupBy("tenant_id").agg(
        F.count("*").alias("total_projects"), F.count_if(F.col("status") == "active").alias("active_projects"))
    teams = t.teams.groupBy("tenant_id").agg(F.count("*").alias("total_teams"))
    employees = t.users.filter(F.col("role_id") == EMPLOYEE).groupBy("tenant_id").agg(
        F.count("*").alias("total_employees"))
    out = t.tenants.select("tenant_id")
    for child in (projects, tasks, teams, employees):
        out = out.join(child, "tenant_id", "left")
    counters = ["total_projects", "active_projects", "total_tasks", "completed_tasks", "pending_tasks",
                "inprogress_tasks"]
    out = out.select("tenant_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                    for c in counters + ["total_teams", "total_employees"]])
    kept = maintained.select("tenant_id", *[F.col(c).alias(f"_m_{c}") for c in counters]) \
        .withColumn("_has", F.lit(True))
    joined = out.join(kept, "tenant_id", "left")
    differs = F.col("_has").isNull()
    for name in counters:
        differs = differs | ~F.col(name).eqNullSafe(F.col(f"_m_{name}"))
    return joined.select("tenant_id", *counters, "total_teams", "total_employees", differs.alias("drifted"))


TENANT_SUMMARY_SQL_TEMPLATE = """
WITH m AS ({maintained}),
p AS (SELECT tenant_id, COUNT(*) AS total, SUM(CASE WHEN status = 'active' THEN 1 ELSE 0 END) AS active
      FROM projects GROUP BY tenant_id),
k AS (SELECT p.tenant_id, COUNT(*) AS total,
             SUM(CASE WHEN k.status = 'completed' THEN 1 ELSE 0 END) AS done,
             SUM(CASE WHEN k.status = 'pending' THEN 1 ELSE 0 END) AS pend,
             SUM(CASE WHEN k.status = 'in_progress' THEN 1 ELSE 0 END) AS prog
      FROM tasks k JOIN projects p USING (project_id) GROUP BY p.tenant_id),
tm AS (SELECT tenant_id, COUNT(*) AS n FROM teams GROUP BY tenant_id),
e AS (SELECT tenant_id, COUNT(*) AS n FROM users WHERE role_id = 3 GROUP BY tenant_id),
r AS (
  SELECT t.tenant_id, CAST(COALESCE(p.total, 0) AS BIGINT) AS total_projects,
         CAST(COALESCE(p.active, 0) AS BIGINT) AS active_projects, CAST(COALESCE(k.total, 0) AS BIGINT) AS total_tasks,
         CAST(COALESCE(k.done, 0) AS BIGINT) AS completed_tasks, CAST(COALESCE(k.pend, 0) AS BIGINT) AS pending_tasks,
         CAST(COALESCE(k.prog, 0) AS BIGINT) AS inprogress_tasks, CAST(COALESCE(tm.n, 0) AS BIGINT) AS total_teams,
         CAST(COALESCE(e.n, 0) AS BIGINT) AS total_employees
  FROM tenants t LEFT JOIN p USING (tenant_id) LEFT JOIN k USING (tenant_id) LEFT JOIN tm USING (tenant_id)
  LEFT JOIN e USING (tenant_id))
SELECT r.*,
       m.tenant_id IS NULL OR m.total_projects IS DISTINCT FROM r.total_projects
       OR m.active_projects IS DISTINCT FROM r.active_projects OR m.total_tasks IS DISTINCT FROM r.total_tasks
       OR m.completed_tasks IS DISTINCT FROM r.completed_tasks OR m.pending_tasks IS DISTINCT FROM r.pending_tasks
       OR m.inprogress_tasks IS DISTINCT FROM r.inprogress_tasks AS drifted
FROM r LEFT JOIN m USING (tenant_id)
"""
