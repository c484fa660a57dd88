"""Monthly tenant metrics, monthly reports, per-user performance and month-end close.

Months are 'YYYY-MM' labels of UTC instants. "To date" counts are
cumulative sums over a small per-tenant grid of months: rows are first
counted per (tenant, month of creation), then summed along the months of
each tenant, so a tenant's window holds one row per month, never one per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.columns import month_end, month_label, pct
from worklens.functions.rates import base_charge, usage_charge
from worklens.operators.ids import assign_ids, fresh_id


def month_labels(first: str, last: str) -> list[str]:
    """Every 'YYYY-MM' label from ``first`` to ``last`` inclusive."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _grid(tenants: DataFrame, months: list[str]) -> DataFrame:
    """One row per tenant and month (an explode, not a join)."""
    return tenants.select("tenant_id", F.explode(F.array(*[F.lit(m) for m in months])).alias("period"))


def cumulative_by_month(grid: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    """For each (tenant_id, period) of ``grid``, the sum of ``counts.n`` over
    months up to and including ``period``.

    Grid rows and count rows are stacked and summed with one running window
    per tenant; count rows sort before the grid row of the same month.
    """
    stacked = (grid.select("tenant_id", "period", F.lit(1).alias("_g"), F.lit(0).cast("long").alias("n"))
               .unionByName(counts.select("tenant_id", "period", F.lit(0).alias("_g"), F.col("n").cast("long"))))
    w = (Window.partitionBy("tenant_id").orderBy("period", "_g")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (stacked.withColumn(name, F.sum("n").over(w)).filter(F.col("_g") == 1)
            .select("tenant_id", "period", F.col(name).cast("long").alias(name)))


def _per_tenant_month(t, rows: DataFrame, ts_col: str, via_project: bool) -> DataFrame:
    """Rows counted per (tenant, month of ``ts_col``); tasks reach their tenant
    through their project after being counted per project."""
    labelled = rows.filter(F.col(ts_col).isNotNull()).withColumn("period", month_label(ts_col))
    if via_project:
        per = labelled.groupBy("project_id", "period").agg(F.count("*").alias("n"))
        per = per.join(t.projects.select("project_id", "tenant_id"), "project_id")
        return per.groupBy("tenant_id", "period").agg(F.sum("n").alias("n"))
    return labelled.groupBy("tenant_id", "period").agg(F.count("*").alias("n"))


def tenant_metrics(t, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Per tenant and month: tasks and projects created to date, active users
    now, and tasks completed in the month; zeros included.

    created_at of a snapshot is the first instant of the following month.
    """
    months = month_labels(first, last)
    grid = _grid(t.tenants, months)
    tasks = cumulative_by_month(grid, _per_tenant_month(t, t.tasks, "created_at", True), "total_tasks")
    projects = cumulative_by_month(grid, _per_tenant_month(t, t.projects, "created_at", False), "total_projects")
    done = (_per_tenant_month(t, t.tasks.select("project_id", "completed_at"), "completed_at", True)
            .filter(F.col("period").isin(months)).withColumnRenamed("n", "tasks_completed"))
    active = t.users.filter(F.col("is_active")).groupBy("tenant_id").agg(F.count("*").alias("active_users"))
    out = (grid.join(tasks, ["tenant_id", "period"]).join(projects, ["tenant_id", "period"])
           .join(active, "tenant_id", "left").join(done, ["tenant_id", "period"], "left"))
    return out.select("tenant_id", "period", "total_tasks", "total_projects",
                      F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
                      F.coalesce("tasks_completed", F.lit(0)).cast("long").alias("tasks_completed"),
                      month_end("period").alias("created_at"))


TENANT_METRICS_SQL = """
WITH months AS (SELECT strftime(d, '%Y-%m') AS period, d + INTERVAL 1 MONTH AS month_end
                FROM range(DATE '{first}-01', DATE '{last}-01' + INTERVAL 1 DAY, INTERVAL 1 MONTH) r(d)),
     k AS (SELECT p.tenant_id, k.created_at, k.completed_at FROM tasks k JOIN projects p USING (project_id))
SELECT t.tenant_id, m.period,
       CAST((SELECT COUNT(*) FROM k WHERE k.tenant_id = t.tenant_id
             AND k.created_at < timezone('UTC', CAST(m.month_end AS TIMESTAMP))) AS BIGINT) AS total_tasks,
       CAST((SELECT COUNT(*) FROM projects p WHERE p.tenant_id = t.tenant_id
             AND p.created_at < timezone('UTC', CAST(m.month_end AS TIMESTAMP))) AS BIGINT) AS total_projects,
       CAST((SELECT COUNT(*) FROM users u WHERE u.tenant_id = t.tenant_id AND u.is_active) AS BIGINT) AS active_users,
       CAST((SELECT COUNT(*) FROM k WHERE k.tenant_id = t.tenant_id
             AND strftime(k.completed_at AT TIME ZONE 'UTC', '%Y-%m') = m.period) AS BIGINT) AS tasks_completed,
       timezone('UTC', CAST(m.month_end AS TIMESTAMP)) AS created_at
FROM tenants t, months m
"""


def latest_metrics(snapshots: DataFrame) -> DataFrame:
    """Per tenant, the snapshot with the greatest created_at, then period."""
    return (snapshots.groupBy("tenant_id")
            .agg(F.max_by(F.struct("period", "total_tasks", "active_users", "created_at"),
                          F.struct("created_at", "period")).alias("s"))
            .select("tenant_id", "s.period", "s.total_tasks", "s.active_users", "s.created_at"))


def monthly_reports(t, metrics: DataFrame) -> DataFrame:
    """Per metrics row: task total, active projects and completion rate.

    completion_rate = 100 * completed / total rounded half up to two decimals,
    exact, NULL when the total is 0. active_projects counts the tenant's
    projects now active and created before the month's end.
    """
    grid = metrics.select("tenant_id", "period")
    active = cumulative_by_month(
        grid, _per_tenant_month(t, t.projects.filter(F.col("status") == "active"), "created_at", False),
        "active_projects")
    return (metrics.join(active, ["tenant_id", "period"])
            .select("tenant_id", F.col("period").alias("month"), "total_tasks", "active_projects",
                    pct("tasks_completed", "total_tasks", 2, 5).alias("completion_rate")))


MONTHLY_REPORTS_SQL = """
WITH m AS (""" + TENANT_METRICS_SQL + """)
SELECT m.tenant_id, m.period AS month, m.total_tasks,
       CAST((SELECT COUNT(*) FROM projects p WHERE p.tenant_id = m.tenant_id AND p.status = 'active'
             AND p.created_at < m.created_at) AS BIGINT) AS active_projects,
       CAST(CASE WHEN m.total_tasks = 0 THEN NULL
                 ELSE round(CAST(m.tasks_completed AS DECIMAL(20,0)) * 100 / m.total_tasks, 2) END
            AS DECIMAL(5,2)) AS completion_rate
FROM m
"""


LATEST_METRICS_SQL = """
WITH m AS (""" + TENANT_METRICS_SQL + """)
SELECT tenant_id, arg_max(period, (created_at, period)) AS period,
       arg_max(total_tasks, (created_at, period)) AS total_tasks,
       arg_max(active_users, (created_at, period)) AS active_users, MAX(created_at) AS created_at
FROM m GROUP BY tenant_id
"""

METRICS_BILLING_RUN_SQL = """
WITH m AS (""" + TENANT_METRICS_SQL + """),
latest AS (SELECT tenant_id, arg_max(total_tasks, period) AS tasks, arg_max(active_users, period) AS au
           FROM m GROUP BY tenant_id),
x AS (SELECT t.tenant_id, t.plan, COALESCE(l.tasks, 0) AS tasks, COALESCE(l.au, 0) AS au
      FROM tenants t LEFT JOIN latest l USING (tenant_id)
      WHERE t.tenant_id NOT IN (SELECT tenant_id FROM billing_summary WHERE billing_period = '{period}'))
SELECT CAST((SELECT COALESCE(MAX(id), -1) FROM billing_summary) + ROW_NUMBER() OVER (ORDER BY tenant_id) AS BIGINT)
         AS bill_id,
       tenant_id, '{period}' AS billing_period,
       CAST(CASE plan WHEN 'pro' THEN 999 WHEN 'ultra' THEN 2499 WHEN 'enterprise' THEN 4999 ELSE 0 END
            AS DECIMAL(18,2)) AS base_charge,
       CAST(0.5 * tasks + 10 * au AS DECIMAL(18,2)) AS usage_charge, CAST(0 AS DECIMAL(8,2)) AS storage_gb,
       CAST(tasks AS BIGINT) AS api_calls_used,
       CAST(CASE plan WHEN 'pro' THEN 999 WHEN 'ultra' THEN 2499 WHEN 'enterprise' THEN 4999 ELSE 0 END
            + 0.5 * tasks + 10 * au AS DECIMAL(18,2)) AS total_due,
       'pending' AS status
FROM x
"""

MONTH_END_CLOSE_SQL = """
WITH r AS (""" + MONTHLY_REPORTS_SQL + """),
m AS (""" + TENANT_METRICS_SQL + """)
SELECT t.tenant_id, m.period AS month, m.total_tasks, m.active_users, m.tasks_completed, r.completion_rate,
       t.tenant_id NOT IN (SELECT tenant_id FROM billing_summary WHERE billing_period = m.period) AS billed,
       CASE WHEN t.tenant_id NOT IN (SELECT tenant_id FROM billing_summary WHERE billing_period = m.period)
            THEN CAST(CASE t.plan WHEN 'pro' THEN 999 WHEN 'ultra' THEN 2499 WHEN 'enterprise' THEN 4999 ELSE 0 END
                      + 0.5 * m.total_tasks + 10 * m.active_users AS DECIMAL(18,2)) END AS total_due
FROM tenants t JOIN m USING (tenant_id) JOIN r ON r.tenant_id = m.tenant_id AND r.month = m.period
"""


def user_performance(t) -> DataFrame:
    """Per assignee and month of completion: tasks completed and the mean days
    from creation to completion (fractional, unrounded)."""
    done = t.tasks.filter(F.col("completed_at").isNotNull() & F.col("assigned_to").isNotNull())
    days = (F.unix_micros("completed_at") - F.unix_micros("created_at")) / F.lit(86_400_000_000.0)
    return (done.groupBy(F.col("assigned_to").alias("user_id"), month_label("completed_at").alias("period"))
            .agg(F.count("*").alias("tasks_completed"), F.avg(days).cast("double").alias("avg_completion_days")))


USER_PERFORMANCE_SQL = """
SELECT assigned_to AS user_id, strftime(completed_at AT TIME ZONE 'UTC', '%Y-%m') AS period,
       CAST(COUNT(*) AS BIGINT) AS tasks_completed,
       AVG((epoch_us(completed_at) - epoch_us(created_at)) / 86400000000.0) AS avg_completion_days
FROM tasks WHERE completed_at IS NOT NULL AND assigned_to IS NOT NULL
GROUP BY ALL
"""


def month_end_close(t, month: str) -> dict[str, DataFrame]:
    """Close a month: its metrics snapshot, its report and bills for tenants
    not yet billed for it, all from one snapshot of the inputs.

    Returns ``summary`` (one row per tenant), ``metrics``, ``report`` and
    ``bills`` (new bills with fresh ids).
    """
    metrics = tenant_metrics(t, month, month)
    report = monthly_reports(t, metrics)
    billed = t.billing_summary.filter(F.col("billing_period") == month).select("tenant_id").distinct() \
        .withColumn("_has_bill", F.lit(True))
    base = (t.tenants.select("tenant_id", "plan")
            .join(metrics.drop("created_at"), "tenant_id")
            .join(report.select("tenant_id", "completion_rate"), "tenant_id")
            .join(billed, "tenant_id", "left")
            .withColumn("billed", F.col("_has_bill").isNull()))
    total = (base_charge("plan") + usage_charge("total_tasks", "active_users")).cast("decimal(18,2)")
    summary = base.select("tenant_id", F.lit(month).alias("month"), "total_tasks", "active_users", "tasks_completed",
                          "completion_rate", "billed",
                          F.when(F.col("billed"), total).alias("total_due"))
    bills = base.filter(F.col("billed")).select(
        "tenant_id", F.lit(month).alias("billing_period"), base_charge("plan").alias("base_charge"),
        usage_charge("total_tasks", "active_users").alias("usage_charge"),
        F.lit(0).cast("decimal(8,2)").alias("storage_gb"), F.col("total_tasks").alias("api_calls_used"),
        total.alias("total_due"), F.lit("pending").alias("status"))
    bills = assign_ids(bills, "tenant_id", fresh_id(t, "billing_summary", "id"), "bill_id")
    return {"summary": summary, "metrics": metrics, "report": report, "bills": bills}


def month_start(label: str) -> dt.date:
    y, m = map(int, label.split("-"))
    return dt.date(y, m, 1)
