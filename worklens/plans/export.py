"""One insights document per tenant: counters, status counts and top completers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.plans.changes import COUNTERS
from worklens.plans.reports import project_status_counts, task_status_counts, top_employees


def admin_insights(t, summary: DataFrame, k: int = 5) -> DataFrame:
    """Per tenant: the maintained counters (NULL if none), project and task
    status counts sorted by status, and the top k completers, most completed
    first. Each list is built from rows already reduced per tenant (a handful
    of statuses, k employees), so the nesting stays small.
    """
    summ = summary.select("tenant_id", F.struct(*COUNTERS).alias("summary"))
    proj = (project_status_counts(t).groupBy("tenant_id")
            .agg(F.sort_array(F.collect_list(F.struct("status", "count"))).alias("project_status")))
    task = (task_status_counts(t).groupBy("tenant_id")
            .agg(F.sort_array(F.collect_list(F.struct("status", "count"))).alias("task_status")))
    top = (top_employees(t, k).groupBy("tenant_id")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "user_id", "name", "completed"))).alias("_top"))
           .select("tenant_id", F.transform("_top", lambda x: F.struct(
               x["user_id"].alias("user_id"), x["name"].alias("name"), x["completed"].alias("completed")))
               .alias("top_employees")))
    empty = "array<struct<status:string,count:bigint>>"
    return (t.tenants.select("tenant_id").join(summ, "tenant_id", "left").join(proj, "tenant_id", "left")
            .join(task, "tenant_id", "left").join(top, "tenant_id", "left")
            .select("tenant_id", "summary",
                    F.coalesce("project_status", F.array().cast(empty)).alias("project_status"),
                    F.coalesce("task_status", F.array().cast(empty)).alias("task_status"),
                    F.coalesce("top_employees", F.array().cast(
                        "array<struct<user_id:bigint,name:string,completed:bigint>>")).alias("top_employees")))


def export_insights(insights: DataFrame, path: str) -> str:
    """Write the documents as JSON lines, one document per tenant."""
    insights.write.mode("errorifexists").json(path)
    return path
