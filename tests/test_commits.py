"""Jobs that commit new snapshots: the written tables are consistent."""

# Names, e-mail addresses, phone numbers and messages in this module are made up for the test.

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import tables, ts
from worklens import jobs
from worklens.operators.snapshots import run_folder
from worklens.plans import billing, commits
from worklens.sources.loader import load_tables


def test_invoice_rerun_appends_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    bills = jobs.monthly_billing_run(spark, folder)
    assert bills.count() > 0
    stored = load_tables(spark, folder).billing_summary
    assert bills.join(stored, bills.bill_id == stored.id).count() == 0
    assert bills.select("bill_id").distinct().count() == bills.count()
    run = spark.read.parquet(os.path.dirname(bills.inputFiles()[0]).rsplit("/bills.parquet", 1)[0]
                             + "/billing_summary.parquet")
    again = billing.monthly_billing_run(load_tables(spark, folder).with_frames(billing_summary=run), jobs.BILLING_PERIOD)
    assert again.count() == 0


def test_project_delete_cascade_leaves_no_orphans(spark, data_root, scratch):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    reqs = t.projects.filter(F.col("project_id") % 10 == 0).select(
        F.col("project_id").alias("seq"), "tenant_id", "project_id")
    folder = os.path.join(scratch, "run")
    deleted = commits.project_deletes(t, reqs, folder, ts(2025, 1, 1))
    projects = spark.read.parquet(f"{folder}/projects.parquet")
    tasks = spark.read.parquet(f"{folder}/tasks.parquet")
    assert tasks.join(projects, "project_id", "left_anti").count() == \
        t.tasks.join(t.projects, "project_id", "left_anti").count()
    feed = spark.read.parquet(f"{folder}/changes_added.parquet")
    assert feed.count() == deleted.count()
    assert feed.filter(F.col("op") != "delete").count() == 0
    assert feed.select("change_id").distinct().count() == feed.count()
    assert feed.agg(F.min("change_id")).first()[0] > t.changes.agg(F.max("change_id")).first()[0]


def test_status_updates_emit_images(spark, scratch):
    t = tables(spark,
               projects=("project_id long, tenant_id long, name string", [(1, 9, "P")]),
               tasks=("task_id long, project_id long, assigned_by long, assigned_to long, name string, status string, "
                      "completion_pct int, updated_at timestamp",
                      [(10, 1, 2, 5, "A", "pending", 0, ts(2024, 1, 1)), (11, 1, 2, 5, "B", "pending", 0, ts(2024, 1, 1))]))
    reqs = spark.createDataFrame([(1, ts(2025, 1, 1), 5, 10, "completed"), (2, ts(2025, 1, 1), 5, 11, "nope")],
                                 "seq long, ts timestamp, actor_id long, task_id long, status string")
    folder = os.path.join(scratch, "run")
    commits.task_statuses(t, reqs, folder, ts(2025, 1, 1))
    new = {r["task_id"]: r for r in spark.read.parquet(f"{folder}/tasks.parquet").collect()}
    assert new[10]["status"] == "completed" and new[10]["completion_pct"] == 100
    assert new[11]["status"] == "pending" and new[11]["updated_at"].year == 2024
    feed = spark.read.parquet(f"{folder}/changes_added.parquet").collect()
    assert len(feed) == 1 and feed[0]["before"]["status"] == "pending" and feed[0]["after"]["status"] == "completed"
    assert feed[0]["tenant_id"] == 9


def test_auto_checkout_rewrites_one_partition(spark, data_root):
    out = jobs.daily_auto_checkout(spark, os.path.join(data_root, "sf0.001"))
    folder = out.inputFiles()[0].rsplit("/checked_out.parquet", 1)[0]
    part = spark.read.parquet(folder + "/attendance")
    assert part.select("date").distinct().collect() == [(dt.date(2024, 12, 31),)]
    assert part.filter(F.col("clock_out").isNull()).count() == 0
    assert part.count() == out.count()


def test_run_folders_are_fresh(spark):
    assert run_folder(spark, "x") != run_folder(spark, "x")


def test_sign_ups_create_tenant_admin_and_summary(spark, scratch):
    t = tables(spark,
               tenants=("tenant_id long, name string, plan string", [(1, "Old", "pro")]),
               users=("user_id long, tenant_id long, role_id long, first_name string, last_name string, email string, "
                      "secondary_email string", [(5, 1, 1, "A", "B", "taken@x.test", "alt@x.test")]))
    ddl = ("seq long, ts timestamp, org_name string, plan string, admin_name string, admin_email string, "
           "secondary_email string, phone string")
    rows = [(1, ts(2025, 1, 1), " New Org ", None, "Ana Lee", "ana@x.test", None, "+91 98765 43210"),
            (2, ts(2025, 1, 1), "Dup", "pro", "Bo", "TAKEN@x.test", None, None),
            (3, ts(2025, 1, 1), "Alt", "pro", "Cy", "cy@x.test", "alt@x.test", None),
            (4, ts(2025, 1, 1), "Phone", "pro", "Di", "di@x.test", None, "n/a"),
            (5, ts(2025, 1, 1), "Late", "pro", "Ed", "ana@x.test", None, None)]
    folder = os.path.join(scratch, "run")
    out = {r["seq"]: r for r in commits.registered_tenants(t, spark.createDataFrame(rows, ddl), folder).collect()}
    assert {k: v["reason"] for k, v in out.items()} == {
        1: None, 2: "email_taken", 3: "secondary_taken", 4: "bad_phone", 5: "email_taken"}
    tenant = spark.read.parquet(f"{folder}/tenants_added.parquet").first()
    admin = spark.read.parquet(f"{folder}/users_added.parquet").first()
    summary = spark.read.parquet(f"{folder}/analytics_summary_added.parquet").first()
    assert (tenant["tenant_id"], tenant["name"], tenant["plan"]) == (2, "New Org", "free")
    assert (admin["user_id"], admin["tenant_id"], admin["role_id"], admin["first_name"]) == (6, 2, 1, "Ana")
    assert summary["tenant_id"] == 2 and summary["total_tasks"] == 0


def test_plan_change_bills_are_appended(spark, scratch):
    t = tables(spark,
               billing_summary=("id long, tenant_id long, billing_period string", [(5, 2, "2025-01")]),
               tenants=("tenant_id long, name string, plan string", [(1, "T", "free")]),
               users=("user_id long, tenant_id long, role_id long, first_name string, last_name string, email string",
                      [(10, 1, 1, "A", "B", "a@x")]))
    reqs = spark.createDataFrame([(1, ts(2025, 1, 31), 1, 10, "ultra", "annual")],
                                 "seq long, ts timestamp, tenant_id long, actor_id long, plan string, billing_cycle string")
    folder = os.path.join(scratch, "run")
    commits.plan_changes(t, reqs, folder)
    bills = {r["id"]: r for r in spark.read.parquet(f"{folder}/billing_summary.parquet").collect()}
    assert sorted(bills) == [5, 6] and float(bills[6]["total_due"]) == 5099.0 and bills[6]["status"] == "pending"
    assert spark.read.parquet(f"{folder}/tenants.parquet").first()["plan"] == "ultra"


def test_admitted_projects_emit_insert_changes(spark, scratch):
    t = tables(spark,
               tenants=("tenant_id long, name string, plan string", [(1, "T", "enterprise")]),
               users=("user_id long, tenant_id long, role_id long, first_name string, last_name string, email string",
                      [(10, 1, 1, "A", "B", "a@x")]),
               changes=("change_id long, seq long, entity string, op string, tenant_id long", [(40, 900, "task", "insert", 1)]))
    ddl = ("seq long, ts timestamp, tenant_id long, actor_id long, name string, description string, type string, "
           "priority string, est_end_date date, team_id long")
    reqs = spark.createDataFrame([(1, ts(2025, 1, 1), 1, 10, "Apollo", None, None, None, None, None)], ddl)
    folder = os.path.join(scratch, "run")
    commits.admitted_projects(t, reqs, folder)
    feed = spark.read.parquet(f"{folder}/changes_added.parquet").first()
    assert (feed["change_id"], feed["seq"], feed["entity"], feed["op"]) == (41, 901, "project", "insert")
    assert feed["after"]["status"] == "active" and feed["after"]["name"] == "Apollo"
