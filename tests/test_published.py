"""Versions of all tables, published run by run."""

import datetime as dt

import pytest

from helpers import tables, ts
from worklens.operators.ids import fresh_id
from worklens.operators.published import MOST_PARTS, Published, compare_versions
from worklens.operators.snapshots import commit
from worklens.plans import commits

TASKS = ("task_id long, project_id long, assigned_by long, assigned_to long, name string, status string",
         [(1, 5, 2, 3, "a", "pending"), (2, 5, 2, 3, "b", "completed"), (9, 5, 2, 3, "c", "completed")])


def started(spark, scratch):
    """A store whose first version holds a few tables."""
    t = tables(spark, tasks=TASKS, projects=("project_id long, tenant_id long, name string", [(5, 1, "P")]),
               tenants=("tenant_id long, name string, plan string", [(1, "T", "pro"), (2, "U", "free")]),
               changes=("change_id long, seq long", [(4, 7)]))
    for name in ("tasks", "projects", "tenants", "changes", "users", "billing_summary"):
        t.get(name).write.parquet(f"{scratch}/given/{name}.parquet")
    store = Published(spark, f"{scratch}/store")
    assert store.latest() is None
    assert store.publish(f"{scratch}/given", None) == 0
    return store


def test_runs_chain_and_no_id_comes_twice(spark, scratch):
    store = started(spark, scratch)
    reqs = spark.createDataFrame([(1, 2, 9)], "seq long, actor_id long, task_id long")
    commits.task_deletes(store.tables(), reqs, f"{scratch}/run1", ts(2025, 1, 1))
    assert store.publish(f"{scratch}/run1", 0) == 1
    t = store.tables()
    assert sorted(x.task_id for x in t.tasks.collect()) == [1, 2] and fresh_id(t, "tasks", "task_id") == 10
    assert sorted(x.change_id for x in t.changes.collect()) == [4, 5]
    for version, period in ((1, "2025-01"), (2, "2025-02"), (3, "2025-02")):
        commits.monthly_bills(store.tables(), period, f"{scratch}/bills{version}", ts(2025, 1, 1))
        store.publish(f"{scratch}/bills{version}", version)
    bills = sorted((x.id, x.tenant_id, x.billing_period) for x in store.tables().billing_summary.collect())
    assert bills == [(0, 1, "2025-01"), (1, 2, "2025-01"), (2, 1, "2025-02"), (3, 2, "2025-02")]
    assert store.tables(0).tasks.count() == 3
    found = compare_versions(store.tables(0), store.tables(), ["tasks", "billing_summary", "tenants"]).collect()
    assert sorted(map(tuple, found)) == [("billing_summary", 0, 4, 0, 0), ("tasks", 3, 0, 0, 1), ("tenants", 2, 0, 0, 0)]


def test_a_crash_between_tables_leaves_the_last_version(spark, scratch):
    store = started(spark, scratch)
    t = store.tables()

    def fail(_):
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        commit(f"{scratch}/run", "outcomes", t.tasks, {"tasks": lambda out: out.limit(0), "projects": fail})
    assert store.latest() == 0 and store.tables().tasks.count() == 3


def test_a_run_on_an_old_version_is_refused(spark, scratch):
    store = started(spark, scratch)
    store.tables().tenants.filter("tenant_id = 1").write.parquet(f"{scratch}/run/tenants.parquet")
    store.publish(f"{scratch}/run", 0)
    with pytest.raises(ValueError, match="has read version 0"):
        store.publish(f"{scratch}/run", 0)
    with pytest.raises(LookupError):
        store.tables(7)


def test_many_appended_parts_become_one(spark, scratch):
    store = started(spark, scratch)
    for n in range(MOST_PARTS):
        spark.createDataFrame([(10 + n, dt.date(2025, 1, 1))], "id long, period_start date").write.parquet(f"{scratch}/r{n}/billing_summary_added.parquet")
        store.publish(f"{scratch}/r{n}", n)
    parts = [row for row in store._manifest() if row["table"] == "billing_summary"]
    assert len(parts) == 1 and parts[0]["next_id"] == 10 + MOST_PARTS and store.tables().billing_summary.count() == MOST_PARTS
