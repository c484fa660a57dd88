"""Mixed task requests against a serial loop, and all that is written from them."""

import datetime as dt
import random

import pytest

from helpers import tables, ts
from worklens.plans import changes
from worklens.plans import task_batches as batches

PEOPLE = [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 1, 3), (5, 2, 3), (6, 1, 2)]
COUNTERS = changes.COUNTERS


def given(spark, stored, **more):
    return tables(
        spark, users=("user_id long, tenant_id long, role_id long", PEOPLE), tenants=("tenant_id long, plan string", [(1, "pro"), (2, "pro")]),
        projects=("project_id long, tenant_id long, name string, end_date date", [(50, 1, "P", dt.date(2025, 6, 1))]),
        teams=("team_id long, tenant_id long, manager_id long, team_name string", [(7, 1, 2, "A")]),
        team_members=("team_id long, employee_id long", [(7, 3), (7, 4)]),
        tasks=("task_id long, project_id long, assigned_by long, assigned_to long, name string, status string, completion_pct int, completed_at timestamp",
               [(i, 50, x["by"], x["to"], x["name"], x["status"], x["pct"], x["done"]) for i, x in stored.items()]), **more)


def serial(stored, requests):
    """One request after the other on a dict of tasks: reasons by seq, and the tasks left."""
    tasks, reasons = {i: dict(x) for i, x in stored.items()}, {}
    for seq, at, op, _, actor, task, _, user, name, _, _, deadline, status in sorted(requests):
        x, reason = tasks.get(task), None
        employee = (user, 1, 3) in PEOPLE
        if x is None or (op == "delete" and x["by"] != actor):
            reason = "not_found"
        elif op in ("edit", "assign") and x["by"] != actor:
            reason = "not_owner"
        elif op == "assign" and not employee:
            reason = "bad_assignee"
        elif op == "edit" and not (name or "").strip():
            reason = "missing_field"
        elif op in ("edit", "status") and status not in ("pending", "in_progress", "completed"):
            reason = "bad_status"
        elif op == "edit" and deadline and deadline > dt.date(2025, 6, 1):
            reason = "deadline_after_end"
        elif op == "status" and x["by"] != actor:
            reason = "not_found" if actor is None or x["to"] != actor else "bad_status" if status == "pending" else None
        if reason is None:
            if op == "delete":
                del tasks[task]
            elif op == "assign":
                x["to"] = user
            else:
                if status != x["status"] or status != "completed":
                    x["done"] = at if status == "completed" else None
                if op == "status" and x["by"] != actor:
                    x["pct"] = 100 if status == "completed" else 30
                x["status"] = status
                x["name"] = name if op == "edit" else x["name"]
        reasons[seq] = reason
    return reasons, tasks


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_equal_a_serial_loop(spark, seed):
    rng = random.Random(seed)
    stored = {i: {"by": rng.choice([2, 6]), "to": rng.choice([3, 4, None]), "name": f"t{i}", "pct": 7, "done": None,
                  "status": rng.choice(["pending", "in_progress", "completed"])} for i in range(40)}
    requests = []
    for seq in range(600):
        op = rng.choices(["status", "edit", "assign", "delete"], [5, 3, 3, 0.4])[0]
        requests.append((seq, ts(2025, 1, 1) + dt.timedelta(seconds=seq), op, 1, rng.choice([2, 2, 6, 3, 4, None]), rng.randrange(42), None,
                         rng.choice([3, 4, 5, 2]), rng.choice(["new", "x", " "]), None, "low", rng.choice([None, dt.date(2025, 7, 1)]),
                         rng.choice(["pending", "in_progress", "completed", "completed", "odd"])))
    t = given(spark, stored)
    out = batches.run_task_requests(t, spark.createDataFrame(rng.sample(requests, len(requests)), batches.REQUEST))
    reasons, left = serial(stored, requests)
    assert {x.seq: x.reason for x in out.collect()} == reasons
    found = {x.task_id: (x.assigned_to, x.name, x.status, x.completion_pct, x.completed_at) for x in batches.tasks_after_requests(t, out).collect()}
    naive = lambda x: x and x.replace(tzinfo=None)
    assert {i: (*x[:4], naive(x[4])) for i, x in found.items()} == {
        i: (x["to"], x["name"], x["status"], x["pct"], naive(x["done"])) for i, x in left.items()}
    # The images of each task's changes follow on from each other, from its stored state to its last.
    for i, x in stored.items():
        state = (x["status"], x["to"])
        for change in sorted(batches.task_changes(out).filter(f"task_id = {i}").collect()) if i < 4 else ():
            assert (change.before.status, change.before.assigned_to) == state
            state = change.after and (change.after.status, change.after.assigned_to)
        assert i >= 4 or state == (i in left and (left[i]["status"], left[i]["to"]) or None)


def test_feed_counters_audit_and_notices_agree(spark, scratch):
    stored = {i: {"by": 2, "to": 3, "name": f"t{i}", "pct": 0, "done": None, "status": "pending"} for i in (1, 2, 9)}
    summary = [(1, 5, 5, 3, 0, 3, 0, 80)]
    t = given(spark, stored, changes=("change_id long, seq long", [(70, 80)]),
              analytics_summary=("tenant_id long, " + ", ".join(f"{c} long" for c in COUNTERS) + ", applied_seq long", summary))
    at = ts(2025, 1, 1)
    row = lambda seq, op, actor, task, status=None, user=None, project=None, name=None: (
        seq, at, op, 1, actor, task, project, user, name, None, None, None, status)
    requests = [row(1, "create", 1, None, user=4, project=50, name="new"), row(2, "status", 3, 1, "completed"), row(3, "assign", 2, 2, user=4),
                row(4, "delete", 2, 9), row(5, "create", 1, None, project=50), row(6, "status", 2, 2, "pending"), row(7, None, 2, 2)]
    out = batches.commit_task_requests(t, spark.createDataFrame(requests, batches.REQUEST), f"{scratch}/run")
    read = lambda name: spark.read.parquet(f"{scratch}/run/{name}.parquet").collect()
    assert sorted((x.seq, x.op, x.task_id) for x in out.collect()) == [(1, "insert", 10), (2, "update", 1), (3, "update", 2), (4, "delete", 9)]
    assert {x.seq: x.reason for x in read("outcomes")} == {1: None, 2: None, 3: None, 4: None, 5: "missing_field", 6: None, 7: "bad_op"}
    assert sorted((x.change_id, x.seq, x.op) for x in read("changes_added")) == [(71, 81, "insert"), (72, 82, "update"), (73, 83, "update"), (74, 84, "delete")]
    assert sorted(x.task_id for x in read("tasks")) == [1, 2, 10]
    assert tuple(read("analytics_summary")[0]) == (1, 5, 5, 3, 1, 2, 0, 84)
    assert sorted((x.action, x.entity_id) for x in read("activity_logs_added")) == [("COMPLETE", 1), ("CREATE", 10)]
    assert sorted((x.type, x.user_id) for x in read("notifications_added")) == [("new_task", 4), ("task_assigned", 4), ("task_completed", 2)]


def test_counters_resume_where_they_stopped(spark):
    rng = random.Random(5)
    image = lambda status: (50, 1, None, "x", status, 2, 3)
    rows, counts, starts = [], {}, {}
    statuses = {"pending": "pending_tasks", "completed": "completed_tasks", "in_progress": "inprogress_tasks"}
    for tenant in (1, 2, 3):
        if tenant < 3:
            counts[tenant] = dict.fromkeys(COUNTERS, rng.randint(-2, 3))
            starts[tenant] = dict(counts[tenant])
    for seq in range(1, 301):
        tenant, op = rng.randint(1, 3), rng.choice(["insert", "update", "delete", "delete"])
        before, after = rng.choice(list(statuses)), rng.choice(list(statuses))
        rows.append((seq, seq, ts(2025, 1, 1), ts(2025, 1, 1), "task", op, tenant, 2, None if op == "insert" else image(before), None if op == "delete" else image(after)))
        if seq <= 40 or (tenant not in counts and op != "insert"):
            continue
        c = counts.setdefault(tenant, dict.fromkeys(COUNTERS, 0))
        if op != "insert":
            c[statuses[before]] -= 1
        if op != "delete":
            c[statuses[after]] += 1
        c["total_tasks"] += (op == "insert") - (op == "delete")
        if op == "delete":
            c.update({name: max(0, c[name]) for name in ("total_tasks", *statuses.values())})
    feed = tables(spark, changes=spark.createDataFrame([*rows, rows[60]], "change_id long, seq long, ts timestamp, arrived_at timestamp, entity string, "
                                                       f"op string, tenant_id long, actor_id long, before {changes.FEED_IMAGE}, after {changes.FEED_IMAGE}")).changes
    stored = spark.createDataFrame([(i, *x.values(), 40) for i, x in starts.items()],
                                   "tenant_id long, " + ", ".join(f"{c} long" for c in COUNTERS) + ", applied_seq long")
    out = changes.resume_summary(stored, feed)
    assert {x.tenant_id: tuple(x)[1:7] for x in out.collect()} == {i: tuple(x.values()) for i, x in counts.items()}
    again = changes.resume_summary(out.drop("changes_applied"), feed).collect()
    assert {tuple(x)[:7] for x in again} == {tuple(x)[:7] for x in out.collect()} and {x.changes_applied for x in again} == {0}
    whole = changes.resume_summary(stored.limit(0), feed).select("tenant_id", *COUNTERS)
    assert sorted(whole.collect()) == sorted(changes.summary_from_changes(feed).collect())
