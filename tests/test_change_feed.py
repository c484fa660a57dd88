"""Counters, audit rows and notifications from the change feed.

The counters are checked against a plain one-change-at-a-time loop on random
feeds, with a tiny seq range per chunk so the two-level running sum crosses
many chunk boundaries.
"""

# Names, e-mail addresses, phone numbers and messages in this module are made up for the test.

import json
import random

import pytest

from helpers import tables, ts
from worklens.plans import changes

IMAGE = ("struct<project_id:bigint,task_id:bigint,team_id:bigint,name:string,status:string,"
         "assigned_by:bigint,assigned_to:bigint>")
FEED = (f"change_id long, seq long, ts timestamp, arrived_at timestamp, entity string, op string, "
        f"tenant_id long, actor_id long, before {IMAGE}, after {IMAGE}")


def image(project_id, task_id=None, team_id=None, name="x", status=None, by=None, to=None):
    return (project_id, task_id, team_id, name, status, by, to)


def serial_summary(rows):
    """The trigger rules applied one change at a time, in seq order."""
    seen, state = set(), {}
    for r in sorted(rows, key=lambda r: r[1]):
        cid, _, _, _, entity, op, tenant, _, before, after = r
        if cid in seen:
            continue
        seen.add(cid)
        if op == "insert" and tenant not in state:
            state[tenant] = dict.fromkeys(changes.COUNTERS, 0)
        if tenant not in state:
            continue
        s = state[tenant]
        if entity == "project" and op == "insert":
            s["total_projects"] += 1
            s["active_projects"] += 1 if after[4] == "active" else 0
        elif entity == "project" and op == "delete":
            s["total_projects"] -= 1
            s["active_projects"] -= 1 if before[4] == "active" else 0
            s["total_projects"] = max(0, s["total_projects"])
            s["active_projects"] = max(0, s["active_projects"])
        elif entity == "task" and op == "insert":
            s["total_tasks"] += 1
            if after[4] in changes.STATUS_COUNTER:
                s[changes.STATUS_COUNTER[after[4]]] += 1
        elif entity == "task" and op == "update" and before[4] != after[4]:
            if before[4] in changes.STATUS_COUNTER:
                s[changes.STATUS_COUNTER[before[4]]] -= 1
            if after[4] in changes.STATUS_COUNTER:
                s[changes.STATUS_COUNTER[after[4]]] += 1
        elif entity == "task" and op == "delete":
            s["total_tasks"] -= 1
            if before[4] in changes.STATUS_COUNTER:
                s[changes.STATUS_COUNTER[before[4]]] -= 1
            for c in ("total_tasks", "completed_tasks", "pending_tasks", "inprogress_tasks"):
                s[c] = max(0, s[c])
    return {k: v for k, v in state.items()}


def random_feed(rng: random.Random, n: int):
    rows, statuses = [], ["pending", "in_progress", "completed"]
    for i in range(n):
        tenant = rng.choice([1, 1, 1, 2, 3])
        entity = rng.choice(["project", "task", "task"])
        op = rng.choice(["insert", "insert", "update", "delete"])
        status = rng.choice(statuses + ["active", "on_hold"]) if entity == "project" else rng.choice(statuses)
        before = None if op == "insert" else image(1, 10, status=rng.choice(statuses + ["active"]))
        after = None if op == "delete" else image(1, 10, status=status)
        seq = rng.randrange(0, 10 * n)
        row = (i, seq, ts(2024, 1, 1), ts(2024, 1, 2), entity, op, tenant, 7, before, after)
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)
    seqs = rng.sample(range(10 * n), len({r[0] for r in rows}))
    by_id = dict(zip(sorted({r[0] for r in rows}), seqs))
    return [(r[0], by_id[r[0]], *r[2:]) for r in rows]


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_summary_matches_serial_loop(spark, seed):
    rng = random.Random(seed)
    rows = random_feed(rng, 60)
    feed = spark.createDataFrame(rows, FEED)
    got = {r["tenant_id"]: {c: r[c] for c in changes.COUNTERS}
           for r in changes.summary_from_changes(feed, chunk=7).collect()}
    assert got == serial_summary(rows)


def test_updates_before_first_insert_change_nothing(spark):
    rows = [
        (1, 1, ts(2024, 1, 1), ts(2024, 1, 1), "task", "delete", 5, 1, image(1, 2, status="pending"), None),
        (2, 2, ts(2024, 1, 1), ts(2024, 1, 1), "task", "insert", 5, 1, None, image(1, 3, status="pending")),
        (3, 3, ts(2024, 1, 1), ts(2024, 1, 1), "task", "update", 6, 1, image(1, 4, status="pending"),
         image(1, 4, status="completed")),
    ]
    out = changes.summary_from_changes(spark.createDataFrame(rows, FEED)).collect()
    assert len(out) == 1
    assert out[0]["tenant_id"] == 5 and out[0]["total_tasks"] == 1 and out[0]["pending_tasks"] == 1


def test_status_updates_do_not_floor_but_deletes_do(spark):
    rows = [
        (1, 1, ts(2024, 1, 1), ts(2024, 1, 1), "task", "insert", 1, 1, None, image(1, 1, status="pending")),
        (2, 2, ts(2024, 1, 1), ts(2024, 1, 1), "task", "update", 1, 1, image(1, 9, status="completed"),
         image(1, 9, status="pending")),
        (3, 3, ts(2024, 1, 1), ts(2024, 1, 1), "task", "update", 1, 1, image(1, 9, status="completed"),
         image(1, 9, status="in_progress")),
    ]
    out = changes.summary_from_changes(spark.createDataFrame(rows, FEED)).first()
    assert out["completed_tasks"] == -2
    rows.append((4, 4, ts(2024, 1, 1), ts(2024, 1, 1), "task", "delete", 1, 1, image(1, 1, status="pending"), None))
    out = changes.summary_from_changes(spark.createDataFrame(rows, FEED)).first()
    assert out["completed_tasks"] == 0 and out["pending_tasks"] == 1 and out["total_tasks"] == 0


def test_audit_rows(spark):
    rows = [
        (1, 1, ts(2024, 1, 1), ts(2024, 1, 1), "project", "insert", 1, 42, None, image(10, status="active")),
        (1, 1, ts(2024, 1, 1), ts(2024, 1, 1), "project", "insert", 1, 42, None, image(10, status="active")),
        (2, 2, ts(2024, 1, 2), ts(2024, 1, 2), "task", "insert", 1, 3, None, image(10, 20, status="pending", by=3, to=4)),
        (3, 3, ts(2024, 1, 3), ts(2024, 1, 3), "task", "update", 1, 4, image(10, 20, status="pending", by=3, to=4),
         image(10, 20, status="completed", by=3, to=4)),
        (4, 4, ts(2024, 1, 4), ts(2024, 1, 4), "task", "update", 1, 4, image(10, 20, status="completed", by=3, to=4),
         image(10, 20, status="completed", by=3, to=5)),
        (5, 5, ts(2024, 1, 5), ts(2024, 1, 5), "task", "delete", 1, 4, image(10, 20, status="completed"), None),
    ]
    out = {r["change_id"]: r for r in changes.audit_from_changes(spark.createDataFrame(rows, FEED)).collect()}
    assert sorted(out) == [1, 2, 3]
    assert (out[1]["action"], out[1]["entity_type"], out[1]["entity_id"], out[1]["actor_id"]) == ("CREATE", "project", 10, 42)
    assert (out[2]["action"], out[2]["actor_id"]) == ("CREATE", 3)
    assert (out[3]["action"], out[3]["actor_id"]) == ("COMPLETE", 4)


def test_notifications(spark):
    t = tables(
        spark,
        teams=("team_id long, tenant_id long, team_name string, manager_id long", [(7, 1, "Core", 90), (8, 1, "Ops", 91)]),
        team_members=("team_id long, employee_id long", [(8, 4), (7, 4)]),
        users=("user_id long, tenant_id long, role_id long, first_name string, last_name string, email string",
               [(4, 1, 3, "Ana", "Lee", "a@x.test")]),
    )
    rows = [
        (1, 1, ts(2024, 1, 1), ts(2024, 1, 1), "project", "insert", 1, 42, None, image(10, team_id=7, name="Apollo")),
        (2, 2, ts(2024, 1, 1), ts(2024, 1, 1), "project", "insert", 1, 42, None, image(11, team_id=None)),
        (3, 3, ts(2024, 1, 2), ts(2024, 1, 2), "task", "insert", 1, 3, None, image(10, 20, name="Spec", status="pending", to=4)),
        (4, 4, ts(2024, 1, 3), ts(2024, 1, 3), "task", "update", 1, 3, image(10, 20, name="Spec", status="pending", to=4),
         image(10, 20, name="Spec", status="pending", to=5)),
        (5, 5, ts(2024, 1, 4), ts(2024, 1, 4), "task", "update", 1, 4, image(10, 21, name="Ship", status="pending", to=4),
         image(10, 21, name="Ship", status="completed", to=4)),
    ]
    out = {(r["change_id"], r["type"]): r for r in
           changes.notifications_from_changes(t, spark.createDataFrame(rows, FEED)).collect()}
    assert sorted(out) == [(1, "new_project"), (3, "task_assigned"), (4, "new_task"), (5, "task_completed")]
    assert out[(1, "new_project")]["user_id"] == 90
    assert json.loads(out[(1, "new_project")]["data"]) == {"project_id": 10}
    assert json.loads(out[(3, "task_assigned")]["data"]) == {"task_id": 20, "project_id": 10}
    assert out[(4, "new_task")]["user_id"] == 5
    assert out[(5, "task_completed")]["user_id"] == 90
    assert out[(5, "task_completed")]["message"] == 'Task finished in your team: Ship'


def test_delete_teams_and_tasks_cascade(spark):
    t = tables(
        spark,
        teams=("team_id long, tenant_id long, team_name string, manager_id long", [(7, 1, "A", 9), (8, 1, "B", 9)]),
        team_members=("team_id long, employee_id long", [(7, 5), (8, 5)]),
        team_messages=("message_id long, team_id long, sender_id long, message string, reply_to_id long",
                       [(1, 7, 5, "x", None), (2, 8, 5, "y", 1), (3, 8, 5, "z", 2)]),
        team_message_reads=("message_id long, user_id long", [(1, 5), (1, 6), (2, 5)]),
        team_message_deletions=("message_id long, user_id long", [(1, 6), (3, 5)]),
        projects=("project_id long, tenant_id long, name string, team_id long", [(10, 1, "P", 7), (11, 1, "Q", 8), (12, 1, "R", None)]),
        tasks=("task_id long, project_id long, assigned_by long, assigned_to long, name string, status string",
               [(100, 10, 9, 5, "a", "pending"), (101, 11, 4, 5, "b", "completed")]),
    )
    reqs = spark.createDataFrame([(1, 1, 7), (2, 2, 8), (3, 1, 7)], "seq long, tenant_id long, team_id long")
    out = changes.delete_teams(t, reqs)
    assert sorted(tuple(x)[0:2] + tuple(x)[3:] for x in out.collect()) == [
        (1, 1, None, 1, 1, 2, 1, 1), (2, 2, "not_found", *[None] * 5), (3, 1, "not_found", *[None] * 5)]
    left = changes.tables_after_team_deletes(t, out)
    assert [r["team_id"] for r in left["teams"].collect()] == [8]
    assert [r["team_id"] for r in left["team_members"].collect()] == [8]
    assert {r["message_id"]: r["reply_to_id"] for r in left["team_messages"].collect()} == {2: None, 3: 2}
    assert [r["message_id"] for r in left["team_message_reads"].collect()] == [2]
    assert [r["message_id"] for r in left["team_message_deletions"].collect()] == [3]
    assert {r["project_id"]: r["team_id"] for r in left["projects"].collect()} == {10: None, 11: 8, 12: None}
    dels = spark.createDataFrame([(1, 9, 100), (2, 9, 101), (3, 9, 100), (4, None, 100), (5, 9, 999)], "seq long, actor_id long, task_id long")
    res = changes.delete_tasks(t, dels)
    assert {r["seq"]: (r["tenant_id"], r["reason"]) for r in res.collect()} == {
        1: (1, None), 2: (1, "not_found"), 3: (1, "not_found"), 4: (1, "not_found"), 5: (None, "not_found")}
    assert [r["task_id"] for r in changes.tasks_after_deletes(t, res).collect()] == [101]
    feed = changes.task_delete_changes(t, res).collect()
    assert len(feed) == 1 and feed[0]["before"]["status"] == "pending" and feed[0]["op"] == "delete"
