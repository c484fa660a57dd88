"""Counters, audit rows and notifications derived from the change feed.

The feed holds one row per project or task insert, update or delete, with
before and after images. Replayed deliveries share a change_id and count once;
changes apply in ``seq`` order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.operators.ids import assign_ids, fresh_id, next_id
from worklens.operators.writes import clear_references

COUNTERS = ["total_projects", "active_projects", "total_tasks", "completed_tasks", "pending_tasks",
            "inprogress_tasks"]

# Task status values and the counter each one feeds.
STATUS_COUNTER = {"completed": "completed_tasks", "pending": "pending_tasks", "in_progress": "inprogress_tasks"}

# Notification texts of the service, by type.
NOTIFICATION_TITLES = {
    "new_project": "New Project Created",
    "task_assigned": "New Task Assigned",
    "new_task": "Task Assigned to You",
    "task_completed": "Task Completed",
}


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The feed with replayed deliveries (same change_id) counted once."""
    return changes.dropDuplicates(["change_id"])


def _deltas(ch: DataFrame) -> DataFrame:
    """Per change, the signed delta of each counter and whether it floors.

    Deletes floor their entity's counters at 0 after subtracting; status
    changes of tasks move one unit between status counters without a floor.
    """
    ent, op = F.col("entity"), F.col("op")
    before_s, after_s = F.col("before.status"), F.col("after.status")
    p_ins = (ent == "project") & (op == "insert")
    p_del = (ent == "project") & (op == "delete")
    t_ins = (ent == "task") & (op == "insert")
    t_del = (ent == "task") & (op == "delete")
    t_upd = (ent == "task") & (op == "update") & ~before_s.eqNullSafe(after_s)

    def one(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    cols = {
        "total_projects": one(p_ins) - one(p_del),
        "active_projects": one(p_ins & (after_s == "active")) - one(p_del & (before_s == "active")),
        "total_tasks": one(t_ins) - one(t_del),
    }
    for status, name in STATUS_COUNTER.items():
        cols[name] = (one(t_ins & (after_s == status)) - one(t_del & (before_s == status))
                      + one(t_upd & (after_s == status)) - one(t_upd & (before_s == status)))
    floors = {"total_projects": p_del, "active_projects": p_del}
    for name in ["total_tasks", *STATUS_COUNTER.values()]:
        floors[name] = t_del
    return ch.select("tenant_id", "seq", "change_id",
                     *[cols[c].cast("long").alias(f"d_{c}") for c in COUNTERS],
                     *[F.coalesce(floors[c], F.lit(False)).alias(f"f_{c}") for c in COUNTERS])


ROWS_PER_RANGE = 1 << 16


def range_width(changes: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> int:
    """A seq range width holding about ``rows_per_range`` changes.

    Sequence values may be sparse (say, derived from time), so the width
    comes from the span and count of the data: one small aggregate.
    """
    st = changes.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count("*").alias("n")).first()
    if not st["n"]:
        return 1
    span = int(st["hi"]) - int(st["lo"]) + 1
    return max(1, span * rows_per_range // int(st["n"]))


def first_inserts(changes: DataFrame) -> DataFrame:
    """The seq of each tenant's first insert: where its counters start."""
    return changes.filter(F.col("op") == "insert").groupBy("tenant_id").agg(F.min("seq").alias("first_seq"))


def chunk_of(seq: str, width: int) -> Column:
    """The seq range of a change: integral division, so ranges follow seq order."""
    return F.expr(f"{seq} div {int(width)}").cast("long")


def range_sums(changes: DataFrame, firsts: DataFrame, chunk: int) -> DataFrame:
    """Partial sums of the counters per (tenant, seq range).

    For each range: ``D_x``, the sum of counter x's deltas, and ``m_x``, the
    lowest running sum within the range at a step that floors x (NULL if no
    step floors it). Changes before the tenant's first insert are left out.
    Replayed deliveries are identical copies within one range, so dropping
    them rides on the (tenant, range) shuffle the running sums need anyway.
    """
    live = (changes.join(firsts, "tenant_id").filter(F.col("seq") >= F.col("first_seq")))
    d = (_deltas(live).withColumn("_chunk", chunk_of("seq", chunk))
         .repartition("tenant_id", "_chunk")
         .dropDuplicates(["tenant_id", "_chunk", "change_id"]))
    w1 = (Window.partitionBy("tenant_id", "_chunk").orderBy("seq")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.select("tenant_id", "_chunk", *[F.col(f"d_{c}") for c in COUNTERS],
                 *[F.when(F.col(f"f_{c}"), F.sum(f"d_{c}").over(w1)).alias(f"m_{c}") for c in COUNTERS])
    return d.groupBy("tenant_id", "_chunk").agg(
        *[F.sum(f"d_{c}").cast("long").alias(f"D_{c}") for c in COUNTERS],
        *[F.min(f"m_{c}").cast("long").alias(f"m_{c}") for c in COUNTERS])


def combine_ranges(sums: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Counters per tenant from its range sums, carried across ranges in order.

    A tenant starts from its counters in ``stored``, if any, else from 0.

    With ``S`` the running sum of deltas, a counter ends at
    ``S_last - min(0, min S over flooring steps)``; a range's lowest running
    sum is its own minimum plus the sums of the ranges before it. The window
    here holds one row per range, never one per change.
    """
    w2 = Window.partitionBy("tenant_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(
        "tenant_id", *[F.col(f"D_{c}") for c in COUNTERS],
        *[(F.coalesce(F.sum(f"D_{c}").over(w2), F.lit(0)) + F.col(f"m_{c}")).alias(f"g_{c}") for c in COUNTERS])
    totals = carried.groupBy("tenant_id").agg(
        *[F.sum(f"D_{c}").alias(f"D_{c}") for c in COUNTERS], *[F.min(f"g_{c}").alias(f"g_{c}") for c in COUNTERS])
    if stored is None:
        start = {c: F.lit(0) for c in COUNTERS}
    else:
        totals = totals.join(stored.select("tenant_id", *COUNTERS), "tenant_id", "full")
        start = {c: F.coalesce(c, F.lit(0)) for c in COUNTERS}
    # Where no step floors a counter, there is no lowest sum below 0 to make up for.
    lowest = {c: F.when(F.col(f"g_{c}").isNotNull(), F.least(F.lit(0), start[c] + F.col(f"g_{c}"))).otherwise(0) for c in COUNTERS}
    return totals.select("tenant_id", *[
        (start[c] + F.coalesce(f"D_{c}", F.lit(0)) - lowest[c]).cast("long").alias(c) for c in COUNTERS])


def summary_from_changes(changes: DataFrame, chunk: int | None = None) -> DataFrame:
    """Per-tenant project and task counters maintained as the database triggers do.

    A tenant gets its row at its first insert; earlier updates and deletes of
    that tenant change nothing. Deletes floor counters at 0, status changes do
    not, so a plain sum is wrong once a counter drifts below 0.

    The running sums are a two-level scan so no tenant's whole history sorts
    on one task: changes are cut into ``seq`` ranges ``chunk`` wide (by
    default sized from the data to hold about 65,000 changes each); each
    (tenant, range) computes its own sums and minimum (``range_sums``), and a
    second window over the ranges of each tenant carries the offsets across
    ranges (``combine_ranges``). Replayed deliveries (same change_id) count
    once; the first insert per tenant is unaffected by them.
    """
    width = chunk if chunk is not None else range_width(changes)
    return combine_ranges(range_sums(changes, first_inserts(changes), width))


def resume_summary(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored counters carried forward with the changes that came since.

    ``stored`` has tenant_id, the counters and applied_seq, up to which changes
    are in them; the greatest one holds for all tenants. Later changes apply by
    the rules of ``summary_from_changes``, from the stored counters on; a tenant
    without any gets its row at its first insert. Returns the new rows with
    changes_applied and applied_seq, so that a run with the same changes counts
    nothing twice. Without stored rows, everything is counted.
    """
    position = stored.agg(F.max("applied_seq")).first()[0]
    new = changes if position is None else changes.filter(F.col("seq") > position)
    last = new.agg(F.max("seq")).first()[0]
    # A stored tenant has its row from the start, any other one from its first insert on.
    firsts = first_inserts(new).join(stored.select("tenant_id"), "tenant_id", "left_anti").unionByName(
        stored.select("tenant_id", F.lit(-(1 << 63)).cast("long").alias("first_seq")))
    applied = (new.join(firsts, "tenant_id").filter("seq >= first_seq").select("tenant_id", "change_id").distinct()
               .groupBy("tenant_id").agg(F.count("*").alias("changes_applied")))
    return (combine_ranges(range_sums(new, firsts, range_width(new)), stored).join(applied, "tenant_id", "left")
            .withColumn("changes_applied", F.coalesce("changes_applied", F.lit(0)))
            .withColumn("applied_seq", F.lit(position if last is None else last).cast("long")))


def audit_from_changes(changes: DataFrame) -> DataFrame:
    """Activity-log rows: creations of projects and tasks, task completions.

    A project's actor is the change's actor, a task creation's actor its
    assigner, a completion's actor its assignee. Deletes and other updates
    are not logged.
    """
    ch = distinct_changes(changes)
    ent, op = F.col("entity"), F.col("op")
    completes = ((ent == "task") & (op == "update") & (F.col("after.status") == "completed")
                 & ~F.col("before.status").eqNullSafe(F.lit("completed")))
    rows = ch.select(
        "change_id", "tenant_id",
        F.when(op == "insert", F.lit("CREATE")).when(completes, F.lit("COMPLETE")).alias("action"),
        ent.alias("entity_type"),
        F.when(ent == "project", F.col("after.project_id")).otherwise(F.col("after.task_id")).alias("entity_id"),
        F.when(ent == "project", F.col("actor_id")).when(op == "insert", F.col("after.assigned_by"))
        .otherwise(F.col("after.assigned_to")).alias("actor_id"),
        F.col("ts").alias("created_at"),
        (((op == "insert") & ent.isin("project", "task")) | completes).alias("_keep"))
    return rows.filter("_keep").drop("_keep")


AUDIT_FROM_CHANGES_SQL = """
WITH ch AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY change_id ORDER BY seq) AS rn FROM changes)
            WHERE rn = 1)
SELECT change_id, tenant_id,
       CASE WHEN op = 'insert' THEN 'CREATE' ELSE 'COMPLETE' END AS action,
       entity AS entity_type,
       CASE WHEN entity = 'project' THEN after.project_id ELSE after.task_id END AS entity_id,
       CASE WHEN entity = 'project' THEN actor_id WHEN op = 'insert' THEN after.assigned_by
            ELSE after.assigned_to END AS actor_id,
       ts AS created_at
FROM ch
WHERE (op = 'insert' AND entity IN ('project', 'task'))
   OR (entity = 'task' AND op = 'update' AND after.status = 'completed'
       AND before.status IS DISTINCT FROM 'completed')
"""


#: How the message of each kind of notification starts; the name of the task or project follows.
MESSAGE_STARTS = {
    "new_project": "New project for your team", "task_assigned": "New task for you",
    "new_task": "Task handed to you", "task_completed": "Task finished in your team",
}


def notification_message(kind: str, name: Column) -> Column:
    """The message of a notification about a task or project."""
    return F.concat(F.lit(f"{MESSAGE_STARTS[kind]}: "), name)


def notifications_from_changes(t, changes: DataFrame) -> DataFrame:
    """Notifications the service sends for project and task changes.

    new_project to the manager of the project's team; task_assigned to the
    assignee of a new task; new_task to the new assignee when an update
    changes the assignee; task_completed to the manager of the assignee's own
    team (lowest team_id) when a task becomes completed. No recipient, no row.
    Payloads are JSON objects with numeric ids.
    """
    ch = distinct_changes(changes)
    ent, op = F.col("entity"), F.col("op")
    a = "after"
    teams = t.teams.select("team_id", "manager_id", "team_name")

    new_project = (ch.filter((ent == "project") & (op == "insert") & F.col(f"{a}.team_id").isNotNull())
                   .join(teams, F.col(f"{a}.team_id") == F.col("team_id"))
                   .select("change_id", F.col("manager_id").alias("user_id"), F.lit("new_project").alias("type"),
                           notification_message("new_project", F.col(f"{a}.name")).alias("message"),
                           F.to_json(F.struct(F.col(f"{a}.project_id").alias("project_id"))).alias("data"),
                           F.col("ts").alias("created_at")))
    assigned = (ch.filter((ent == "task") & (op == "insert") & F.col(f"{a}.assigned_to").isNotNull())
                .select("change_id", F.col(f"{a}.assigned_to").alias("user_id"), F.lit("task_assigned").alias("type"),
                        notification_message("task_assigned", F.col(f"{a}.name")).alias("message"),
                        F.to_json(F.struct(F.col(f"{a}.task_id").alias("task_id"),
                                           F.col(f"{a}.project_id").alias("project_id"))).alias("data"),
                        F.col("ts").alias("created_at")))
    reassigned = (ch.filter((ent == "task") & (op == "update") & F.col(f"{a}.assigned_to").isNotNull()
                            & ~F.col(f"{a}.assigned_to").eqNullSafe(F.col("before.assigned_to")))
                  .select("change_id", F.col(f"{a}.assigned_to").alias("user_id"), F.lit("new_task").alias("type"),
                          notification_message("new_task", F.col(f"{a}.name")).alias("message"),
                          F.to_json(F.struct(F.col(f"{a}.task_id").alias("task_id"))).alias("data"),
                          F.col("ts").alias("created_at")))
    own_team = t.team_members.groupBy("employee_id").agg(F.min("team_id").alias("team_id"))
    completed = (ch.filter((ent == "task") & (op == "update") & (F.col(f"{a}.status") == "completed")
                           & ~F.col("before.status").eqNullSafe(F.lit("completed"))
                           & F.col(f"{a}.assigned_to").isNotNull())
                 .withColumn("employee_id", F.col(f"{a}.assigned_to"))
                 .join(own_team, "employee_id").join(teams, "team_id")
                 .select("change_id", F.col("manager_id").alias("user_id"), F.lit("task_completed").alias("type"),
                         notification_message("task_completed", F.col(f"{a}.name")).alias("message"),
                         F.to_json(F.struct(F.col(f"{a}.task_id").alias("task_id"))).alias("data"),
                         F.col("ts").alias("created_at")))
    title = F.col("type")
    for kind, text in NOTIFICATION_TITLES.items():
        title = F.when(F.col("type") == kind, F.lit(text)).otherwise(title)
    return (new_project.unionByName(assigned).unionByName(reassigned).unionByName(completed)
            .filter(F.col("user_id").isNotNull())
            .select("change_id", "user_id", "type", title.alias("title"), "message", "data", "created_at"))


NOTIFICATIONS_FROM_CHANGES_SQL = """
WITH ch AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY change_id ORDER BY seq) AS rn FROM changes)
            WHERE rn = 1),
own AS (SELECT employee_id, MIN(team_id) AS team_id FROM team_members GROUP BY employee_id)
SELECT change_id, tm.manager_id AS user_id, 'new_project' AS type, 'New Project Created' AS title,
       'New project for your team: ' || after.name AS message,
       '{{"project_id":' || after.project_id || '}}' AS data, ts AS created_at
FROM ch JOIN teams tm ON tm.team_id = after.team_id
WHERE entity = 'project' AND op = 'insert' AND after.team_id IS NOT NULL AND tm.manager_id IS NOT NULL
UNION ALL
SELECT change_id, after.assigned_to, 'task_assigned', 'New Task Assigned',
       'New task for you: ' || after.name,
       '{{"task_id":' || after.task_id || ',"project_id":' || after.project_id || '}}', ts
FROM ch WHERE entity = 'task' AND op = 'insert' AND after.assigned_to IS NOT NULL
UNION ALL
SELECT change_id, after.assigned_to, 'new_task', 'Task Assigned to You',
       'Task handed to you: ' || after.name, '{{"task_id":' || after.task_id || '}}', ts
FROM ch WHERE entity = 'task' AND op = 'update' AND after.assigned_to IS NOT NULL
  AND after.assigned_to IS DISTINCT FROM before.assigned_to
UNION ALL
SELECT ch.change_id, tm.manager_id, 'task_completed', 'Task Completed',
       'Task finished in your team: ' || ch.after.name,
       '{{"task_id":' || ch.after.task_id || '}}', ch.ts
FROM ch JOIN own ON own.employee_id = ch.after.assigned_to JOIN teams tm ON tm.team_id = own.team_id
WHERE ch.entity = 'task' AND ch.op = 'update' AND ch.after.status = 'completed'
  AND ch.before.status IS DISTINCT FROM 'completed' AND ch.after.assigned_to IS NOT NULL AND tm.manager_id IS NOT NULL
"""


def notification_rows(notes: DataFrame, first_id: int) -> DataFrame:
    """Derived notifications in the stored table's shape, unread, with fresh ids."""
    keyed = notes.withColumn("_k", F.col("change_id") * 4 + F.when(F.col("type") == "new_project", 0)
                             .when(F.col("type") == "task_assigned", 1).when(F.col("type") == "new_task", 2)
                             .otherwise(3))
    return (assign_ids(keyed, "_k", first_id, "id")
            .select("id", "user_id", "type", "title", "message", "data", F.lit(False).alias("is_read"), "created_at"))


FEED_IMAGE = ("struct<project_id:bigint,task_id:bigint,team_id:bigint,name:string,status:string,"
              "assigned_by:bigint,assigned_to:bigint>")


def feed_rows(t, partial: DataFrame, order_key: str, ts) -> DataFrame:
    """Complete change rows (entity, op, tenant_id, actor_id, before, after)
    for appending to the feed: fresh change ids and seq values after the
    stored ones, in ``order_key`` order, stamped with ``ts``, a time or a column."""
    first_id, first_seq = fresh_id(t, "changes", "change_id"), next_id(t.changes, "seq")
    numbered = assign_ids(partial, order_key, first_id, "change_id")
    stamp = F.lit(ts).cast("timestamp")
    return numbered.select(
        "change_id", (F.col("change_id") - F.lit(first_id) + F.lit(first_seq)).alias("seq"), stamp.alias("ts"),
        stamp.alias("arrived_at"), "entity", "op", "tenant_id", F.col("actor_id").cast("bigint").alias("actor_id"),
        F.col("before").cast(FEED_IMAGE).alias("before"), F.col("after").cast(FEED_IMAGE).alias("after"))


def delete_projects_cascade(t, requests: DataFrame) -> dict[str, DataFrame]:
    """Delete requested projects of the requester's tenant and their tasks.

    ``requests`` has (seq, tenant_id, project_id); a request for a project of
    another tenant deletes nothing. Returns ``deleted`` (entity, id,
    tenant_id, status), the surviving ``projects`` and ``tasks``, and the
    delete ``changes`` to append to the feed. The cascade is a semi-join down
    the foreign key and an anti-join to remove.
    """
    doomed = (t.projects.join(requests.select("project_id", "tenant_id").distinct(), ["project_id", "tenant_id"],
                              "left_semi"))
    doomed_ids = doomed.select("project_id", "tenant_id")
    tasks_gone = t.tasks.join(doomed_ids, "project_id")
    deleted = (doomed.select(F.lit("project").alias("entity"), F.col("project_id").alias("id"), "tenant_id", "status")
               .unionByName(tasks_gone.select(F.lit("task").alias("entity"), F.col("task_id").alias("id"),
                                              "tenant_id", "status")))
    projects = t.projects.join(doomed_ids.select("project_id"), "project_id", "left_anti")
    tasks = t.tasks.join(doomed_ids.select("project_id"), "project_id", "left_anti")
    image = ("struct<project_id:bigint,task_id:bigint,team_id:bigint,name:string,status:string,"
             "assigned_by:bigint,assigned_to:bigint>")
    project_changes = doomed.select(
        F.lit("project").alias("entity"), "tenant_id",
        F.struct(F.col("project_id"), F.lit(None).cast("bigint").alias("task_id"), "team_id", "name", "status",
                 F.lit(None).cast("bigint").alias("assigned_by"),
                 F.lit(None).cast("bigint").alias("assigned_to")).cast(image).alias("before"))
    task_changes = tasks_gone.select(
        F.lit("task").alias("entity"), "tenant_id",
        F.struct("project_id", "task_id", F.lit(None).cast("bigint").alias("team_id"), "name", "status",
                 "assigned_by", "assigned_to").cast(image).alias("before"))
    changes = (task_changes.unionByName(project_changes)
               .select("entity", F.lit("delete").alias("op"), "tenant_id", F.lit(None).cast("bigint").alias("actor_id"),
                       "before", F.lit(None).cast(image).alias("after"),
                       (F.coalesce(F.col("before.task_id"), F.col("before.project_id")) * 2
                        + F.when(F.col("entity") == "project", 1).otherwise(0)).alias("_order")))
    return {"deleted": deleted, "projects": projects, "tasks": tasks, "changes": changes}


def delete_teams(t, requests: DataFrame) -> DataFrame:
    """Decide requests (seq, tenant_id, team_id) to delete teams.

    Reason not_found: the tenant has no such team, or an earlier request has
    deleted it. Accepted rows count what goes with the team: members, messages,
    receipts and hides of these, and projects_released, which stay without one.
    """
    stored = t.teams.select("team_id", "tenant_id", F.lit(True).alias("_found"))
    first = Window.partitionBy("team_id", "tenant_id").orderBy("seq")
    found = requests.join(stored, ["team_id", "tenant_id"], "left").withColumn("_found", F.col("_found") & (F.row_number().over(first) == 1))

    def per_team(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("team_id").agg(F.count("*").alias(name))

    # Receipts and hides are counted per message first, so that only one row per message meets the messages.
    of_message = lambda df, name: df.groupBy("message_id").agg(F.count("*").alias(name))
    messages = (t.team_messages.select("message_id", "team_id")
                .join(of_message(t.team_message_reads, "receipts"), "message_id", "left")
                .join(of_message(t.team_message_deletions, "hides"), "message_id", "left")
                .groupBy("team_id").agg(F.count("*").alias("messages"), F.sum("receipts").alias("receipts"), F.sum("hides").alias("hides")))
    counts = ["members", "messages", "receipts", "hides", "projects_released"]
    out = (found.join(per_team(t.team_members, "members"), "team_id", "left").join(messages, "team_id", "left")
           .join(per_team(t.projects.filter("team_id is not null"), "projects_released"), "team_id", "left"))
    return out.select("seq", "tenant_id", "team_id", F.when(F.col("_found"), None).otherwise("not_found").alias("reason"),
                      *(F.when(F.col("_found"), F.coalesce(name, F.lit(0))).alias(name) for name in counts))


def tables_after_team_deletes(t, outcomes: DataFrame) -> dict[str, DataFrame]:
    """The six tables without the deleted teams.

    Memberships and chat go with a team, including receipts and hides of its
    messages. Replies elsewhere lose their pointer to them, and its projects
    stay, with no team.
    """
    ids = outcomes.filter(F.col("reason").isNull()).select("team_id").distinct()
    lost = t.team_messages.join(ids, "team_id", "left_semi").select("message_id")

    return {
        "teams": t.teams.join(ids, "team_id", "left_anti"), "team_members": t.team_members.join(ids, "team_id", "left_anti"),
        "team_messages": clear_references(t.team_messages.join(ids, "team_id", "left_anti").select(*t.team_messages.columns), "reply_to_id", lost),
        "team_message_reads": t.team_message_reads.join(lost, "message_id", "left_anti"),
        "team_message_deletions": t.team_message_deletions.join(lost, "message_id", "left_anti"),
        "projects": clear_references(t.projects, "team_id", ids),
    }


def delete_tasks(t, requests: DataFrame) -> DataFrame:
    """Decide requests (seq, actor_id, task_id) to delete tasks: (seq, task_id, tenant_id, actor_id, reason).

    Only its assigner finds a task to delete; for anyone else, and after an
    earlier request has deleted it, the reason is not_found. The tenant is that
    of the task's project.
    """
    context = t.tasks.select("task_id", "project_id", "assigned_by").join(t.projects.select("project_id", "tenant_id"), "project_id", "left")
    found = requests.select("seq", "actor_id", "task_id").join(context, "task_id", "left").withColumn(
        "_own", F.coalesce(F.col("assigned_by") == F.col("actor_id"), F.lit(False)))
    first = Window.partitionBy("task_id", "_own").orderBy("seq")
    deleted = F.col("_own") & (F.row_number().over(first) == 1)
    return found.select("seq", "task_id", "tenant_id", "actor_id", F.when(~deleted, "not_found").alias("reason"))


def tasks_after_deletes(t, outcomes: DataFrame) -> DataFrame:
    """tasks without the deleted ones."""
    return t.tasks.join(outcomes.filter(F.col("reason").isNull()).select("task_id"), "task_id", "left_anti").select(*t.tasks.columns)


def task_delete_changes(t, outcomes: DataFrame) -> DataFrame:
    """One delete change per deleted task, without ids, in the order of the requests."""
    gone = t.tasks.join(outcomes.filter(F.col("reason").isNull()).select("seq", "task_id", "tenant_id", "actor_id"), "task_id")
    return gone.select(
        F.lit("task").alias("entity"), F.lit("delete").alias("op"), "tenant_id", "actor_id",
        F.struct("project_id", "task_id", F.lit(None).cast("bigint").alias("team_id"), "name", "status",
                 "assigned_by", "assigned_to").cast(FEED_IMAGE).alias("before"),
        F.lit(None).cast(FEED_IMAGE).alias("after"), F.col("seq").alias("_order"))


SUMMARY_FROM_CHANGES_SQL = """
WITH ch AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY change_id ORDER BY seq) AS rn FROM changes)
            WHERE rn = 1),
firsts AS (SELECT tenant_id, MIN(seq) AS first_seq FROM ch WHERE op = 'insert' GROUP BY tenant_id),
d AS (
  SELECT ch.tenant_id, ch.seq,
       (CASE WHEN entity = 'project' AND op = 'insert' THEN 1 WHEN entity = 'project' AND op = 'delete' THEN -1
             ELSE 0 END) AS d_total_projects,
       (CASE WHEN entity = 'project' AND op = 'insert' AND after.status = 'active' THEN 1
             WHEN entity = 'project' AND op = 'delete' AND before.status = 'active' THEN -1 ELSE 0 END)
         AS d_active_projects,
       (CASE WHEN entity = 'task' AND op = 'insert' THEN 1 WHEN entity = 'task' AND op = 'delete' THEN -1
             ELSE 0 END) AS d_total_tasks,
       (CASE WHEN entity = 'task' AND op = 'insert' AND after.status = 'completed' THEN 1 ELSE 0 END)
         - (CASE WHEN entity = 'task' AND op = 'delete' AND before.status = 'completed' THEN 1 ELSE 0 END)
         + (CASE WHEN entity = 'task' AND op = 'update' AND before.status IS DISTINCT FROM after.status
                      AND after.status = 'completed' THEN 1 ELSE 0 END)
         - (CASE WHEN entity = 'task' AND op = 'update' AND before.status IS DISTINCT FROM after.status
                      AND before.status = 'completed' THEN 1 ELSE 0 END) AS d_completed_tasks,
       (CASE WHEN entity = 'task' AND op = 'insert' AND after.status = 'pending' THEN 1 ELSE 0 END)
         - (CASE WHEN entity = 'task' AND op = 'delete' AND before.status = 'pending' THEN 1 ELSE 0 END)
         + (CASE WHEN entity = 'task' AND op = 'update' AND before.status IS DISTINCT FROM after.status
                      AND after.status = 'pending' THEN 1 ELSE 0 END)
         - (CASE WHEN entity = 'task' AND op = 'update' AND before.status IS DISTINCT FROM after.status
                      AND before.status = 'pending' THEN 1 ELSE 0 END) AS d_pending_tasks,
       (CASE WHEN entity = 'task' AND op = 'insert' AND after.status = 'in_progress' THEN 1 ELSE 0 END)
         - (CASE WHEN entity = 'task' AND op = 'delete' AND before.status = 'in_progress' THEN 1 ELSE 0 END)
         + (CASE WHEN entity = 'task' AND op = 'update' AND before.status IS DISTINCT FROM after.status
                      AND after.status = 'in_progress' THEN 1 ELSE 0 END)
         - (CASE WHEN entity = 'task' AND op = 'update' AND before.status IS DISTINCT FROM after.status
                      AND before.status = 'in_progress' THEN 1 ELSE 0 END) AS d_inprogress_tasks,
       entity = 'project' AND op = 'delete' AS f_project,
       entity = 'task' AND op = 'delete' AS f_task
  FROM ch JOIN firsts USING (tenant_id) WHERE ch.seq >= firsts.first_seq),
s AS (
  SELECT d.*,
         SUM(d_total_projects) OVER w AS s_total_projects,
         SUM(d_active_projects) OVER w AS s_active_projects,
         SUM(d_total_tasks) OVER w AS s_total_tasks,
         SUM(d_completed_tasks) OVER w AS s_completed_tasks,
         SUM(d_pending_tasks) OVER w AS s_pending_tasks,
         SUM(d_inprogress_tasks) OVER w AS s_inprogress_tasks
  FROM d WINDOW w AS (PARTITION BY tenant_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT tenant_id,
       CAST(SUM(d_total_projects) - LEAST(0, COALESCE(MIN(CASE WHEN f_project THEN s_total_projects END), 0)) AS BIGINT) AS total_projects,
       CAST(SUM(d_active_projects) - LEAST(0, COALESCE(MIN(CASE WHEN f_project THEN s_active_projects END), 0)) AS BIGINT) AS active_projects,
       CAST(SUM(d_total_tasks) - LEAST(0, COALESCE(MIN(CASE WHEN f_task THEN s_total_tasks END), 0)) AS BIGINT) AS total_tasks,
       CAST(SUM(d_completed_tasks) - LEAST(0, COALESCE(MIN(CASE WHEN f_task THEN s_completed_tasks END), 0)) AS BIGINT) AS completed_tasks,
       CAST(SUM(d_pending_tasks) - LEAST(0, COALESCE(MIN(CASE WHEN f_task THEN s_pending_tasks END), 0)) AS BIGINT) AS pending_tasks,
       CAST(SUM(d_inprogress_tasks) - LEAST(0, COALESCE(MIN(CASE WHEN f_task THEN s_inprogress_tasks END), 0)) AS BIGINT) AS inprogress_tasks
FROM s GROUP BY tenant_id
"""


def task_status_times(changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Hours that each task spent in each status, and how often it entered it.

    A task has a status from the change that gave it until its next change, or
    ``as_of``. Deleting a task, or a NULL status, leaves it without one.
    """
    task = F.coalesce("after.task_id", "before.task_id")
    along = Window.partitionBy("task_id").orderBy("seq", "change_id")
    steps = (
        distinct_changes(changes).filter((F.col("entity") == "task") & (F.col("ts") < F.lit(as_of)))
        .select("change_id", "seq", "ts", task.alias("task_id"), F.when(F.col("op") != "delete", F.col("after.status")).alias("status"))
        .filter("task_id is not null")
        .withColumn("until", F.coalesce(F.lead("ts").over(along), F.lit(as_of)))
        .withColumn("entered", ~F.col("status").eqNullSafe(F.lag("status").over(along))))
    hours = (F.unix_micros("until") - F.unix_micros("ts")) / 3_600_000_000
    return (steps.filter("status is not null").groupBy("task_id", "status")
            .agg(F.count_if("entered").alias("entries"), F.sum(hours).alias("hours")))


TASK_STATUS_TIMES_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_id) change_id, seq, ts, COALESCE(after.task_id, before.task_id) AS task_id,
                   CASE WHEN op <> 'delete' THEN after.status END AS status
            FROM changes WHERE entity = 'task' AND ts < TIMESTAMPTZ '{as_of}'),
steps AS (SELECT *, COALESCE(LEAD(ts) OVER w, TIMESTAMPTZ '{as_of}') AS until, LAG(status) OVER w AS before_it
          FROM ch WHERE task_id IS NOT NULL WINDOW w AS (PARTITION BY task_id ORDER BY seq, change_id))
SELECT task_id, status, COUNT(*) FILTER (status IS DISTINCT FROM before_it) AS entries,
       SUM(epoch_us(until) - epoch_us(ts)) / 3600000000.0 AS hours
FROM steps WHERE status IS NOT NULL GROUP BY task_id, status
"""
