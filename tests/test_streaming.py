"""Streams equal their batch twins across restarts, replays and late rows."""

# Names, e-mail addresses, phone numbers and messages in this module are made up for the test.

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import tables, ts
from worklens.plans import changes
from worklens.streaming import feeds, state

IMAGE = ("struct<project_id:bigint,task_id:bigint,team_id:bigint,name:string,status:string,"
         "assigned_by:bigint,assigned_to:bigint>")
FEED = (f"change_id long, seq long, ts timestamp, arrived_at timestamp, entity string, op string, "
        f"tenant_id long, actor_id long, before {IMAGE}, after {IMAGE}")


def img(pid, tid=None, status="pending", to=None):
    return (pid, tid, None, "n", status, 3, to)


def test_summary_stream_with_restart_replay_and_late_change(spark, scratch):
    first = [(1, 1, ts(2024, 1, 1), ts(2024, 1, 1), "task", "insert", 1, 3, None, img(1, 10)),
             (3, 3, ts(2024, 1, 3), ts(2024, 1, 3), "task", "delete", 1, 3, img(1, 10, "completed"), None)]
    # Arrives later than change 3 but applies before it; change 1 is delivered again.
    second = [(2, 2, ts(2024, 1, 2), ts(2024, 1, 5), "task", "update", 1, 3, img(1, 10), img(1, 10, "completed")),
              (1, 1, ts(2024, 1, 1), ts(2024, 1, 6), "task", "insert", 1, 3, None, img(1, 10)),
              (4, 4, ts(2024, 1, 4), ts(2024, 1, 6), "project", "insert", 2, 3, None, img(7, status="active"))]
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    spark.createDataFrame(first, FEED).write.mode("append").parquet(landing)
    feeds.stream_summary(spark, landing, state)
    spark.createDataFrame(second, FEED).write.mode("append").parquet(landing)
    got = feeds.stream_summary(spark, landing, state)
    want = changes.summary_from_changes(spark.createDataFrame(first + second, FEED))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    again = feeds.stream_summary(spark, landing, state)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))


def test_activity_stream_exactly_once(spark, scratch):
    rows = [(1, 1, ts(2024, 1, 1), ts(2024, 1, 1), "task", "insert", 1, 3, None, img(1, 10, to=5)),
            (2, 2, ts(2024, 1, 2), ts(2024, 1, 2), "task", "update", 1, 3, img(1, 10, to=5), img(1, 10, "completed", 5))]
    t = tables(spark, teams=("team_id long, tenant_id long, team_name string, manager_id long", [(7, 1, "A", 9)]),
               team_members=("team_id long, employee_id long", [(7, 5)]))
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    spark.createDataFrame(rows[:1], FEED).write.mode("append").parquet(landing)
    feeds.stream_activity(spark, landing, state, t)
    spark.createDataFrame(rows, FEED).write.mode("append").parquet(landing)
    out = feeds.stream_activity(spark, landing, state, t)
    assert sorted(r["change_id"] for r in out["audit"].collect()) == [1, 2]
    assert sorted((r["change_id"], r["type"]) for r in out["notifications"].collect()) == [
        (1, "task_assigned"), (2, "task_completed")]


def test_attendance_stream_closes_days(spark, scratch):
    punches = [(1, 5, dt.datetime(2024, 12, 1, 9), 1, "check_in"),
               (1, 5, dt.datetime(2024, 12, 1, 17), 2, "check_out"),
               (1, 5, dt.datetime(2024, 12, 2, 9), 3, "check_in"),
               (1, 6, dt.datetime(2024, 12, 2, 10), 4, "check_out"),
               (1, 5, dt.datetime(2024, 12, 3, 9), 5, "check_in")]
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    spark.createDataFrame(punches, feeds.PUNCH_SCHEMA).write.mode("append").parquet(landing)
    out = {(r["user_id"], r["date"]): r for r in feeds.stream_attendance(spark, landing, state).collect()}
    assert set(out) == {(5, dt.date(2024, 12, 1)), (5, dt.date(2024, 12, 2)), (5, dt.date(2024, 12, 3))}
    assert out[(5, dt.date(2024, 12, 1))]["clock_out"] == dt.datetime(2024, 12, 1, 17)
    assert out[(5, dt.date(2024, 12, 2))]["clock_out"] == dt.datetime(2024, 12, 2, 23, 59, 59)
    assert out[(5, dt.date(2024, 12, 3))]["status"] == "present"
    emitted = spark.read.parquet(os.path.join(state, "attendance"))
    assert emitted.filter(F.col("date") == dt.date(2024, 12, 3)).count() == 0


def test_summary_stream_random_arrivals_small_ranges(spark, scratch):
    import random

    from test_change_feed import random_feed
    rng = random.Random(7)
    rows = random_feed(rng, 80)
    rng.shuffle(rows)
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    got = None
    for i in range(0, len(rows), 25):
        spark.createDataFrame(rows[i:i + 25], FEED).write.mode("append").parquet(landing)
        got = feeds.stream_summary(spark, landing, state, chunk=5)
    want = changes.summary_from_changes(spark.createDataFrame(rows, FEED), chunk=5)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_batches_are_covered_by_few_blocks():
    for batches in range(600):
        size, at = state.MERGED, 0
        for level, number in state.covering_blocks(batches):
            assert number * size**level == at
            at += size**level
        assert at == batches and len(state.covering_blocks(batches)) <= 4 * (size - 1)


def test_many_small_batches_with_a_restart(spark, scratch, monkeypatch):
    import random

    from test_change_feed import random_feed
    monkeypatch.setattr(state, "MERGED", 2)
    rows = random_feed(random.Random(3), 90)
    random.Random(4).shuffle(rows)
    landing, kept = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    for part in (rows[:50], rows[40:]):
        for i in range(0, len(part), 10):
            spark.createDataFrame(part[i:i + 10], FEED).coalesce(1).write.mode("append").parquet(landing)
        got = feeds.stream_summary(spark, landing, kept, max_files=1, chunk=7)
    want = changes.summary_from_changes(spark.createDataFrame(rows, FEED), chunk=7)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    # Ten batches lie in one block of eight and one of two.
    assert len({x.rsplit("/", 1)[0] for x in feeds.State(f"{kept}/firsts", got.schema).before(spark, 10).inputFiles()}) <= 2
