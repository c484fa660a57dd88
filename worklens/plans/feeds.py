"""Ranked feeds: the newest or oldest k rows per user, team member or tenant.

All are ``row_number() <= k`` per key; Spark's partial WindowGroupLimit keeps
the shuffle to k rows per key per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import full_name
from worklens.operators.topk import top_k


def attendance_history(t, k: int = 7) -> DataFrame:
    """Per user, the last k attendance rows (rows, not calendar days)."""
    ranked = top_k(t.attendance, ["user_id"], [F.col("date").desc(), F.col("attendance_id").desc()], k)
    return ranked.select("user_id", "rank", "attendance_id", "date", "clock_in", "clock_out", "status")


ATTENDANCE_HISTORY_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, attendance_id, date, clock_in, clock_out, status FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY date DESC, attendance_id DESC) AS rank
  FROM attendance) WHERE rank <= 7
"""


def notification_feed(t, k: int = 50) -> DataFrame:
    """Per user, the k newest notifications, read or not."""
    ranked = top_k(t.notifications, ["user_id"], [F.col("created_at").desc(), F.col("id").desc()], k)
    return ranked.select("user_id", "rank", "id", "type", "title", "message", "is_read", "created_at")


NOTIFICATION_FEED_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, type, title, message, is_read, created_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS rank
  FROM notifications) WHERE rank <= 50
"""


def visible_messages(t, k: int = 50, hidden: DataFrame | None = None) -> DataFrame:
    """Per team member (``viewer_id``), the first k messages of their team they have not hidden, as stored.

    Messages are ordered oldest first (created_at, then message_id). No
    member's first k visible messages can lie beyond the team's first ``k + n``,
    where ``n`` is the number of messages they have hidden. So each member is
    paired with the first k, and only those who hid some with as many more;
    what others hid makes no difference. Then hidden messages are removed by an
    anti-join and the final k kept per member.
    """
    msgs = t.team_messages
    cut = k
    if hidden is not None:
        hiders = (hidden.select("message_id", F.col("user_id").alias("viewer_id")).distinct()
                  .join(msgs.select("message_id", "team_id"), "message_id").groupBy("team_id", "viewer_id").agg(F.count("*").alias("n")))
        cut = k + int(hiders.agg(F.max("n")).first()[0] or 0)
    order = [F.col("created_at").asc(), F.col("message_id").asc()]
    candidates = top_k(msgs, ["team_id"], order, cut, rank_col="_team_rank")
    members = t.team_members.select("team_id", F.col("employee_id").alias("viewer_id"))
    per_viewer = candidates.filter(F.col("_team_rank") <= k).join(members, "team_id")
    if hidden is not None:
        more = members.join(hiders, ["team_id", "viewer_id"]).select(
            "team_id", "viewer_id", F.explode(F.sequence(F.lit(k + 1), (F.col("n") + k).cast("int"))).alias("_team_rank"))
        per_viewer = per_viewer.unionByName(candidates.join(more, ["team_id", "_team_rank"]))
        per_viewer = per_viewer.join(
            hidden.select("message_id", F.col("user_id").alias("viewer_id")).distinct(),
            ["message_id", "viewer_id"], "left_anti")
    return top_k(per_viewer, ["team_id", "viewer_id"], order, k)


def chat_feed(t, k: int = 50, hidden: DataFrame | None = None) -> DataFrame:
    """``visible_messages`` with the names of their senders and the messages they reply to."""
    shown = F.when(F.coalesce(F.col("is_deleted"), F.lit(False)), F.lit(None).cast("string")).otherwise(F.col("message"))
    names = t.users.select("user_id", full_name().alias("_name"))
    parents = (t.team_messages.select(F.col("message_id").alias("_parent"), shown.alias("reply_to_message"), F.col("sender_id").alias("_parent_sender"))
               .join(names.select(F.col("user_id").alias("_parent_sender"), F.col("_name").alias("reply_to_name")), "_parent_sender", "left"))
    # Most messages reply to none. The second condition adds nothing for replies, but deals the others among
    # all partitions by their viewers, where a missing id alone would bring them together in one.
    replied = (F.col("reply_to_id") == F.col("_parent")) & (F.coalesce("reply_to_id", "viewer_id") == F.col("_parent"))
    return (visible_messages(t, k, hidden)
            .join(names.withColumnRenamed("user_id", "sender_id").withColumnRenamed("_name", "sender_name"),
                  "sender_id", "left")
            .join(parents, replied, "left")
            .select("team_id", "viewer_id", "rank", "message_id", "sender_id", "sender_name", shown.alias("message"),
                    "created_at", "reply_to_id", "reply_to_message", "reply_to_name"))


CHAT_FEED_SQL = """
WITH m AS (SELECT *, CASE WHEN COALESCE(is_deleted, FALSE) THEN NULL ELSE message END AS shown FROM team_messages),
     r AS (SELECT tm.team_id, tm.employee_id AS viewer_id, m.message_id, m.sender_id, m.shown, m.created_at,
                  m.reply_to_id,
                  ROW_NUMBER() OVER (PARTITION BY tm.team_id, tm.employee_id ORDER BY m.created_at, m.message_id) AS rank
           FROM team_members tm JOIN m ON m.team_id = tm.team_id)
SELECT r.team_id, r.viewer_id, CAST(r.rank AS INTEGER) AS rank, r.message_id, r.sender_id,
       s.first_name || ' ' || s.last_name AS sender_name, r.shown AS message, r.created_at, r.reply_to_id,
       p.shown AS reply_to_message, ps.first_name || ' ' || ps.last_name AS reply_to_name
FROM r LEFT JOIN users s ON s.user_id = r.sender_id
LEFT JOIN m p ON p.message_id = r.reply_to_id
LEFT JOIN users ps ON ps.user_id = p.sender_id
WHERE r.rank <= 50
"""
