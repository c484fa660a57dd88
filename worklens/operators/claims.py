"""Batch admission of requests that claim unique keys under a per-tenant quota.

An interactive service applies requests one at a time: each sees the rows
accepted before it. Two rules interact: a quota (a tenant may hold only so
many rows) and a unique claim (an e-mail, a team slot). A request is
rejected for quota when the accepted requests before it have used the
tenant's remaining room, else for the claim when the key is stored or an
earlier *accepted* request took it.

Whether an earlier request was accepted depends on its own tenant's quota,
which depends on its earlier claims, so the serial result is a fixpoint.
``resolve_claims`` reaches it exactly with a few distributed rounds: guess
which requests are blocked by an earlier claim, admit the first requests of
each tenant within its room (a top-k bounded by the largest room, so a large
tenant never sorts on one task), recompute the blocks from the admitted set,
and repeat until nothing changes. Each round fixes at least the earliest
wrong decision, so the loop ends; in practice after one or two rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators.topk import top_k


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result so loops do not grow their plan.

    Uses the reliable checkpoint in the session's checkpoint folder; without
    one the frame is returned as is.
    """
    spark: SparkSession = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def resolve_claims(requests: DataFrame, room: DataFrame, claim_reason: str, quota_reason: str = "quota") -> DataFrame:
    """Admit requests in ``seq`` order under claims and quotas.

    ``requests`` has ``seq`` (unique), ``tenant_id``, ``pre_reason`` (a
    rejection decided before the quota check, or NULL), ``claim`` (the key
    claimed, NULL for none) and ``stored_conflict`` (the key is already held
    by a stored row). ``room`` has (tenant_id, room): how many more rows the
    tenant may accept, NULL or absent for no limit.

    Returns (seq, reason): NULL when accepted, else ``pre_reason``,
    ``quota_reason`` or ``claim_reason`` in that order of precedence.
    """
    reqs = (requests.select("seq", "tenant_id", "pre_reason", "claim", "stored_conflict")
            .join(room.select("tenant_id", F.when(F.col("room").isNotNull(), F.greatest(F.col("room"), F.lit(0)))
                              .alias("room")), "tenant_id", "left"))
    reqs = cut_lineage(reqs)
    live = reqs.filter(F.col("pre_reason").isNull())
    top_room = live.agg(F.max("room").alias("m")).first()["m"]
    claimable = live.filter(F.col("claim").isNotNull() & ~F.coalesce(F.col("stored_conflict"), F.lit(False)))

    def blocks(admitted: DataFrame) -> DataFrame:
        first = admitted.filter(F.col("claim").isNotNull()).groupBy("claim").agg(F.min("seq").alias("_first"))
        return (claimable.join(first, "claim").filter(F.col("seq") > F.col("_first")).select("seq")
                .withColumn("_blocked", F.lit(True)))

    contested = claimable.groupBy("claim").agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
    settled = contested.limit(1).count() == 0
    if settled:
        blocked = reqs.sparkSession.createDataFrame([], "seq long, _blocked boolean")
    else:
        blocked = cut_lineage(blocks(claimable))
    while True:
        free = (live.join(blocked, "seq", "left")
                .filter(F.col("_blocked").isNull() & ~F.coalesce(F.col("stored_conflict"), F.lit(False))))
        unlimited = free.filter(F.col("room").isNull())
        limited = free.filter(F.col("room").isNotNull())
        if top_room:
            ranked = top_k(limited, ["tenant_id"], [F.col("seq").asc()], int(top_room), rank_col="_rank")
            admitted_limited = ranked.filter(F.col("_rank") <= F.col("room")).drop("_rank")
        else:
            admitted_limited = limited.limit(0)
        admitted = cut_lineage(unlimited.unionByName(admitted_limited))
        if settled:
            # No key is claimed twice, so no request can block another.
            break
        new_blocked = cut_lineage(blocks(admitted))
        changed = (new_blocked.join(blocked, "seq", "left_anti").count()
                   + blocked.join(new_blocked, "seq", "left_anti").count())
        blocked = new_blocked
        if changed == 0:
            break

    # Quota: a request is rejected once the tenant's room is used by admitted
    # requests before it. The room-th admitted seq marks that point.
    filled = (admitted.filter(F.col("room").isNotNull())
              .groupBy("tenant_id").agg(F.count("*").alias("_n"), F.max("seq").alias("_last"),
                                         F.first("room").alias("_room")))
    full_after = filled.select("tenant_id", F.when(F.col("_n") >= F.col("_room"), F.col("_last")).alias("_full_after"))
    zero_room = reqs.filter(F.col("room") == 0).select("tenant_id").distinct().withColumn("_zero", F.lit(True))
    out = (reqs.join(full_after, "tenant_id", "left").join(zero_room, "tenant_id", "left")
           .join(blocked, "seq", "left"))
    over_quota = F.col("_zero").isNotNull() | (F.col("_full_after").isNotNull() & (F.col("seq") > F.col("_full_after")))
    conflict = F.coalesce(F.col("stored_conflict"), F.lit(False)) | F.col("_blocked").isNotNull()
    reason = (F.when(F.col("pre_reason").isNotNull(), F.col("pre_reason"))
              .when(over_quota, F.lit(quota_reason))
              .when(conflict, F.lit(claim_reason)))
    return out.select("seq", reason.alias("reason"))
