"""Structured Streaming jobs over the change feed and attendance punches.

Each job reads a landing folder of Parquet files as a stream with the fixed
schema, processes whatever has arrived (``availableNow``), and keeps its
progress in a checkpoint, so it can be stopped and started at any time.

Sinks are written per micro-batch into a folder named by the batch id,
overwriting only that folder: a batch replayed after a failure replaces its
own output, so nothing is counted twice and nothing is lost. A job never
writes over a path it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from worklens.plans.attendance import fold_punches
from worklens.plans.changes import (
    COUNTERS, audit_from_changes, chunk_of, combine_ranges, first_inserts, notifications_from_changes, range_sums,
    range_width,
)
from worklens.sources.loader import Tables
from worklens.sources.schemas import schema_of
from worklens.streaming.state import State


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def _stream(spark: SparkSession, source: str, schema, max_files: int | None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _summary_schema():
    return StructType.fromDDL("tenant_id long, " + ", ".join(f"{c} long" for c in COUNTERS))


def _log(state: str) -> State:
    """All changes seen so far, by seq range."""
    return State(f"{state}/log", StructType([*schema_of("changes").fields, StructField("seq_range", LongType())]), partition_by="seq_range")


def _newest_sums(rows: DataFrame) -> DataFrame:
    """The sums of each tenant and range that its last batch wrote."""
    values = F.struct(*(name for name in rows.columns if name not in ("tenant_id", "_chunk")))
    return rows.groupBy("tenant_id", "_chunk").agg(F.max_by(values, "batch").alias("_last")).select("tenant_id", "_chunk", "_last.*")


def _sums_schema() -> StructType:
    return StructType([StructField("tenant_id", LongType()), StructField("_chunk", LongType()),
                       *[StructField(f"D_{c}", LongType()) for c in COUNTERS],
                       *[StructField(f"m_{c}", LongType()) for c in COUNTERS]])


def _range_width_state(state: str, chunk: int | None):
    """The seq range width of a stream: given, or sized from its first
    micro-batch and kept in ``state/config`` for every later run."""
    config_dir = f"{state}/config"
    known: list[int] = []

    def width_of(bs: SparkSession, batch: DataFrame) -> int:
        if known:
            return known[0]
        try:
            width = int(bs.read.parquet(config_dir).first()["width"])
        except Exception as err:  # the first batch writes it
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            width = chunk if chunk is not None else range_width(batch)
            bs.createDataFrame([(width,)], "width long").write.mode("overwrite").parquet(config_dir)
        known.append(width)
        return width

    return width_of


def _log_new_changes(bs: SparkSession, batch: DataFrame, log: State, batch_id: int, width: int) -> DataFrame:
    """Log the batch's changes not logged before and return them as written.

    A replayed delivery carries the same seq as the original, so only the log
    partitions of the seq ranges present in the batch are read to find them.
    """
    incoming = batch.dropDuplicates(["change_id"]).withColumn("seq_range", chunk_of("seq", width))
    ranges = [r["seq_range"] for r in incoming.select("seq_range").distinct().collect()]
    earlier = log.before(bs, batch_id).filter(F.col("seq_range").isin(ranges)).select("change_id")
    return log.write(incoming.join(earlier, "change_id", "left_anti").repartition("seq_range"), batch_id).drop("batch")


def stream_summary(spark: SparkSession, source: str, state: str, max_files: int | None = None,
                   chunk: int | None = None) -> DataFrame:
    """Keep the per-tenant counters current from a change-feed landing folder.

    The counters are kept as partial sums per (tenant, seq range), the same
    pieces ``summary_from_changes`` combines. Per micro-batch:

    1. changes already logged (same change_id) are dropped, reading only the
       log partitions of the seq ranges the batch touches, and the rest are
       logged, partitioned by seq range;
    2. tenants whose first insert moved earlier (or first appears) are found;
    3. the partial sums of every touched (tenant, range) are recomputed from
       the log of those ranges only; for a tenant whose first insert moved,
       the ranges between the old and the new first insert are touched too;
    4. the counters of the touched tenants are recombined from their partial
       sums (one row per range) and a full snapshot is published.

    So a batch costs in proportion to the ranges it touches, not to the whole
    history of a tenant, and late changes still apply in seq order. State is
    written in blocks named by the batch id, so a replayed batch replaces its
    own output, and old blocks are merged, so that a batch reads few files
    however many there were before it. The seq range width (``chunk``, else
    sized from the first micro-batch) is kept in the state and reused by every
    later run. Returns the latest published snapshot.
    """
    log, summary = _log(state), State(f"{state}/summary", _summary_schema())
    first_inserted = State(
        f"{state}/firsts", StructType([StructField("tenant_id", LongType()), StructField("first_seq", LongType())]),
        lambda rows: rows.groupBy("tenant_id").agg(F.min("first_seq").alias("first_seq"), F.max("batch").alias("batch")))
    index = State(f"{state}/ranges", StructType([StructField("tenant_id", LongType()), StructField("seq_range", LongType())]))
    sums = State(f"{state}/sums", _sums_schema(), _newest_sums)
    width_of = _range_width_state(state, chunk)
    done: list[int] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        bs = batch.sparkSession
        chunk = width_of(bs, batch)
        new = _log_new_changes(bs, batch, log, batch_id, chunk)

        known = first_inserted.before(bs, batch_id).groupBy("tenant_id").agg(F.min("first_seq").alias("old_first"))
        moved = (first_inserts(new).join(known, "tenant_id", "left")
                 .filter(F.col("old_first").isNull() | (F.col("first_seq") < F.col("old_first"))))
        written = first_inserted.write(moved, batch_id).drop("batch")
        moved = written.join(known, "tenant_id", "left")

        seen = index.before(bs, batch_id).drop("batch")
        touched_now = new.select("tenant_id", "seq_range").distinct()
        added = index.write(touched_now.join(seen, ["tenant_id", "seq_range"], "left_anti"), batch_id).drop("batch")
        reopened = (seen.unionByName(added).join(moved, "tenant_id")
                    .filter((F.col("seq_range") >= chunk_of("first_seq", chunk))
                            & (F.col("old_first").isNull() | (F.col("seq_range") <= chunk_of("old_first", chunk))))
                    .select("tenant_id", "seq_range"))
        pairs = touched_now.unionByName(reopened).distinct()
        pair_ranges = [r["seq_range"] for r in pairs.select("seq_range").distinct().collect()]

        firsts = (known.withColumnRenamed("old_first", "first_seq").unionByName(written)
                  .groupBy("tenant_id").agg(F.min("first_seq").alias("first_seq")))
        logged = (log.before(bs, batch_id).drop("batch").unionByName(new)
                  .filter(F.col("seq_range").isin(pair_ranges)).join(pairs, ["tenant_id", "seq_range"], "left_semi").drop("seq_range"))
        fresh = sums.write(range_sums(logged, firsts, chunk), batch_id)

        touched = pairs.select("tenant_id").distinct()
        current = _newest_sums(sums.before(bs, batch_id).unionByName(fresh).join(touched, "tenant_id", "left_semi")).drop("batch")
        before = (summary.only(bs, batch_id - 1) if batch_id else summary.before(bs, 0)).drop("batch")
        summary.write(before.join(touched, "tenant_id", "left_anti").unionByName(combine_ranges(current)), batch_id)
        for kept in (log, first_inserted, index, sums):
            kept.compact(bs, batch_id)
        done.append(batch_id)

    query = (_stream(spark, source, schema_of("changes"), max_files).writeStream
             .foreachBatch(apply).option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not done:
        # Nothing has arrived: the last snapshot is that of an earlier run.
        last = spark.read.parquet(f"{state}/summary/level=0").agg(F.max("batch")).first()[0]
        done.append(last)
    return summary.only(spark, done[-1]).drop("batch")


def stream_activity(spark: SparkSession, source: str, state: str, t: Tables,
                    max_files: int | None = None) -> dict[str, DataFrame]:
    """Append audit rows and notifications as the change feed streams in.

    Per micro-batch, changes are de-duplicated against the log (reading only
    the seq ranges the batch touches), turned into audit rows and
    notifications (joined to the static teams, memberships and users of
    ``t``) and written to two batch-partitioned sinks.
    Returns the contents of both sinks.
    """
    log, audit_dir, notes_dir = _log(state), f"{state}/audit", f"{state}/notifications"
    change_schema = schema_of("changes")
    width_of = _range_width_state(state, None)

    def apply(batch: DataFrame, batch_id: int) -> None:
        bs = batch.sparkSession
        fresh = _log_new_changes(bs, batch, log, batch_id, width_of(bs, batch)).drop("seq_range")
        _write_batch(audit_from_changes(fresh), audit_dir, batch_id)
        _write_batch(notifications_from_changes(t, fresh), notes_dir, batch_id)
        log.compact(bs, batch_id)

    query = (_stream(spark, source, change_schema, max_files).writeStream
             .foreachBatch(apply).option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    audit = spark.read.parquet(audit_dir).drop("batch")
    notes = spark.read.parquet(notes_dir).drop("batch")
    return {"audit": audit, "notifications": notes}


PUNCH_SCHEMA = "tenant_id long, user_id long, ts timestamp_ntz, seq long, action string"


def _close_days(folded: DataFrame) -> DataFrame:
    """Created rows with automatic check-out at 23:59:59 of their day."""
    close = F.make_timestamp_ntz(F.year("date"), F.month("date"), F.dayofmonth("date"), F.lit(23), F.lit(59),
                                 F.lit(59))
    return (folded.filter(F.col("has_row"))
            .select("tenant_id", "user_id", "date", "clock_in", F.coalesce(F.col("clock_out"), close).alias("clock_out"),
                    F.lit("present").alias("status")))


def stream_attendance(spark: SparkSession, source: str, state: str, delay: str = "1 hour",
                      max_files: int | None = None, close_remaining: bool = True) -> DataFrame:
    """Fold a stream of check-in and check-out punches into daily attendance rows.

    Punches (tenant_id, user_id, ts wall-clock, seq, action) are grouped per
    user into tumbling one-day windows under a watermark of ``delay``; a day
    is emitted once, when the watermark passes its end, folded (a check-in
    creates the row if none exists, a check-out closes a row that has none)
    and closed with the automatic check-out. Later punches for an emitted day
    are dropped by the watermark. The file sink and its checkpoint make the
    output exactly-once across restarts.

    With ``close_remaining`` the days still open when the input is exhausted
    (the watermark never passes the last day without a later punch) are
    closed by a batch fold of their punches, skipping days already emitted.
    """
    punch_schema = schema_of_ddl(PUNCH_SCHEMA)
    out_dir = f"{state}/attendance"
    punches = _stream(spark, source, punch_schema, max_files)
    # Wall-clock times read as UTC instants so one-day windows align to wall-clock days.
    as_instant = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("ts")).cast("timestamp")
    days = (punches.withColumn("_t", as_instant).withWatermark("_t", delay)
            .groupBy(F.window("_t", "1 day"), "user_id")
            .agg(F.first("tenant_id", ignorenulls=True).alias("tenant_id"),
                 F.collect_list(F.struct("ts", "seq", "action", "tenant_id")).alias("_p")))
    folded = days.select("user_id", "tenant_id", F.col("window.start").alias("_start"), "_p")
    rows = _fold_day_rows(folded)
    query = (rows.writeStream.format("parquet").option("path", out_dir)
             .option("checkpointLocation", f"{state}/checkpoint").outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    emitted = spark.read.schema(schema_of_ddl(ATTENDANCE_OUT)).parquet(out_dir)
    if not close_remaining:
        return emitted
    rest = spark.read.schema(punch_schema).parquet(source).withColumn("date", F.col("ts").cast("date"))
    rest = rest.join(emitted.select("user_id", "date"), ["user_id", "date"], "left_anti")
    return emitted.unionByName(_close_days(fold_punches(rest)).select(*emitted.columns))


ATTENDANCE_OUT = ("tenant_id long, user_id long, date date, clock_in timestamp_ntz, clock_out timestamp_ntz, "
                  "status string")


def _fold_day_rows(days: DataFrame) -> DataFrame:
    """Fold each emitted user-day of punches and close it (stateless, per row)."""
    sorted_p = F.sort_array(F.transform("_p", lambda p: F.struct(p["ts"].alias("ts"), p["seq"].alias("seq"),
                                                                 p["action"].alias("action"))))
    state0 = F.struct(F.lit(False).alias("has_row"), F.lit(None).cast("timestamp_ntz").alias("clock_in"),
                      F.lit(None).cast("timestamp_ntz").alias("clock_out"))

    def step(acc, x):
        has, cout = acc["has_row"], acc["clock_out"]
        is_in, is_out = x["action"] == "check_in", x["action"] == "check_out"
        take_in = is_in & ~has
        take_out = is_out & has & cout.isNull()
        return F.struct((has | take_in).alias("has_row"),
                        F.when(take_in, x["ts"]).otherwise(acc["clock_in"]).alias("clock_in"),
                        F.when(take_out, x["ts"]).otherwise(cout).alias("clock_out"))

    folded = days.select("user_id", "tenant_id", F.col("_start").cast("timestamp_ntz").alias("_wall"),
                         F.aggregate(sorted_p, state0, step).alias("s"))
    day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("_wall")))
    close = F.make_timestamp_ntz(F.year("date"), F.month("date"), F.dayofmonth("date"), F.lit(23), F.lit(59),
                                 F.lit(59))
    return (folded.withColumn("date", day).filter(F.col("s.has_row"))
            .select("tenant_id", "user_id", "date", F.col("s.clock_in").alias("clock_in"),
                    F.coalesce(F.col("s.clock_out"), close).alias("clock_out"), F.lit("present").alias("status")))


def schema_of_ddl(ddl: str):
    return StructType.fromDDL(ddl)
