"""Fresh ids for appended rows, assigned in parallel.

A global ``row_number()`` runs on one task and ``monotonically_increasing_id``
depends on partitioning, so neither gives stable, dense ids at scale. Here the
rows are cut into ranges at approximate quantiles of the order key, so that
clustered keys spread evenly; each range is numbered by its own window partition
and shifted by the sizes of the ranges before it. The bounds and sizes of the
ranges (at most ``MOST_RANGES``) are the only things collected, and the offsets
go back as a broadcast table of that bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that rows are cut into at most; a window sorts a longer range on disk.
MOST_RANGES = 10_000


def next_id(table: DataFrame, id_col: str) -> int:
    """One past the largest stored id (0 for an empty table)."""
    top = table.agg(F.max(id_col).alias("m")).first()["m"]
    return 0 if top is None else int(top) + 1


def fresh_id(t, table: str, id_col: str) -> int:
    """The lowest id of a table that was never handed out, as far as the tables know."""
    return max(next_id(getattr(t, table), id_col), getattr(t, "next_ids", {}).get(table, 0))


def range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the ascending bounds are at or below the key, by bisection."""
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    if not steps:
        return F.lit(0)
    edges = F.lit(bounds).cast("array<long>")
    return F.aggregate(F.lit(steps).cast("array<int>"), F.lit(0), lambda at, step: F.when(F.get(edges, at + step - 1) <= key, at + step).otherwise(at))


def assign_ids(df: DataFrame, order: str | list[str], start: int, id_col: str, ranges: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending order of ``order``.

    ``order`` is a column or a list of columns that together are unique and
    non-null (a request ``seq``, a key); ranges are cut on the first column,
    which must be integral.
    """
    cols = [order] if isinstance(order, str) else list(order)
    key = F.col(cols[0]).cast("long")
    spark = df.sparkSession
    parts = min(ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "200")), MOST_RANGES)
    shares = [part / parts for part in range(1, parts)] or [0.0]
    # Ten times as accurate as the ranges are wide, so none gets much longer than the others.
    cuts = df.agg(F.percentile_approx(key, shares, 10 * parts).alias("cuts")).first()["cuts"]
    if cuts is None:
        return df.withColumn(id_col, F.lit(None).cast("long"))
    bucketed = df.withColumn("_range", range_of(key, sorted(set(cuts))))
    sizes = sorted((r["_range"], r["n"]) for r in bucketed.groupBy("_range").agg(F.count("*").alias("n")).collect())
    offsets, running = [], start
    for rng, size in sizes:
        offsets.append((rng, running))
        running += size
    offset_table = spark.createDataFrame(offsets, "_range int, _offset long")
    numbered = (bucketed.join(F.broadcast(offset_table), "_range")
                .withColumn("_rn", F.row_number().over(Window.partitionBy("_range").orderBy(*cols))))
    return (numbered.withColumn(id_col, (F.col("_offset") + F.col("_rn") - 1).cast("long"))
            .drop("_range", "_offset", "_rn"))
