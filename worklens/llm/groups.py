"""Finding similar rows in bulk: buckets, connected groups and block-wise comparison.

Similar rows are found in three steps. Rows that share a bucket key are linked
to the smallest id in the bucket if they are near it, and the others to similar
rows of the bucket (``bucket_links``). The groups those links connect (``components``)
hold every pair worth comparing. ``cells`` then cuts each group into cells of
bounded size so that every pair of rows of a group meets in exactly one cell,
where a vectorised function compares them exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.operators.snapshots import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows after a round trip through the shared folder.

    Later steps read the files, so a lost executor costs no recomputation of
    earlier steps. There are at most four files a core, which saves a task for
    each of many small shuffle partitions.
    """
    path = run_folder(df.sparkSession, name)
    df.coalesce(4 * df.sparkSession.sparkContext.defaultParallelism).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket_links(
    keys: DataFrame, rows: DataFrame, settle: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    split: Callable[[int], Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]], room: int,
) -> DataFrame:
    """Links (id, head) that bring any two similar rows with a common key into one group.

    ``keys`` has columns id and key, ``rows`` an id and what is compared. Each
    row is tried against the smallest id of its bucket: ``settle`` gets the two
    side by side, the head's columns named head_..., and returns (id, head,
    settled) for rows near the head. A row is settled if it is so near that all
    rows similar to it are near the head as well. The rows that are not may be
    similar to one that the head is too far from. If there are up to ``room`` of
    them, ``compare`` gets them together and returns the links (id, head) of
    similar rows; only pairs with a row that is ``far`` from the head matter.
    More of them are dealt into finer buckets with heads of their own, by the
    keys (id, keys) that ``split(turn)`` adds in each turn, so that a row is
    compared with no more others as its bucket grows.
    """
    links: list[DataFrame] = []
    for turn in count(1):
        # The heads are written before they are joined back, so that Spark can split the partition of a hot key.
        buckets = written(
            keys.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last"), F.count("*").alias("rows"))
            .filter("head != last").select("key", "head", "rows"), "bucket-heads")
        # A bucket of two has no rows left to compare after its head.
        placed = written(
            keys.join(buckets, "key").filter("id != head").select("id", "head", F.expr("if(rows > 2, key, null)").alias("key")), "bucket-rows")
        heads = rows.select(*(F.col(name).alias("head" if name == "id" else f"head_{name}") for name in rows.columns))
        near = written(
            placed.select("id", "head").distinct().join(rows, "id").join(heads, "head")
            .mapInArrow(settle, "id long, head long, settled boolean"), "near-heads")
        left = written(
            placed.filter("key is not null").join(near, ["id", "head"], "left").filter("settled is null or not settled")
            .select("id", "key", F.col("settled").isNull().alias("far")), "bucket-rest")
        mixed = written(
            left.groupBy("key").agg(F.count("*").alias("rows"), F.max("far").alias("any")).filter("rows > 1 and any")
            .select("key", (F.col("rows") > room).alias("crowded")), "bucket-sizes")
        side = F.lit(0).cast("long")
        among = (
            left.join(mixed.filter("not crowded"), "key").join(rows, "id").groupBy("key")
            .agg(F.collect_list(F.struct(side.alias("part"), "far", *rows.columns)).alias("members"))
            .select(F.struct(side.alias("low"), side.alias("high")).alias("cell"), "members")
            .mapInArrow(compare, "id long, head long"))
        links += [near.select("id", "head"), among]
        crowded = mixed.filter("crowded")
        if crowded.isEmpty():
            return reduce(DataFrame.union, links)
        rest = written(left.join(crowded, "key").select("id", "key"), "crowded-rows")
        finer = rows.join(rest.select("id").distinct(), "id", "left_semi").mapInArrow(split(turn), "id long, keys array<long>")
        keys = written(
            rest.join(finer, "id").select("id", "key", F.explode("keys").alias("finer")).select("id", F.xxhash64("key", "finer").alias("key")),
            "finer-keys")


def smallest_linked(ids: np.ndarray, close: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches through a symmetric matrix of links."""
    heads = ids
    while True:
        lower = np.minimum(heads, np.where(close, heads, np.iinfo(np.int64).max).min(axis=1))
        if (lower == heads).all():
            return heads
        heads = lower


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links, component being the smallest id reachable.

    ``links`` has two id columns. Each round sends every id to its smallest
    neighbour and keeps the links between the ids that remain; stars, which
    the callers produce, are done after one round.
    """
    a, b = links.columns
    left = written(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter("a != b").distinct(), "links")
    labels = None
    while True:
        ends = left.union(left.select("b", "a"))
        step = written(
            ends.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to")).select("id", F.least("id", "to").alias("to")), "steps")
        if labels is None:
            labels = step.withColumnRenamed("to", "component")
        else:
            labels = written(
                labels.join(step.select(F.col("id").alias("component"), "to"), "component", "left")
                .select("id", F.coalesce("to", "component").alias("component")), "labels")
        left = written(
            left.join(step.select(F.col("id").alias("a"), F.col("to").alias("to_a")), "a")
            .join(step.select(F.col("id").alias("b"), F.col("to").alias("to_b")), "b")
            .filter("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        if left.isEmpty():
            return labels


def cells(members: DataFrame, room: int) -> DataFrame:
    """Place each member in the cells where it meets all others of its group.

    ``members`` has columns id, component and weight. A group is dealt into
    parts of about ``room`` total weight, and each pair of parts forms a cell.
    Returns the members with columns cell (component, low part, high part) and
    part; a pair of rows is to be compared in the cell (p, q) if one is in part
    p and the other in part q.
    """
    parts = members.groupBy("component").agg(F.ceil(F.sum("weight") / F.lit(room)).alias("parts"))
    other = F.col("other")
    return (
        members.join(parts, "component")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("cell", F.struct("component", F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
        .drop("parts", "other", "component", "weight")
    )
