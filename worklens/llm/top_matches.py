"""Exact top-k search by selection on score histograms.

All vectors are scored against a block of queries. A first pass counts, per
query, the scores that fall into each of 4096 steps of the possible range;
the step that holds the k-th best score is then divided again, until few
scores lie above its lower edge or the step is a single value. The last pass
returns the scores from that edge on, and ties go to smaller ids.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.groups import written
from worklens.llm.vectors import matrices

STEPS = 4096
#: Queries scored at a time, about; they travel to every task.
BLOCK_QUERIES = 1024
SLICE_ROWS = 1024
#: Scores from the lower edge on, as a multiple of k, at which the search for the edge ends.
FEW = 20


def quantised(vectors: np.ndarray) -> np.ndarray:
    """floor(256 * x) of each component, as doubles."""
    return np.floor(vectors * 256)


@dataclasses.dataclass
class Block:
    """Some queries of one vector length, with the range that holds each one's k-th best score."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    width: np.ndarray

    def scores(self, column: pa.Array, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(vector ids, scores by vector and query, whether they count) for slices of rows."""
        for rows, found in matrices(column):
            if found.shape[1] != self.vectors.shape[1]:
                continue
            for start in range(0, len(rows), SLICE_ROWS):
                some, own = quantised(found[start:start + SLICE_ROWS]), ids[rows[start:start + SLICE_ROWS]]
                exact = np.abs(some).max() * np.abs(self.vectors).max() * some.shape[1] < 2**53
                product = some @ self.vectors.T if exact else some.astype(np.int64) @ self.vectors.astype(np.int64).T
                yield own, product.astype(np.int64), own[:, None] != self.ids


def _histogram(block: Block, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(block.ids), STEPS), np.int64)
        for batch in batches:
            for _, scores, counted in block.scores(batch.column("embedding"), batch.column("id").to_numpy()):
                # Scores beyond the last step count there, so that each step has all better ones above it.
                step = np.minimum((scores - block.low) // block.width, STEPS - 1)
                row, query = np.nonzero(counted & (step >= 0))
                np.add.at(counts, (query, step[row, query]), 1)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, step = np.nonzero((counts > 0) & (above < k))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(step), pa.array(counts[query, step])], ["query", "step", "count"])

    return count


def _matches(block: Block, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)
        for batch in batches:
            for ids, scores, counted in block.scores(batch.column("embedding"), batch.column("id").to_numpy()):
                row, query = np.nonzero(counted & (scores >= block.low))
                best = np.concatenate([best, np.stack([query, -scores[row, query], ids[row]])], axis=1)
                best = best[:, np.lexsort(best[::-1])]
                first = np.searchsorted(best[0], best[0])
                best = best[:, np.arange(best.shape[1]) - first < k]
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids[best[0]]), pa.array(best[2]), pa.array(-best[1])], ["query_id", "vec_id", "score"])

    return match


def _top_of_block(rows: DataFrame, block: Block, k: int) -> DataFrame:
    while block.width.max() > 1:
        counts = np.zeros((len(block.ids), STEPS), np.int64)
        found = rows.mapInArrow(_histogram(block, k), "query long, step long, count long").groupBy("query", "step").agg(F.sum("count"))
        for query, step, count in found.collect():
            counts[query, step] = count
        reached = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
        step = np.maximum((reached >= k).sum(axis=1) - 1, 0)
        query = np.arange(len(step))
        block = dataclasses.replace(block, low=block.low + step * block.width, width=-(-block.width // STEPS))
        if reached[query, step].max() <= FEW * k:
            break
    return rows.mapInArrow(_matches(block, k), "query_id long, vec_id long, score long")


def top_matches(embeddings: DataFrame, queries: Column, k: int) -> DataFrame:
    """The k best matches of every query vector among all other vectors.

    Reads vec_id and embedding; ``queries`` is a condition on those columns
    that marks the queries. Each component x counts as floor(256 * x), and the
    score is the inner product. Returns query_id, rank (from 1), vec_id and
    score; a query with fewer than k other vectors has fewer rows. Equal scores
    rank by vec_id. Vectors that are null or empty, hold null, NaN or infinite
    components or have no vec_id take no part, and a query meets only vectors
    of its own length. Rows that repeat a vec_id count once. An empty table
    gives an empty result.
    """
    rows = written(
        embeddings.filter("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min("embedding").alias("embedding")), "vectors")
    largest = rows.agg(F.max(F.array_max(F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.abs(x)))))).first()[0] or 0
    asked = rows.filter(queries).withColumn("length", F.size("embedding")).filter("length > 0")
    n_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
    found = []
    for length, number in sorted((x.length, x.block) for x in asked.select("length", "block").distinct().collect()):
        part = asked.filter((F.col("length") == length) & (F.col("block") == number)).select("id", "embedding").toArrow().combine_chunks()
        column = part["embedding"].chunk(0)
        for at, vectors in matrices(column):
            ids, vectors = part["id"].to_numpy()[at], quantised(vectors)
            reach = (np.abs(vectors).sum(axis=1) * (256 * largest + 1)).astype(np.int64) + 1
            block = Block(ids, vectors, -reach, -(-(2 * reach + 1) // STEPS))
            found.append(written(_top_of_block(rows, block, k), "matches"))
    if not found:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score"))
