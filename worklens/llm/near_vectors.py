"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

A vector is scaled to length one and projected on random Gaussian directions;
each projection is shifted and cut into steps. Ten steps make a bucket key,
and forty tables of such keys bring close vectors together. The groups that
arise are compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.llm.groups import bucket_links, cells, components, smallest_linked
from worklens.llm.vectors import matrices
from worklens.llm.words import mix

SIMILAR = 0.98
#: At a cosine of 0.98 two vectors share one of the tables with a probability over 0.999.
TABLES, PROJECTIONS, STEP = 40, 10, 1.0
#: Tables and projections that part a crowded bucket. Two such vectors stay together in one of
#: these tables with a probability of 0.9, in each of the buckets that they share.
FINER_TABLES, FINER_PROJECTIONS = 8, 8
#: Cosine from which a vector and the head of its bucket are put into one group.
GROUP_COSINE = 0.9
#: From this cosine to the head on, every vector similar to one is in the head's group too:
#: the angles of SIMILAR and of this cosine add up to that of GROUP_COSINE.
SETTLED_COSINE = GROUP_COSINE * SIMILAR + ((1 - GROUP_COSINE**2) * (1 - SIMILAR**2)) ** 0.5 + 1e-9
PART_VECTORS = 1000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; a zero row stays zero."""
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).tiny)
    return scaled / np.maximum(np.sqrt((scaled**2).sum(axis=1, keepdims=True)), np.finfo(float).tiny)


def bucket_keys(vectors: np.ndarray, tables: int = TABLES, projections: int = PROJECTIONS, turn: int = 0) -> np.ndarray:
    """One key per vector of length one and table; each turn has projections of its own."""
    length = vectors.shape[1]
    random = np.random.default_rng([length, turn])
    directions = random.standard_normal((length, tables * projections))
    steps = np.floor((vectors @ directions + random.uniform(0, STEP, tables * projections)) / STEP).astype(np.int64)
    factors = mix(np.arange(tables * projections, dtype=np.uint64)) | np.uint64(1)
    keys = (steps.view(np.uint64) * factors).reshape(len(vectors), tables, projections).sum(axis=2, dtype=np.uint64)
    return mix(keys ^ np.arange(tables, dtype=np.uint64))


def _listed(ids: pa.Array, keys: np.ndarray) -> pa.RecordBatch:
    """Each id with its row of keys."""
    bounds = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
    return pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(bounds, keys.view(np.int64).ravel())], ["id", "keys"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("label").to_numpy().astype(np.int64).view(np.uint64)
        for rows, vectors in matrices(batch.column("embedding")):
            some = np.abs(vectors).max(axis=1) > 0
            rows, vectors = rows[some], vectors[some]
            apart = mix(labels[rows] ^ np.uint64(vectors.shape[1] << 32))
            yield _listed(batch.column("id").take(pa.array(rows)), mix(bucket_keys(unit(vectors)) ^ apart[:, None]))


def _finer_keys(turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in matrices(batch.column("embedding")):
                yield _listed(batch.column("id").take(pa.array(rows)), bucket_keys(unit(vectors), FINER_TABLES, FINER_PROJECTIONS, turn))

    return keys


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        one, other = batch.column("embedding"), batch.column("head_embedding")
        for (rows, vectors), (_, heads) in zip(matrices(one), matrices(other), strict=True):
            cosines = (unit(vectors) * unit(heads)).sum(axis=1)
            close = cosines >= GROUP_COSINE
            pairs = batch.select(["id", "head"]).take(pa.array(rows[close]))
            yield pa.RecordBatch.from_arrays([*pairs.columns, pa.array(cosines[close] >= SETTLED_COSINE)], ["id", "head", "settled"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector with links in a cell: their number, and the smallest id they lead to there."""
    for batch in batches:
        found: list[np.ndarray] = []
        cell, members = batch.column("cell"), batch.column("members")
        low, high = (cell.field(name).to_numpy() for name in ("low", "high"))
        for row in range(batch.num_rows):
            rows = members[row].values
            ids, part = rows.field("id").to_numpy(), rows.field("part").to_numpy()
            (_, vectors), = matrices(rows.field("embedding"))
            vectors = unit(vectors)
            one, other = part == low[row], part == high[row]
            close = vectors @ vectors.T >= SIMILAR
            close &= one[:, None] & other | other[:, None] & one
            np.fill_diagonal(close, False)
            links = close.sum(axis=1)
            found.append(np.stack([ids, smallest_linked(ids, close), links])[:, links > 0])
        yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))) if found else [pa.array([], pa.int64())] * 3, ["id", "head", "links"])


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _compare(batches):
        yield batch.select(["id", "head"])


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """Vectors of one label linked by a cosine of 0.98 or more.

    Reads vec_id, embedding and label; other columns play no part. Returns one
    row per vec_id: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id reachable through links, its own
    included) and kept (vec_id = component_id). Vectors that are null, empty or
    zero, or hold null, NaN or infinite components, link with nothing; nor do
    vectors without a label or of different lengths. Of rows that repeat a
    vec_id, the one with the smallest label and vector counts; rows without a
    vec_id are left out. An empty table gives an empty result.
    """
    rows = (
        embeddings.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "embedding")
        .filter("id is not null").groupBy("id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("id", "row.*"))
    vectors = rows.select("id", "embedding")
    keys = rows.filter("label is not null").mapInArrow(_keys, "id long, keys array<long>").select("id", F.explode("keys").alias("key"))
    groups = components(bucket_links(keys, vectors, _likely, _link, _finer_keys, PART_VECTORS))
    compared = (
        cells(groups.withColumn("weight", F.lit(1)), PART_VECTORS).join(vectors, "id")
        .groupBy("cell").agg(F.collect_list(F.struct("part", "id", "embedding")).alias("members"))
        .mapInArrow(_compare, "id long, head long, links long"))
    links = compared.groupBy("id").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", "id")
    return (
        rows.select("id").join(links, "id", "left").join(components(compared.select("id", "head")), "id", "left")
        .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                component.alias("component_id"), (F.col("id") == component).alias("kept"))
    )
