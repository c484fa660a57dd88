"""Hard negatives by exact search in a multiway hyperplane tree.

A vector x is placed on a sphere by one more coordinate, sqrt(M^2 - |x|^2) with
M the largest norm, so that a range of inner products with an anchor is a ring
of distances around it. Each node of the tree has several split points, a row
belongs to the nearest of them, and for each split point and each subtree the
node knows the range of distances between them. By the triangle inequality a
subtree can be left out if, seen from any split point, its range misses the
anchor's ring. The leaves that remain are searched exactly: they are cut into
cells of bounded size, each held by one task while the anchors stream past.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.groups import written
from worklens.llm.top_matches import quantised
from worklens.llm.vectors import matrices

#: Rows that the split points are chosen from, and that narrow the rings; every row is indexed and searched.
SAMPLE_ROWS = 4096
#: Split points of a node, and the sampled rows from which on a subtree is split again.
WAYS, SPLIT_ROWS = 16, 256
#: Rows of a cell, about, and scores computed at a time.
CELL_ROWS, SLICE_SCORES = 16384, 1 << 21
#: Room for rounding in distances, as a share of the largest norm.
SLACK = 1e-6
ANY_SCORE = 1 << 62

WINDOWS = "array<struct<key: long, key_score: long, low: long, high: long>>"
ROW = "cell long, id long, label long, embedding array<double>"


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """The quantised vectors of the column, with zeros after shorter ones."""
    out = np.zeros((len(column), width))
    for rows, found in matrices(column):
        out[rows, :found.shape[1]] = quantised(found)
    return out


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products as integers."""
    if not len(anchors) or not len(rows):
        return np.zeros((len(anchors), len(rows)), np.int64)
    if np.abs(anchors).max() * np.abs(rows).max() * rows.shape[1] >= 2**53:
        return anchors.astype(np.int64) @ rows.astype(np.int64).T
    return (anchors @ rows.T).astype(np.int64)


@dataclasses.dataclass
class Node:
    """Split points on the sphere; a subtree is the number of another node, or -1 - the number of a leaf."""

    points: np.ndarray
    subtrees: list[int]
    low: np.ndarray
    high: np.ndarray


@dataclasses.dataclass
class Tree:
    """A tree over vectors with a norm of at most ``reach``."""

    reach: float
    nodes: list[Node] = dataclasses.field(default_factory=list)
    n_leaves: int = 0

    @classmethod
    def over(cls, sample: np.ndarray, reach: float) -> Tree:
        tree = cls(reach)
        tree._grow(tree.raised(sample))
        return tree

    def raised(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors on the sphere."""
        last = np.sqrt(np.maximum(self.reach**2 - (vectors**2).sum(axis=1), 0))
        return np.concatenate([vectors, last[:, None]], axis=1)

    def _grow(self, points: np.ndarray) -> int:
        """The number of a new subtree over these points."""
        chosen = _far_apart(points) if len(points) >= SPLIT_ROWS else []
        if len(chosen) < 2:
            self.n_leaves += 1
            return -self.n_leaves
        shape = (len(chosen), len(chosen))
        node = Node(points[chosen], [], np.full(shape, np.inf), np.full(shape, -np.inf))
        number = len(self.nodes)
        self.nodes.append(node)
        nearest = _distances(points, node.points).argmin(axis=1)
        node.subtrees = [self._grow(points[nearest == way]) for way in range(len(chosen))]
        return number

    def visit(self, raised: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(node, subtree, rows, distances to the split points) down the path of each row."""
        todo = [(0, np.arange(len(raised)))] if self.nodes else []
        while todo:
            number, rows = todo.pop()
            node = self.nodes[number]
            apart = _distances(raised[rows], node.points)
            nearest = apart.argmin(axis=1)
            for way, subtree in enumerate(node.subtrees):
                own = nearest == way
                if own.any():
                    yield number, way, rows[own], apart[own]
                    if subtree >= 0:
                        todo.append((subtree, rows[own]))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        found = np.zeros(len(vectors), np.int64)
        for number, way, rows, _ in self.visit(self.raised(vectors)):
            found[rows] = max(-1 - self.nodes[number].subtrees[way], 0)
        return found

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, anchors) where the leaf may hold scores from low to high."""
        square = (anchors**2).sum(axis=1) + self.reach**2
        slack = SLACK * (self.reach + np.sqrt(square))
        inner = np.sqrt(np.maximum(square - 2.0 * high, 0)) - slack
        outer = np.sqrt(np.maximum(square - 2.0 * low, 0)) + slack
        flat = np.concatenate([anchors, np.zeros((len(anchors), 1))], axis=1)
        if not self.nodes:
            yield 0, np.arange(len(anchors))
        todo = [(0, np.arange(len(anchors)))] if self.nodes else []
        while todo:
            number, rows = todo.pop()
            node = self.nodes[number]
            apart = _distances(flat[rows], node.points)
            for way, subtree in enumerate(node.subtrees):
                least = np.maximum(node.low[:, way] - apart, apart - node.high[:, way]).max(axis=1)
                most = (apart + node.high[:, way]).min(axis=1)
                left = rows[(least <= outer[rows]) & (most >= inner[rows])]
                if len(left) and subtree >= 0:
                    todo.append((subtree, left))
                elif len(left):
                    yield -1 - subtree, left


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def _far_apart(points: np.ndarray) -> list[int]:
    """Up to WAYS different points, each the farthest from those before it."""
    chosen, apart = [0], _distances(points, points[:1])[:, 0]
    least = SLACK * np.sqrt((points[0]**2).sum())
    while len(chosen) < WAYS and apart.max() > least:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, _distances(points, points[chosen[-1:]])[:, 0])
    return chosen


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores, ties to smaller ids."""
    return np.lexsort((ids, -scores))[:k]


@dataclasses.dataclass
class Index:
    """A tree, the cells of its leaves and the sample it was grown from."""

    tree: Tree
    width: int
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]
    first_cell: np.ndarray | None = None

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with their leaf."""
        for batch in batches:
            leaf = pa.array(self.tree.leaves(_vectors(batch.column("embedding"), self.width)))
            yield pa.RecordBatch.from_arrays([leaf, *batch.columns], ["leaf", *batch.schema.names])

    def ranges(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(node, way, point, low, high) over the rows of each subtree."""
        low, high = [x.low.copy() for x in self.tree.nodes], [x.high.copy() for x in self.tree.nodes]
        for batch in batches:
            raised = self.tree.raised(_vectors(batch.column("embedding"), self.width))
            for number, way, _, apart in self.tree.visit(raised):
                low[number][:, way] = np.minimum(low[number][:, way], apart.min(axis=0))
                high[number][:, way] = np.maximum(high[number][:, way], apart.max(axis=0))
        for number in range(len(low)):
            point, way = np.nonzero(np.isfinite(low[number]))
            found = [np.full(len(way), number), way, point, low[number][point, way], high[number][point, way]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["node", "way", "point", "low", "high"])

    def route(self, same: bool, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Send each anchor to the cells that may hold one of the k best scores of a window."""
        ids, labels, vectors = self.sample

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                anchors = _vectors(batch.column("embedding"), self.width)
                own, label = batch.column("id").to_numpy(), batch.column("label").to_numpy()
                windows = batch.column("windows").to_pylist()
                scores = _scores(anchors, vectors)
                for row, some in enumerate(windows):
                    counted = scores[row][((labels == label[row]) == same) & (ids != own[row])]
                    for window in some:
                        inside = counted[(counted >= window["low"]) & (counted <= window["high"])]
                        if len(inside) >= k:
                            window["low"] = int(np.partition(inside, len(inside) - k)[len(inside) - k])
                low = np.array([min(x["low"] for x in some) for some in windows])
                high = np.array([max(x["high"] for x in some) for some in windows])
                narrowed = pa.array(windows, batch.schema.field("windows").type)
                for leaf, rows in self.tree.reached(anchors, low, high):
                    for cell in range(self.first_cell[leaf], self.first_cell[leaf + 1]):
                        at = pa.array(rows)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), cell)), *(batch.column(x).take(at) for x in ("id", "label", "embedding")), narrowed.take(at)],
                            ["cell", "id", "label", "embedding", "windows"])

        return send

    def search(self, same: bool, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """The k best scores in each window among a cell's rows, which come before its anchors."""
        names = ["anchor_id", "key", "key_score", "id", "score"]

        def matches(batch: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
            own, label = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            windows = batch.column("windows").to_pylist()
            scores = _scores(_vectors(batch.column("embedding"), self.width), vectors)
            low = np.array([min(x["low"] for x in some) for some in windows])
            high = np.array([max(x["high"] for x in some) for some in windows])
            inside = (scores >= low[:, None]) & (scores <= high[:, None])
            row, column = np.nonzero(inside & ((label[:, None] == labels) == same) & (own[:, None] != ids))
            bounds = np.searchsorted(row, np.arange(len(own) + 1))
            found = []
            for number, some in enumerate(windows):
                at = column[bounds[number]:bounds[number + 1]]
                for window in some if len(at) else ():
                    fit = at[(scores[number, at] >= window["low"]) & (scores[number, at] <= window["high"])]
                    best = fit[_best(scores[number, fit], ids[fit], k)]
                    found += [(own[number], window["key"], window["key_score"], ids[i], scores[number, i]) for i in best]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], names)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held_cell, parts = None, []
            for whole in batches:
                cells, anchors = whole.column("cell").to_numpy(), whole.column("windows").is_valid().to_numpy(zero_copy_only=False)
                cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(anchors.astype(int)) != 0)) + 1
                for start, end in zip([0, *cuts], [*cuts, len(cells)], strict=True):
                    batch = whole.slice(start, end - start)
                    if not len(batch):
                        continue
                    if cells[start] != held_cell:
                        held_cell, parts = cells[start], []
                    if not anchors[start]:
                        parts.append((batch.column("id").to_numpy(), batch.column("label").to_numpy(), _vectors(batch.column("embedding"), self.width)))
                        continue
                    if len(parts) > 1:
                        parts = [tuple(map(np.concatenate, zip(*parts, strict=True)))]
                    step = max(1, SLICE_SCORES // max(len(parts[0][0]), 1)) if parts else 0
                    for at in range(0, len(batch), step) if parts else ():
                        yield from matches(batch.slice(at, step), *parts[0])

        return scan


def _index(rows: DataFrame) -> tuple[Index, DataFrame]:
    """An index of the rows, and the rows with their cell."""
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * 256).cast("double"), F.lit(2)))
    width, reach = rows.agg(F.max(F.size("embedding")), F.sqrt(F.max(square))).first()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow().combine_chunks()
    column = sample["embedding"].combine_chunks()
    vectors = _vectors(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column, width or 0)
    index = Index(Tree.over(vectors, reach or 0.0), width or 0, (sample["id"].to_numpy(), sample["label"].to_numpy(), vectors))
    placed = written(rows.mapInArrow(index.place, "leaf long, id long, label long, embedding array<double>"), "placed-vectors")
    ranges = placed.mapInArrow(index.ranges, "node long, way long, point long, low double, high double")
    for node, way, point, low, high in ranges.groupBy("node", "way", "point").agg(F.min("low"), F.max("high")).collect():
        index.tree.nodes[node].low[point, way], index.tree.nodes[node].high[point, way] = low, high
    cells = np.zeros(index.tree.n_leaves, np.int64)
    for leaf, count in placed.groupBy("leaf").count().collect():
        cells[leaf] = -(-count // CELL_ROWS)
    index.first_cell = np.concatenate([[0], np.cumsum(cells)])
    bounds = rows.sparkSession.createDataFrame(
        [(leaf, int(index.first_cell[leaf]), int(count)) for leaf, count in enumerate(cells) if count], "leaf long, first long, cells long")
    cell = F.col("first") + F.pmod(F.xxhash64("id"), F.col("cells"))
    return index, placed.join(F.broadcast(bounds), "leaf").select(cell.alias("cell"), "id", "label", "embedding")


def _search(index: Index, rows: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The k best rows in each window of each anchor: (anchor_id, key, key_score, id, score, rank)."""
    routed = anchors.mapInArrow(index.route(same, k), f"{ROW}, windows {WINDOWS}")
    met = rows.withColumn("windows", F.expr(f"cast(null as {WINDOWS})")).unionByName(routed)
    found = (
        met.repartition("cell").sortWithinPartitions("cell", F.col("windows").isNotNull())
        .mapInArrow(index.search(same, k), "anchor_id long, key long, key_score long, id long, score long"))
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id")
    return written(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k), "window-matches")


def hard_negatives(
    embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Rows of other labels that an anchor scores nearly as high as its positives.

    Reads vec_id, embedding and label; ``anchors`` is a condition on the column
    id, which is vec_id. Each component x counts as floor(256 * x), and the
    score is the inner product. An anchor's positives are its best
    ``positives`` other rows of the same label. For each of them, returns the
    best ``negatives`` rows of other labels whose score lies within ``window``
    percent of the positive's: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score. Equal scores rank by
    vec_id. A positive with a negative score has no such window. Rows without
    vec_id or label, and vectors that are null or empty or hold null, NaN or
    infinite components, take no part. Shorter vectors count as if zeros
    followed. Rows that repeat a vec_id count once. An empty table gives an
    empty result.
    """
    whole = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = written(
        embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).filter(whole)
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))).alias("row"))
        .select("id", "row.label", "row.embedding"), "labelled-vectors")
    index, placed = _index(rows)
    asked = rows.filter(anchors)
    limits = lambda key, score, low, high: F.struct(key.alias("key"), score.alias("key_score"), low.alias("low"), high.alias("high"))
    number = lambda value: F.lit(value).cast("long")
    best = _search(
        index, placed, asked.withColumn("windows", F.array(limits(number(0), number(0), number(-ANY_SCORE), number(ANY_SCORE)))), True, positives)
    # Whole percents of a score, rounded towards the inside of the window.
    low, high = (F.expr(f"(score * {part} {more}) - pmod(score * {part} {more}, 100)") / 100 for part, more in ((window[0], "+ 99"), (window[1], "")))
    windows = (
        best.select("anchor_id", limits(F.col("id"), F.col("score"), low.cast("long"), high.cast("long")).alias("window"))
        .filter("window.low <= window.high").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("window").alias("windows")))
    found = _search(index, placed, asked.join(windows, "id").select("id", "label", "embedding", "windows"), False, negatives)
    return found.select("anchor_id", F.col("key").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                        F.col("key_score").alias("positive_score"), F.col("score").alias("negative_score"))
