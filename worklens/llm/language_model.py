"""Scoring texts with a hashed maximum-entropy language model.

The model predicts each word from the two before it. Their n-gram and skip
features are hashed to rows of weights. The frequent words are dealt into
classes: a softmax picks the class, a second one the word in it. All other
words share a last class. In it a path of binary choices leads to each word that
isn't rare, and to small groups of rare words with similar hashes, among which each
word's count decides. A choice starts from how often either side occurs, which
weights of the two words before it then shift. Those weights are found by hashing,
so every word has them, however rare it is, and their number grows with the corpus.

The classes need the corpus only once: the counts of every pair of preceding
words with the word that follows are a table of bounded size, and each gradient
update is summed over the partitions of that table. For the paths every task learns
from its own texts in one pass and keeps how certain each weight is, by which the
weights of all tasks are averaged. Words that aren't frequent are looked up in a
join, in which no single word can have more than a hundred-thousandth of all tokens.
"""

from __future__ import annotations

import dataclasses
import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.llm.groups import written
from worklens.llm.words import hash_words, mix, slices

#: Words the model predicts one by one, the most frequent ones; the classes have equal numbers.
MODEL_WORDS, CLASSES = 128, 8
CLASS_WORDS = MODEL_WORDS // CLASSES
#: What stands for any other word, and for what comes before a text.
OTHER, BEFORE = MODEL_WORDS, MODEL_WORDS + 1
IDS = MODEL_WORDS + 2
FEATURE_ROWS = 1 << 12
UPDATES, STEP = 6, 0.5
#: A word with at least one in so many tokens is frequent, so there are no more frequent words than this.
FREQUENT = 100_000
#: Rare words that share a path, about, and the most such paths.
SHARED, MOST_SHARED = 4, 1 << 15
#: The paths have a weight for so many tokens, within these bounds.
TOKENS_PER_WEIGHT, FEWEST_WEIGHTS, MOST_WEIGHTS = 16, 1 << 16, 1 << 22
#: Part of a full step that each weight of a choice takes, and tokens between steps.
PATH_STEP, STEP_TOKENS = 0.5, 2_000
#: Weights that are averaged together.
BLOCK = 1 << 16
SMOOTHING = 0.1
#: The token that ends every text.
END = 0
#: Tokens that a task gathers before it counts them and passes the counts on.
TASK_TOKENS = 3_000_000
#: Tokens whose paths are followed at once, which bounds the working arrays.
TOKENS_AT_ONCE = 10_000


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and the end of each text, and the bounds of each text's tokens."""
    words = hash_words(texts)
    bounds = words.bounds + np.arange(len(words.bounds))
    tokens = np.zeros(bounds[-1], np.int64)
    inside = np.ones(bounds[-1], bool)
    inside[bounds[1:] - 1] = False
    tokens[inside] = words.hashes.view(np.int64)
    tokens[~inside] = END
    return tokens, bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *waiting]), return_counts=True)
        waiting.clear()
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "count"])

    for batch in batches:
        for start, end in slices(batch.column("text")):
            waiting.append(_tokens(batch.column("text").slice(start, end - start))[0])
            if sum(map(len, waiting)) > TASK_TOKENS:
                yield counted()
    yield counted()


@dataclasses.dataclass(frozen=True)
class Frequent:
    """The frequent words with their counts, and the ids of those in the model."""

    words: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> Frequent:
        tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        rows = counts.filter(F.col("count") * FREQUENT >= tokens).orderBy(F.desc("count"), "word").collect()
        ids = {row.word: min(rank, OTHER) for rank, row in enumerate(rows)}
        rows = sorted(rows, key=lambda row: row.word)
        return cls(np.array([row.word for row in rows], np.int64), np.array([row["count"] for row in rows], np.int64),
                   np.array([ids[row.word] for row in rows], np.int64), tokens, distinct)

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(model id, count) of each token, with a count of -1 where it isn't frequent."""
        if not len(self.words):
            return np.full(len(tokens), OTHER), np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        same = self.words[at] == tokens
        return np.where(same, self.ids[at], OTHER), np.where(same, self.counts[at], -1)

    def contexts(self, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(model id, number of the two ids before it, count) of each token."""
        ids, counts = self.find(tokens)
        before = [np.concatenate([np.full(n, BEFORE), ids[:-n]])[: len(ids)] for n in (1, 2)]
        before[0][bounds[:-1]] = BEFORE
        before[1][bounds[:-1]] = BEFORE
        second = bounds[:-1] + 1
        before[1][second[second < bounds[1:]]] = BEFORE
        return ids, before[0] * IDS + before[1], counts


@dataclasses.dataclass(frozen=True)
class Paths:
    """The choices that lead to each leaf, one leaf after the other.

    ``sides`` is 1 or -1, ``odds`` the logarithm of the odds for that side, and
    ``marks`` a hash of the place where the choice is made. Up to four choices in
    a row differ in the last four bits only, so their weights lie together in memory.
    """

    starts: np.ndarray
    sides: np.ndarray
    odds: np.ndarray
    marks: np.ndarray

    @classmethod
    def to(cls, sizes: np.ndarray) -> Paths:
        """Huffman's tree: the larger a leaf, the fewer choices lead to it."""
        heap = [(size, leaf) for leaf, size in enumerate(sizes.tolist())]
        heapq.heapify(heap)
        parent, side, odds = (np.zeros(2 * len(sizes) - 1, kind) for kind in (np.int64, np.float32, np.float32))
        for place in range(len(sizes), len(parent)):
            less, left = heapq.heappop(heap)
            more, right = heap[0]
            heapq.heapreplace(heap, (less + more, place))
            parent[[left, right]] = place
            side[[left, right]] = -1, 1
            odds[[left, right]] = math.log(less / more), math.log(more / less)
        top, within = list(range(len(parent))), [1] * len(parent)
        for place, (up, right) in reversed([*enumerate(zip(parent[:-1].tolist(), (side[:-1] > 0).tolist()))]):
            if within[up] < 8:
                top[place], within[place] = top[up], 2 * within[up] + right
        marks = (mix(np.array(top, np.uint64) + np.uint64(1)) >> np.uint64(1)).astype(np.int64) & ~15 | np.array(within)
        at, leaf, steps = np.arange(len(sizes)), np.arange(len(sizes)), []
        while len(at := at[(up := at < len(parent) - 1)]):
            leaf = leaf[up]
            steps.append((leaf, at))
            at = parent[at]
        leaves, places = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*steps) if steps else ((), ())))
        places = places[np.argsort(leaves, kind="stable")]
        starts = np.concatenate([[0], np.cumsum(np.bincount(leaves, minlength=len(sizes)))])
        return cls(starts, side[places], odds[places], marks[parent[places]])


@dataclasses.dataclass(frozen=True)
class Others:
    """The words outside the model: those with a path each, the sizes of the paths that rare ones share, and all paths."""

    words: np.ndarray
    shared: np.ndarray
    paths: Paths

    @classmethod
    def of(cls, counts: DataFrame, frequent: Frequent) -> Others:
        number = min(1 << ((frequent.distinct - len(frequent.words)) // SHARED).bit_length(), MOST_SHARED)
        rows = (counts.filter(F.col("count") * FREQUENT < frequent.tokens).groupBy(F.col("word").bitwiseAND(F.lit(number - 1)).alias("path"))
                .agg((F.sum("count") + SMOOTHING * F.count("*")).alias("size")).collect())
        # On every shared path there may also be a word that was never seen.
        shared = np.full(number, SMOOTHING)
        for row in rows:
            shared[row["path"]] += row["size"]
        outside = frequent.ids == OTHER
        return cls(frequent.words[outside], shared, Paths.to(np.concatenate([frequent.counts[outside], shared])))

    def find(self, tokens: np.ndarray, bounds: np.ndarray, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The paths to the tokens at some places, and hashes of the word before each and of the one before that."""
        found = tokens[outside]
        leaves = len(self.words) + (found & (len(self.shared) - 1))
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
            leaves = np.where(self.words[at] == found, at, leaves)
        place = outside - bounds[np.searchsorted(bounds, outside, side="right") - 1]
        before = [np.where(place >= n, tokens[outside - n], BEFORE).astype(np.uint64) + np.uint64(n) for n in (1, 2)]
        return leaves, (mix(np.stack(before)) >> np.uint64(1)).astype(np.int64)


def _count_contexts(frequent: Frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(IDS * IDS * IDS, np.int64)
        for batch in batches:
            for start, end in slices(batch.column("text")):
                ids, contexts, _ = frequent.contexts(*_tokens(batch.column("text").slice(start, end - start)))
                np.add.at(counts, contexts * IDS + ids, 1)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some // IDS), pa.array(some % IDS), pa.array(counts[some])], ["context", "next", "count"])

    return count


def feature_rows(contexts: np.ndarray) -> np.ndarray:
    """Rows of weights for each context: none before it, one word, the word before that, and both."""
    one, other = contexts // IDS, contexts % IDS
    keys = np.stack([np.zeros_like(one), one + 1000, other + 2000, contexts + 3000], axis=1).astype(np.uint64)
    hashed = mix(keys) % np.uint64(FEATURE_ROWS - 1) + np.uint64(1)
    hashed[:, 0] = 0
    return hashed.astype(np.int64)


def _log_softmax(values: np.ndarray) -> np.ndarray:
    values = values - values.max(axis=-1, keepdims=True)
    return values - np.log(np.exp(values).sum(axis=-1, keepdims=True))


def log_probabilities(weights: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural logarithms of the probability of each class, and of each word within its class."""
    sums = weights[feature_rows(contexts)].sum(axis=1)
    words = _log_softmax(sums[:, CLASSES + 1:].reshape(-1, CLASSES, CLASS_WORDS))
    return _log_softmax(sums[:, : CLASSES + 1]), words.reshape(-1, MODEL_WORDS)


def _gradient(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each weight acted in a partition of the table, and how often the model expects it to."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, *weights.shape))
        for batch in batches:
            if not batch.num_rows:
                continue
            contexts, place = np.unique(batch.column("context").to_numpy(), return_inverse=True)
            counts = np.zeros((len(contexts), IDS))
            np.add.at(counts, (place, batch.column("next").to_numpy()), batch.column("count").to_numpy())
            words = counts[:, :MODEL_WORDS]
            classes = np.column_stack([words.reshape(-1, CLASSES, CLASS_WORDS).sum(axis=2), counts[:, OTHER]])
            class_p, word_p = map(np.exp, log_probabilities(weights, contexts))
            seen = np.column_stack([classes, words])
            of = np.column_stack([np.repeat(classes.sum(axis=1)[:, None], CLASSES + 1, axis=1), np.repeat(classes[:, :-1], CLASS_WORDS, axis=1)])
            p = np.column_stack([class_p, word_p])
            for rows in feature_rows(contexts).T:
                np.add.at(total[0], rows, seen)
                np.add.at(total[1], rows, of * p)
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["sums"])

    return sums


def train(contexts: DataFrame, frequent: Frequent) -> np.ndarray:
    """Weights after UPDATES gradient updates, starting from the words' own frequencies."""
    weights = np.zeros((FEATURE_ROWS, CLASSES + 1 + MODEL_WORDS))
    own = np.full(MODEL_WORDS, -30.0)
    inside = frequent.ids < OTHER
    own[frequent.ids[inside]] = np.log(frequent.counts[inside])
    others = max(frequent.tokens - frequent.counts[inside].sum(), 1)
    weights[0] = np.concatenate([np.logaddexp.reduce(own.reshape(CLASSES, -1), axis=1), [math.log(others)], own])
    # The table has at most IDS ** 3 rows, so a few partitions hold it at any size of the corpus.
    table = contexts.coalesce(6)
    for _ in range(UPDATES):
        parts = table.mapInArrow(_gradient(weights), "sums binary").collect()
        seen, expected = sum(np.frombuffer(part.sums, np.float32).astype(float) for part in parts).reshape(2, *weights.shape)
        # The gradient is seen - expected. On this scale a step of a quarter, as four rows act
        # at a time, never lowers the likelihood; twice that is safe in practice.
        weights = weights + STEP * np.log((seen + 1) / (expected + 1))
    return weights.astype(np.float32)


def _choices(paths: Paths, weights: np.ndarray, leaves: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """The choices that lead to each leaf: where its own start, their sides, their weights' places and probabilities."""
    lengths = paths.starts[leaves + 1] - paths.starts[leaves]
    starts = np.cumsum(lengths) - lengths
    at = np.repeat(paths.starts[leaves] - starts, lengths) + np.arange(lengths.sum())
    sides, marks = paths.sides[at], paths.marks[at]
    places = [(np.repeat(hashes, lengths) ^ marks) & (len(weights) - 1) for hashes in before]
    odds = paths.odds[at] + sides * sum(weights[x] for x in places)
    return starts, sides, places, 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def path_logs(paths: Paths, weights: np.ndarray, leaves: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Natural logarithm of each leaf's probability after what comes before it."""
    starts, _, _, chances = _choices(paths, weights, leaves, before)
    # A path without choices, the only one there is, has a probability of 1.
    return np.add.reduceat(np.log(chances), starts) if len(chances) else np.zeros(len(leaves), np.float32)


def _learn(frequent: Frequent, others: Others, size: int, prior: np.float32) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Weights learnt from a task's texts, times their certainty, and the certainty gained."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, certainty = np.zeros(size, np.float32), np.full(size, prior)
        for batch in batches:
            for start, end in slices(batch.column("text")):
                tokens, bounds = _tokens(batch.column("text").slice(start, end - start))
                leaves, before = others.find(tokens, bounds, np.flatnonzero(frequent.find(tokens)[0] == OTHER))
                for at in range(0, len(leaves), STEP_TOKENS):
                    part = slice(at, at + STEP_TOKENS)
                    _, sides, places, chances = _choices(others.paths, weights, leaves[part], before[:, part])
                    missed = 1 - chances
                    for x in places:
                        np.add.at(certainty, x, chances * missed)
                    for x in places:
                        np.add.at(weights, x, np.float32(PATH_STEP) * sides * missed / certainty[x])
        sums = np.stack([weights * certainty, certainty - prior], axis=1)
        for block in range(0, size, BLOCK):
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sums[block : block + BLOCK].tobytes()], pa.binary())], ["block", "sums"])

    return learn


def _average(prior: np.float32) -> Callable[[pa.Table], pa.Table]:
    def average(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_buffer(), np.float32).reshape(-1, 2) for part in parts.column("sums"))
        weights = total[:, 0] / (total[:, 1] + prior)
        return pa.table({"block": parts.column("block").slice(0, 1), "weights": pa.array([weights.tobytes()], pa.binary())})

    return average


def train_paths(texts: DataFrame, frequent: Frequent, others: Others) -> np.ndarray:
    """Weights learnt in one pass over the texts; a power of two of them, by the number of tokens."""
    size = min(max(1 << (frequent.tokens // TOKENS_PER_WEIGHT).bit_length(), FEWEST_WEIGHTS), MOST_WEIGHTS)
    # Certainty before anything is learnt: the more words share a weight by chance, the more it takes to move it.
    prior = np.float32(1 + 2 * frequent.tokens / size)
    # Each task passes all weights on, so there are no more tasks than keep the cores busy.
    tasks = texts.coalesce(2 * texts.sparkSession.sparkContext.defaultParallelism)
    blocks = (tasks.mapInArrow(_learn(frequent, others, size, prior), "block long, sums binary")
              .groupBy("block").applyInArrow(_average(prior), "block long, weights binary").collect())
    weights = np.zeros(size, np.float32)
    for row in blocks:
        weights[row.block : row.block + BLOCK] = np.frombuffer(row.weights, np.float32)
    return weights


def _score(frequent: Frequent, weights: np.ndarray, others: Others, path_weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over the tokens of each text whose counts are known here, and the words to look up."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_logs = np.log10(others.shared)
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                tokens, bounds = _tokens(part.column("text"))
                ids, contexts, counts = frequent.contexts(tokens, bounds)
                some, place = np.unique(contexts, return_inverse=True)
                class_p, word_p = log_probabilities(weights, some)
                known = ids < OTHER
                model = class_p[place, np.where(known, ids // CLASS_WORDS, CLASSES)].astype(float)
                model[known] += word_p[place[known], ids[known]]
                outside = np.flatnonzero(~known)
                leaves, before = others.find(tokens, bounds, outside)
                for at in range(0, len(leaves), TOKENS_AT_ONCE):
                    these = slice(at, at + TOKENS_AT_ONCE)
                    model[outside[these]] += path_logs(others.paths, path_weights, leaves[these], before[:, these])
                model /= math.log(10)
                shares = leaves >= len(others.words)
                model[outside[shares]] -= shared_logs[leaves[shares] - len(others.words)]
                found = counts >= 0
                logs = np.where(found, np.log10(np.maximum(counts, 0) + SMOOTHING), 0.0)
                rare = np.flatnonzero(~found)
                row = np.repeat(np.arange(len(part)), np.diff(bounds))
                words = tokens[rare]
                order = np.lexsort((words, row[rare]))
                words, rows = words[order], row[rare][order]
                first = np.flatnonzero((np.diff(words, prepend=words[:1] - 1) != 0) | (np.diff(rows, prepend=-1) != 0))
                times = np.diff(np.append(first, len(words)))
                offsets = np.searchsorted(rows[first], np.arange(len(part) + 1)).astype(np.int32)
                by_text = lambda values: np.add.reduceat(values, bounds[:-1])
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), part.column("doc_id"), part.column("learn"), pa.array(np.diff(bounds)),
                    pa.array(by_text(found.astype(np.int64))), pa.array(by_text(logs)), pa.array(by_text(model)),
                    pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(words[first]), pa.array(times)], ["word", "times"])),
                ], ["row", "doc_id", "learn", "n_tokens", "n_found", "logs", "model", "rare"])

    return score


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of each text under the model and under plain word frequencies.

    Reads doc_id and text; ``learn``, a condition on doc_id, marks the
    documents to learn from (null counts as false). Tokens are the words
    between white space, A-Z as a-z, and one end. Returns one row per input
    row: doc_id, learned, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (each token's smoothed share of the training
    tokens) and score (the model's). A null text counts as empty and has the
    end only. An empty table gives an empty result.
    """
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(learn, F.lit(False)).alias("learn"), F.col("text").cast("string").alias("text"))
    texts = documents.filter(learn).select(F.col("text").cast("string").alias("text"))
    counts = written(texts.mapInArrow(_count_words, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")), "words")
    frequent = Frequent.of(counts)
    contexts = written(
        texts.mapInArrow(_count_contexts(frequent), "context long, next long, count long")
        .groupBy("context", "next").agg(F.sum("count").alias("count")), "contexts")
    weights = train(contexts, frequent)
    others = Others.of(counts, frequent)
    path_weights = train_paths(texts, frequent, others)
    scored = written(rows.mapInArrow(_score(frequent, weights, others, path_weights), (
        "row long, doc_id long, learn boolean, n_tokens long, n_found long, logs double, model double, "
        "rare array<struct<word: long, times: long>>")), "scores")
    looked_up = (
        scored.select("row", F.inline("rare")).join(counts, "word", "left").groupBy("row")
        .agg(F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("rare_logs"),
             F.sum(F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known")))
    total = math.log10(frequent.tokens + SMOOTHING * (frequent.distinct + 1))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", F.col("learn").alias("learned"), "n_tokens",
        (F.col("n_found") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(frequent.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs - F.col("n_tokens") * total).alias("base_score"),
        (F.col("model") + rare_logs).alias("score"))
