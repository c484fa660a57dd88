"""Text quality by positive-unlabelled learning.

Good texts are known by their labels; any other text may be good or bad. The
classifier minimises the non-negative unbiased risk: the loss on good texts,
plus the loss of calling unlabelled texts bad, less the share of it that good
texts among them cause, which never counts below zero. The share of good texts
among all is estimated from the data.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.llm.words import SPACED, distinct, hash_words, slices

#: Labelled good texts and unlabelled texts that the classifier is fitted on, at most.
SAMPLE = 10_000
STEPS, RATE, DECAY = 1500, 0.05, 1e-4
_SYMBOLS = b"!#$%&*|<>{}[]=_~^\\/@+:;\"'()?.,-"


def _classes() -> np.ndarray:
    """Class of each byte: kinds of characters first, then single symbols, 0 for the rest."""
    classes = np.zeros(256, np.int64)
    classes[ord("a"):ord("z") + 1], classes[ord("A"):ord("Z") + 1] = 1, 2
    classes[ord("0"):ord("9") + 1], classes[0x80:], classes[~SPACED] = 3, 4, 5
    classes[ord("\n")] = 6
    classes[list(_SYMBOLS)] = np.arange(7, 7 + len(_SYMBOLS))
    return classes


_CLASS = _classes()
_N_CLASSES = 7 + len(_SYMBOLS)


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: what it is made of, and how much of it repeats.

    For each class of characters, its part of the text and the same on a
    logarithmic scale; the share of distinct words; word and text length.
    """
    found = np.zeros((len(texts), 2 * _N_CLASSES + 4))
    for start, end in slices(texts):
        part = pc.fill_null(texts.slice(start, end - start).cast(pa.large_binary()), b"")
        lengths = pc.binary_length(part).to_numpy()
        data = np.frombuffer(b"".join(part.to_pylist()), np.uint8)
        row = np.repeat(np.arange(end - start) * _N_CLASSES, lengths)
        counts = np.bincount(row + _CLASS[data], minlength=(end - start) * _N_CLASSES).reshape(-1, _N_CLASSES)
        words = hash_words(texts.slice(start, end - start))
        n_words = np.diff(words.bounds)
        share = counts / np.maximum(lengths, 1)[:, None]
        found[start:end] = np.column_stack([
            share, np.log1p(1000 * share), np.diff(distinct(words).bounds) / np.maximum(n_words, 1),
            np.log1p(lengths / np.maximum(n_words, 1)), np.log1p(n_words), n_words == 0])
    return found


@dataclasses.dataclass(frozen=True)
class Classifier:
    """A linear model on scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        scaled = np.clip((rows - self.mean) / self.scale, -10, 10)
        return 1 / (1 + np.exp(-np.clip(scaled @ self.weights[:-1] + self.weights[-1], -50, 50)))


def _fit(good: np.ndarray, other: np.ndarray, prior: float) -> np.ndarray:
    """Weights that minimise the non-negative risk with a logistic loss; the last one is the offset.

    Where the risk of calling unlabelled texts bad falls below that of the
    good ones among them, its gradient is followed upwards.
    """
    weights = np.zeros(good.shape[1])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        at_good, at_other = good @ weights, other @ weights
        bad_risk = np.logaddexp(0, at_other).mean() - prior * np.logaddexp(0, at_good).mean()
        to_good, to_other = 1 / (1 + np.exp(-at_good)), 1 / (1 + np.exp(-at_other))
        bad_gradient = other.T @ to_other / len(other) - prior * good.T @ to_good / len(good)
        good_gradient = prior * good.T @ (to_good - 1) / len(good)
        gradient = (good_gradient + bad_gradient if bad_risk >= 0 else -bad_gradient) + DECAY * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights = weights - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def estimate_prior(good: np.ndarray, other: np.ndarray) -> float:
    """Share of good texts among the others, from scores of both that tell them apart.

    Above any limit lie at least that share times the part of the good texts
    above it. The smallest such ratio, with a margin for chance, is the estimate.
    """
    limits = np.quantile(good, np.linspace(0, 0.9, 91))
    above_good = (good >= limits[:, None]).mean(axis=1)
    above_other = (other >= limits[:, None]).mean(axis=1)
    margin = np.sqrt(1 / len(good)) + np.sqrt(1 / len(other))
    return float(np.clip(((above_other + margin / 2) / above_good).min(), 0.05, 0.95))


def fit(good: np.ndarray, other: np.ndarray) -> Classifier:
    """A classifier from features of good texts and of texts of unknown quality.

    Without any of either, every text gets a score of one half.
    """
    if not len(good) or not len(other):
        width = 2 * _N_CLASSES + 4
        return Classifier(np.zeros(width), np.ones(width), np.zeros(width + 1), 0.5)
    both = np.concatenate([good, other])
    mean, scale = both.mean(axis=0), np.maximum(both.std(axis=0), 1e-3)
    good, other = (np.column_stack([np.clip((x - mean) / scale, -10, 10), np.ones(len(x))]) for x in (good, other))
    apart = _fit(good, other, 0.5)
    prior = estimate_prior(good @ apart, other @ apart)
    return Classifier(mean, scale, _fit(good, other, prior), prior)


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = features(batch.column("text"))
        lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
        yield pa.RecordBatch.from_arrays([batch.column("good"), lists], ["good", "features"])


def train(documents: DataFrame, labels: DataFrame, learn: Column) -> Classifier:
    """Fit on the documents for which ``learn``, a condition on doc_id, holds.

    ``labels`` has doc_id and quality, 1 for good texts; other labels aren't
    used. At most SAMPLE good and SAMPLE other documents are taken, in the order
    of a hash of their ids, so that runs agree.
    """
    order = F.xxhash64("doc_id")
    known = labels.filter("quality = 1").filter(learn).select("doc_id").distinct().orderBy(order, "doc_id").limit(SAMPLE)
    others = documents.filter("doc_id is not null").filter(learn).select("doc_id").orderBy(order, "doc_id").limit(SAMPLE)
    ids = known.withColumn("good", F.lit(True)).union(others.withColumn("good", F.lit(False)))
    # Both lists of ids are bounded by SAMPLE, so the documents are read without a shuffle.
    found = (
        documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(ids), "doc_id")
        .select("good", "text").mapInArrow(_features_of, "good boolean, features array<double>").toArrow())
    rows = np.array(found["features"].combine_chunks().flatten()).reshape(len(found), -1)
    good = np.array(found["good"].combine_chunks(), bool)
    order = np.lexsort(rows.T[::-1]) if len(rows) else np.zeros(0, int)
    return fit(rows[order][good[order]], rows[order][~good[order]])


def _scores(model: Classifier) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return score


def score_quality(documents: DataFrame, model: Classifier) -> DataFrame:
    """doc_id and score (0 to 1, higher for better texts) of each row.

    Reads doc_id and text; other columns play no part. Null and empty texts
    are scored like any other. An empty table gives an empty result.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scores(model), "doc_id long, score double")


def good_documents(documents: DataFrame, model: Classifier, least: float) -> DataFrame:
    """The documents with a score of ``least`` or more, in all their columns.

    Rows without a doc_id are judged by their text too.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.names.index("text")).cast(pa.string())
            yield batch.filter(pa.array(model.score(features(texts)) >= least))

    return documents.mapInArrow(keep, documents.schema)
