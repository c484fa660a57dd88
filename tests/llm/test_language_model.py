import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from worklens.llm import language_model


def brute_force(rows, learned):
    tokens = lambda text: (text or "").lower().split() + [None]
    counts = Counter(x for i, text in rows if learned(i) for x in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    score = lambda text: sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in tokens(text))
    return {i: (len(tokens(text)), sum(counts[x] > 0 for x in tokens(text)), total, pytest.approx(score(text))) for i, text in rows}


def test_scores(spark, documents, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 300)
    rng = random.Random(1)
    follow = {i: rng.choices(range(60), k=3) for i in range(60)}
    rows = []
    for i in range(400):
        words, at = [], rng.randrange(60)
        for _ in range(rng.randrange(80)):
            at = rng.choice(follow[at])
            words.append(f"W{at}" if rng.random() < 0.9 else f"rare{rng.randrange(5000)}")
        rows.append((i, " ".join(words)))
    rows += [(500, None), (501, ""), (502, "unseen words only"), (510, None)]
    found = language_model.score_texts(documents(rows), F.col("doc_id") % 10 != 0).collect()
    assert {x.doc_id: (x.n_tokens, x.n_known, x.train_tokens, x.base_score) for x in found} == brute_force(rows, lambda i: i % 10 != 0)
    held_out = [x for x in found if not x.learned]
    assert sum(x.score for x in held_out) > 0.75 * sum(x.base_score for x in held_out)


def test_every_word_follows_from_the_one_before(spark, documents):
    # Four times as many equally frequent words as the classes hold, and each mostly has the same successor.
    rng, n = random.Random(1), 4 * language_model.MODEL_WORDS
    rows = []
    for i in range(1500):
        at, words = rng.randrange(n), []
        for _ in range(60):
            at = (at * 5 + 3) % n if rng.random() < 0.95 else rng.randrange(n)
            words.append(f"w{at}")
        rows.append((i, " ".join(words)))
    found = language_model.score_texts(documents(rows), F.col("doc_id") % 10 != 0).collect()
    held_out = [x for x in found if not x.learned]
    assert sum(x.score for x in held_out) > 0.7 * sum(x.base_score for x in held_out)


def test_path_probabilities_sum_to_one():
    import numpy as np

    rng = np.random.default_rng(1)
    paths = language_model.Paths.to(rng.random(300))
    before = rng.integers(0, 1 << 62, (2, 1))
    logs = language_model.path_logs(paths, rng.standard_normal(1 << 12).astype(np.float32), np.arange(300), np.repeat(before, 300, axis=1))
    assert np.isclose(np.exp(logs).sum(), 1, atol=1e-4)


def test_probabilities_sum_to_one():
    import numpy as np

    rng = np.random.default_rng(1)
    weights = rng.standard_normal((language_model.FEATURE_ROWS, language_model.CLASSES + 1 + language_model.MODEL_WORDS))
    classes, words = map(np.exp, language_model.log_probabilities(weights, np.arange(50)))
    inside = words.reshape(50, language_model.CLASSES, -1).sum(axis=2)
    assert np.allclose(classes.sum(axis=1), 1) and np.allclose(inside, 1)


def test_nothing_to_learn_from(spark, documents):
    found = language_model.score_texts(documents([(None, "a b"), (1, "a")]), F.lit(None).cast("boolean")).collect()
    assert sorted((x.n_tokens, x.n_known, x.train_tokens) for x in found) == [(2, 0, 0), (3, 0, 0)]
    assert language_model.score_texts(documents([(1, "a")]).limit(0), F.lit(True)).count() == 0
