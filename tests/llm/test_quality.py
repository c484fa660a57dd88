import random

import numpy as np
from pyspark.sql import functions as F

from worklens.llm import quality


def text(rng, good):
    words = ["".join(rng.choices("aeinrst", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 90))]
    return " ".join(words).capitalize() + "." if good else rng.choice(["###", "!!", " |"]).join(words).upper()


def test_held_out_accuracy(spark, documents):
    rng = random.Random(1)
    truth = {i: rng.random() < 0.8 for i in range(1200)}
    rows = [(i, text(rng, good)) for i, good in truth.items()]
    labels = spark.createDataFrame([(i, int(good)) for i, good in truth.items() if i % 2] + [(None, 1), (7, None), (9999, 1)], "doc_id long, quality int")
    model = quality.train(documents(rows), labels, F.col("doc_id") % 5 != 0)
    assert 0.7 < model.prior < 0.95
    odd = [(5000, None), (None, ""), (5001, "x" * 50000)]
    scores = {x.doc_id: x.score for x in quality.score_quality(documents(rows + odd), model).collect()}
    held_out = [i for i in truth if i % 5 == 0]
    assert np.mean([(scores[i] >= 0.3) == truth[i] for i in held_out]) > 0.97
    assert len(scores) == len(rows + odd) and all(0 <= x <= 1 for x in scores.values())
    good = quality.good_documents(documents(rows + odd), model, 0.3)
    assert good.columns == documents(rows).columns
    assert {x.doc_id for x in good.collect()} - {None, 5000, 5001} == {i for i in truth if scores[i] >= 0.3}


def test_without_labels_every_score_is_one_half(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train(documents([(1, "a")]), labels, F.lit(True))
    assert [x.score for x in quality.score_quality(documents([(1, "a"), (2, None)]), model).collect()] == [0.5, 0.5]
    assert quality.score_quality(documents([(1, "a")]).limit(0), model).count() == 0
