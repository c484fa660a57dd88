import numpy as np
import pytest
from pyspark.sql import functions as F

from worklens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, windows int"


def brute_force(rows, every):
    """Every score of every anchor, sorted."""
    good = {i: (np.floor(np.array(v, np.float32).astype(float) * 256).astype(int), label) for i, v, label in rows
            if i is not None and label is not None and v and None not in v and np.isfinite(v).all()}
    out = []
    for anchor in (i for i in good if i % every == 0):
        vector, label = good[anchor]
        scored = sorted((-int(vector @ other), i) for i, (other, _) in good.items() if i != anchor)
        for s, positive in [x for x in scored if good[x[1]][1] == label][:5]:
            fit = [x for x in scored if good[x[1]][1] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
            out += [(anchor, positive, rank, i, -s, -negative) for rank, (negative, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize(("sample", "split", "cell"), [(4096, 256, 16384), (100, 8, 7)])
def test_negatives_equal_brute_force(spark, monkeypatch, sample, split, cell):
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", sample)
    monkeypatch.setattr(hard_negatives, "SPLIT_ROWS", split)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cell)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 8))
    rows = [(i, (centres[i % 6] + rng.standard_normal(8) * 0.6).astype(np.float32).tolist(), int(rng.integers(4))) for i in range(400)]
    rows += [(i, rows[10][1], i % 4) for i in range(400, 520)]
    rows += [(600, None, 1), (605, [], 1), (610, [None] * 8, 1), (615, [float("nan")] * 8, 1), (620, rows[1][1], None), (625, [1e5] * 8, 7)]
    frame = spark.createDataFrame([(*row, "x", 0) for row in [*rows, rows[0], (None, rows[1][1], 1)]], SCHEMA)
    found = hard_negatives.hard_negatives(frame, F.col("id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5)


def test_empty_table_and_far_subtrees(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, F.col("id") % 5 == 0).count() == 0
    rng = np.random.default_rng(2)
    rows = np.repeat(rng.standard_normal((20, 16)) * 1000, 50, axis=0) + rng.standard_normal((1000, 16))
    tree = hard_negatives.Tree.over(rows, np.sqrt((rows**2).sum(axis=1).max()))
    for number, way, _, apart in tree.visit(tree.raised(rows)):
        tree.nodes[number].low[:, way], tree.nodes[number].high[:, way] = apart.min(axis=0), apart.max(axis=0)
    leaves, score = tree.leaves(rows), rows[:1] @ rows.T
    reached = {leaf for leaf, _ in tree.reached(rows[:1], np.array([np.sort(score[0])[-20]]), np.array([score.max()]))}
    assert set(leaves[np.argsort(-score[0])[:20]]) <= reached and len(reached) < len(set(leaves)) / 2
