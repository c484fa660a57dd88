import numpy as np
import pytest
from pyspark.sql import functions as F

from worklens.llm import top_matches

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, every, k):
    good = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in rows
            if i is not None and v and None not in v and np.isfinite(v).all()}
    out = []
    for i in good:
        if i % every == 0:
            best = sorted((-int(good[i] @ good[j]), j) for j in good if j != i and len(good[i]) == len(good[j]))[:k]
            out += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1024, 20])
def test_matches_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(top_matches, "BLOCK_QUERIES", block)
    monkeypatch.setattr(top_matches, "FEW", 1)
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(8).astype(np.float32).tolist()) for i in range(200)]
    rows += [(i, rows[3][1]) for i in range(200, 290)]
    rows += [(300, None), (301, []), (302, [None] * 8), (303, [float("nan")] * 8), (305, [1.0, 2.0]), (306, [3.0, 1.0]), (310, [1e6] * 8)]
    frame = spark.createDataFrame([(*row, 1, "x") for row in [*rows, rows[0], (None, rows[1][1])]], SCHEMA)
    found = top_matches.top_matches(frame, F.col("id") % 5 == 0, 4)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5, 4)
    assert top_matches.top_matches(frame.limit(0), F.col("id") % 5 == 0, 4).count() == 0
