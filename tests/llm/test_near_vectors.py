import numpy as np
import pytest
from pyspark.sql import functions as F

from worklens.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def brute_force(rows):
    good = {i: np.array(v, float) for i, v, label in rows
            if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    label = {i: x for i, _, x in rows}
    cosine = lambda a, b: a @ b / np.sqrt(a @ a) / np.sqrt(b @ b)
    links = {i: [j for j in good if j != i and label[i] == label[j] and len(good[i]) == len(good[j]) and cosine(good[i], good[j]) >= 0.98]
             if i in good else [] for i in label}
    component = {i: i for i in label}
    for _ in label:
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in label}
    return {i: (len(links[i]), component[i], component[i] == i) for i in label}


@pytest.mark.parametrize("room", [1000, 15])
def test_links_equal_brute_force(spark, monkeypatch, room):
    monkeypatch.setattr(near_vectors, "PART_VECTORS", room)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 16))
    rows = []
    for i in range(240):
        at = 0 if i % 4 == 0 else rng.integers(30)
        rows.append((i, (centres[at] + rng.standard_normal(16) * 0.12 * rng.random()).astype(np.float32).tolist(), int(i % 8 > 4)))
    rows += [(300, None, 1), (301, [], 1), (302, [0.0] * 16, 1), (303, [None] + [1.0] * 15, 1), (304, [float("nan")] * 16, 1),
             (305, [float("inf")] * 16, 1), (306, rows[0][1], None), (307, rows[0][1], None), (308, [1.0, 2.0], 0), (309, [2.0, 4.0], 0)]
    found = near_vectors.near_vectors(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)).collect()
    assert {x.vec_id: (x.n_links, x.component_id, x.kept) for x in found} == brute_force(rows)


def test_repeated_rows_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (None, [1.0, 0.0], 1, ""), (2, [2.0, 0.0], 1, "")], SCHEMA)
    assert sorted(map(tuple, near_vectors.near_vectors(frame).collect())) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert near_vectors.near_vectors(frame.limit(0)).count() == 0


def test_similar_pairs_in_a_crowd_of_moderately_similar_vectors(spark):
    rng = np.random.default_rng(5)
    centre = near_vectors.unit(rng.standard_normal((1, 64)))
    crowd = near_vectors.unit(np.sqrt(0.8) * centre + np.sqrt(0.2) * near_vectors.unit(rng.standard_normal((3100, 64))))
    crowd[3001::2] = near_vectors.unit(crowd[3000::2] + 0.1 * near_vectors.unit(rng.standard_normal((50, 64))))
    rows = [(i, vector.tolist(), 0, "") for i, vector in enumerate(crowd)]
    found = {x.vec_id: x.component_id for x in near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: i - i % 2 if i >= 3000 else i for i in range(3100)}


def test_comparisons_per_vector_stay_level_as_a_crowd_grows(spark):
    rng = np.random.default_rng(6)
    centre = near_vectors.unit(rng.standard_normal((1, 64)))
    compared = {}
    for size in (1500, 6000):
        crowd = near_vectors.unit(np.sqrt(0.8) * centre + np.sqrt(0.2) * near_vectors.unit(rng.standard_normal((size, 64))))
        rows = spark.createDataFrame(list(enumerate(crowd.tolist())), "id long, embedding array<double>")
        pairs = spark.sparkContext.accumulator(0)

        def counted(batches):
            for batch in batches:
                for members in batch.column("members"):
                    pairs.add(len(members.values) ** 2)
            yield from ()

        # All in one bucket, as if the first keys had parted none of them.
        keys = rows.select("id", F.lit(1).cast("long").alias("key"))
        assert near_vectors.bucket_links(keys, rows, near_vectors._likely, counted, near_vectors._finer_keys, 100).count() < size / 10
        compared[size] = pairs.value / size
    assert compared[6000] < near_vectors.FINER_TABLES ** 2 * 100 and compared[6000] < 6000 / 4


def test_recall_at_the_threshold():
    rng = np.random.default_rng(4)
    one = near_vectors.unit(rng.standard_normal((3000, 64)))
    side = rng.standard_normal(one.shape)
    side = near_vectors.unit(side - (side * one).sum(axis=1, keepdims=True) * one)
    other = 0.98 * one + np.sqrt(1 - 0.98**2) * side
    assert (near_vectors.bucket_keys(one) == near_vectors.bucket_keys(other)).any(axis=1).mean() > 0.995
