import random
from collections import Counter

import pytest

from worklens.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def brute_force_targets(sizes):
    names = sorted(sizes, key=lambda x: (x is None, (x or "").encode()))
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    left, open_names, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_names:
        total = sum(weight[x] for x in open_names)
        full = {x for x in open_names if left * weight[x] / total > 2 * sizes[x]}
        if not full:
            return target | {x: left * weight[x] / total for x in open_names}
        target |= {x: 2.0 * sizes[x] for x in full}
        left -= sum(2 * sizes[x] for x in full)
        open_names -= full
    return target


def test_words_taken_come_near_the_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(1.2) * 5)), rng.choice(["a", "a", "a", "a", "b", "é", "Z", None]), "x") for i in range(3000)]
    rows += [(None, "x y", "b", "x"), (5000, None, "a", "x"), (5001, "", "empty", "x"), (5002, " x ", "b", None), (5002, " x ", "b", None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix_sources(frame).collect()
    assert len(found) == len(rows)
    source = {i: name for i, _, name, _ in rows}
    sizes = Counter()
    for _, text, name, _ in rows:
        sizes[name] += len((text or "").split())
    expected = brute_force_targets(sizes)
    taken, of, largest = Counter(), {}, Counter()
    for x in found:
        assert 0 <= x.copies <= 2
        name = source[x.doc_id]
        taken[name] += x.size * x.copies
        of[name] = (x.source_size, x.target)
        largest[name] = max(largest[name], x.size)
    for name, (size, target) in of.items():
        assert size == sizes[name] and target == pytest.approx(expected[name])
        assert abs(taken[name] - target) <= 0.02 * target + largest[name]
    assert sorted(found, key=str) == sorted(mixing.mix_sources(frame.repartition(5)).collect(), key=str)


def test_documents_repeat_in_their_own_columns(spark):
    rows = [(i, "a b c", "only", str(i)) for i in range(10)]
    frame = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mixed_documents(frame)
    assert mixed.columns == frame.columns
    assert 14 <= mixed.count() <= 16 and all(x.size == str(x.doc_id) for x in mixed.collect())
    assert mixing.mixed_documents(frame.limit(0)).count() == 0


def test_columns_named_like_working_ones_stay(spark):
    frame = spark.createDataFrame([(i, "a b", "s", i, -i, "x", 0.5) for i in range(9)],
                                  "doc_id long, text string, source string, _size long, _start long, row string, `_copy.x` double")
    mixed = mixing.mixed_documents(frame)
    assert mixed.columns == frame.columns and set(mixed.collect()) <= set(frame.collect()) and mixed.count() > 9
