import hashlib
import itertools
import random
import re

import pytest

from worklens.llm import conversation_repair as repair
from worklens.llm import jobs

SCHEMA = "conv_id long, turn long, role string, text string, audit string, symbols int"
WHOLE = re.compile("(s?(ua)+)?")


def fault(role, text, seen):
    end = text.strip(repair.SPACE)[-1:]
    return "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None


def all_repairs(rows):
    """Every way to edit the rows with at most two inserts, as (cost, audit, repaired rows)."""
    faults, seen = [], set()
    for role, text in rows:
        faults.append(fault(role, text, seen))
        seen.add((role, text))
    steps = []
    for (role, text), wrong in zip(rows, faults, strict=True):
        more = 5 * (wrong == "truncated")
        keep = [] if wrong in ("blank", "duplicate") else [(more, "K", [(role, text)]), *((1 + more, "R", [(x, text)]) for x in ("user", "assistant"))]
        steps.append([(2, "D", []), *keep])
    new = [(5, "I", [(x, "")]) for x in ("user", "assistant")]
    for n in range(3):
        for places in itertools.combinations_with_replacement(range(len(rows) + 1), n):
            order = []
            for at in range(len(rows) + 1):
                order += [new] * places.count(at) + ([steps[at]] if at < len(rows) else [])
            for edits in itertools.product(*order):
                turns = [turn for edit in edits for turn in edit[2]]
                if WHOLE.fullmatch("".join(role[:1] or "-" for role, _ in turns)):
                    yield sum(x[0] for x in edits), "".join(x[1] for x in edits), turns


def digest(turns):
    return hashlib.sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest()


@pytest.mark.parametrize("rounds", [8, 0])
def test_repairs_equal_brute_force(spark, monkeypatch, rounds):
    monkeypatch.setattr(repair, "ROUNDS", rounds)
    rng = random.Random(3)
    # Turns made up for the test.
    texts = ["Hello.", "So what?", "cut off", " \t", "", "Long text! "]
    conversations = {i: [(rng.choice(["user", "assistant", "system", "tool", "user", "assistant"]), rng.choice(texts) + (str(n) + "." if rng.random() < .5 else ""))
                         for n in range(rng.randint(1, 5))] for i in range(60)}
    rows = [(i, n * 2, role, text, "x", 1) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {x["conv_id"]: x for x in jobs.conversation_repairs(frame, spark.range(-1, 60).withColumnRenamed("id", "conv_id")).collect()}
    assert len(found) == 61 and tuple(found[-1]) == (-1, 0, 0, 0, 0, 0, 0, "", digest([]))
    for i, turns in conversations.items():
        cost, audit, left = min(all_repairs(turns), key=lambda x: x[:2])
        assert (found[i]["cost"], found[i]["audit"], found[i]["repaired_sha256"]) == (cost, audit, digest(left)), turns
        faults = [fault(*turn, turns[:n]) for n, turn in enumerate(turns)]
        assert [found[i][x] for x in ("blank", "duplicate", "truncated")] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(turns)]
        assert found[i]["illegal"] == sum(x not in ("su", "ua", "au") for x in pairs) and found[i]["gaps"] == len(turns) - 1


def test_odd_turns(spark):
    rows = [(1, None, "user", "Hi.", "", 0), (1, 4, "user", "Hi.", "", 0), (1, 4, "user", "Hi.", "", 0), (1, 6, "assistant", "Yes.", "", 0),
            (2, None, None, None, "", 0), (None, 1, "user", "Hi.", "", 0)]
    rows += [(3, n, "user" if n % 2 == 0 else "assistant", f"Turn {n}.", "", 0) for n in range(20001)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {x["conv_id"]: tuple(x)[1:] for x in repair.repair_conversations(frame).collect()}
    assert found[1] == (1, 0, 2, 0, 2, 4, "KDDK") and found[2] == (0, 1, 0, 0, 0, 2, "D")
    assert found[3] == (0, 0, 0, 0, 0, 2, "K" * 20000 + "D") and len(found) == 3
    assert repair.repair_conversations(frame.limit(0)).count() == 0
    left = repair.repaired_turns(frame, repair.repair_conversations(frame)).filter("conv_id = 1").collect()
    assert [tuple(x) for x in left] == [(1, 0, "K", "user", "Hi."), (1, 1, "K", "assistant", "Yes.")]
