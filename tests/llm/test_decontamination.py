import re

import pytest

from worklens.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [("a", PASSAGE.title()), ("b", "Short, café!"), ("c", None), ("d", "..."), (None, "alpha beta"), ("b", "Short, café!"), ("e", PASSAGE)]
TEXTS = [
    (1, f"Before. {PASSAGE.replace(' ', ', ')} after"), (2, "one two three four five six seven eight nine"), (3, None), (4, ""),
    (5, "a SHORT café, short; CAFÉ"), (6, "alpha beta"), (7, f"{PASSAGE} {PASSAGE} short café"), (7, f"x {PASSAGE}"), (None, "short café"),
    (8, "three four five six seven eight nine ten eleven twelve " * 3000), (9, "short"),
]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def brute_force(text):
    own, hit, found = words(text), set(), set()
    for item, content in ITEMS:
        theirs = words(content)
        length = min(10, len(theirs))
        windows = {tuple(theirs[i:i + length]) for i in range(len(theirs) - length + 1)} if theirs and item else set()
        for i in range(len(own) - length + 1):
            if tuple(own[i:i + length]) in windows:
                hit |= set(range(i, i + length))
                found.add(item)
    return len(own), hit, sorted(found)


@pytest.mark.parametrize("block", [1_000_000, 3])
def test_passages_equal_brute_force(spark, documents, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    found = decontamination.find_contamination(documents(TEXTS), benchmark).collect()
    hit = lambda spans: {i for first, last in spans for i in range(first, last + 1)}
    order = lambda rows: sorted(rows, key=lambda x: (str(x[0]), x[1]))
    assert order((x["doc_id"], x["n_words"], hit(x["spans"]), x["items"]) for x in found) == order(
        (doc_id, *brute_force(text)) for doc_id, text in TEXTS)


def test_removal(spark, documents):
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    frame = documents(TEXTS)
    cut = decontamination.remove_contamination(frame, benchmark)
    assert cut.columns == frame.columns
    texts = [x["text"] for x in cut.collect()]
    assert texts[0] == "Before.  after" and texts[1] == TEXTS[1][1] and texts[2] is None and texts[4] == "a , short; CAFÉ"
    assert texts[6] == "" and not texts[9].strip()
    left = decontamination.remove_contamination(frame, benchmark, whole_documents=True)
    assert [x["doc_id"] for x in left.collect()] == [2, 3, 4, 6, 9]
    assert decontamination.remove_contamination(frame, benchmark.limit(0)).collect() == frame.collect()
    assert decontamination.find_contamination(frame.limit(0), benchmark).count() == 0
