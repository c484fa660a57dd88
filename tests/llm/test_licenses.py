import random
import re

from worklens.llm import licenses


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def brute_force(text):
    words = words_of(text)
    return len(words), sorted((label, at) for phrase, label in licenses.PHRASES for at in range(len(words))
                              if words[at:at + len(phrase.split())] == phrase.split())


def test_every_place_of_a_phrase(spark, documents):
    rng = random.Random(4)
    bits = ["MIT", "license", "apache", "general", "PUBLIC", "license,", "x", "é", "mit-license", "the", "of", "GNU General Public License"]
    rows = [(i, rng.choice([" ", "\n", " - "]).join(rng.choices(bits, k=rng.randrange(40)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "mit"), (None, "MIT license"), (5, "mit license")]
    found = licenses.find_licenses(documents(rows)).collect()
    flat = lambda i, n, places: (i or -1, n, places)
    assert sorted(flat(x.doc_id, x.n_words, sorted((s.label, s.first_word) for s in x.statements if s.phrase)) for x in found) == sorted(
        flat(i, *brute_force(text)) for i, text in rows)
    assert licenses.find_licenses(documents(rows).limit(0)).count() == 0


def test_notices_match_with_small_changes(spark, documents):
    notice, label = licenses.NOTICES[3]
    words = notice.split()
    rows = [(1, "some words " + notice), (2, " ".join(words[:9] + ["really"] + words[9:])), (3, " ".join(words[:6])), (4, " ".join(sorted(words))), (5, "Licensed under CC BY-NC 4.0.")]
    found = {x.doc_id: {s.label for s in x.statements} for x in licenses.find_licenses(documents(rows)).collect()}
    assert found == {1: {label}, 2: {label}, 3: set(), 4: set(), 5: {"cc-by"}}


def test_repeated_words_of_a_notice_are_no_statement(spark, documents):
    notice, label = licenses.NOTICES[1]
    rows = [(1, "licensed under GPL, licensed under MIT, licensed under BSD"), (2, "the license " * 20), (3, "the license " * 20 + notice + " the license" * 20)]
    found = {x.doc_id: [tuple(s) for s in x.statements] for x in licenses.find_licenses(documents(rows)).collect()}
    assert found[1] == found[2] == []
    assert [x[0] for x in found[3]] == [label] and found[3][0][-1] == 1 and 36 <= found[3][0][2] <= 40
