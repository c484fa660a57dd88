import dataclasses
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from worklens.llm import pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TEXTS = ["Hello world", "", " ", "  two  spaces ", "a\n\n b\t", "naïve café ﬁ Å", "日本語 テスト", "🙂 x🙂y", "the." * 50, "thntreor ererwh", "▁", "a▁b ▁ c", "\x00\x7f", "1,234.56 %%%"]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load(PATH)


def texts():
    rng = random.Random(1)
    yield from (x for x in TEXTS if "▁" not in x and x)
    for alphabet in ("abcdeéñ .,-th1Z", ["th", "ing", "er", "an", " ", "re", "on", "the", ".", "ti"], " \n=-_*#a"):
        yield from ("".join(rng.choices(alphabet, k=rng.randrange(1, 40))) for _ in range(3000))


def test_pieces_equal_the_library(vocabulary):
    library, encoder = SentencePieceProcessor(model_file=PATH), pieces.Encoder(vocabulary)
    for text in texts():
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text), text


def test_unigram_path_has_the_highest_score(vocabulary):
    encoder = pieces.Encoder(dataclasses.replace(vocabulary, merges=False))
    score = {vocabulary.pieces[i]: vocabulary.scores[i] for i in vocabulary.plain}
    for text in texts():
        word = text.replace(" ", "").replace("\n", "")[:12]
        if not set(word) <= set(score):
            continue
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[start] + score[word[start:end]] for start in range(end) if word[start:end] in score))
        assert sum(vocabulary.scores[i] for i in encoder.path(word)) == best[-1], word


def test_round_trip(spark, documents, vocabulary):
    rng = random.Random(2)
    rows = list(enumerate([*TEXTS, None, "x" * 100_000, *("".join(map(chr, rng.choices(range(1, 0xD7FF), k=30))) for _ in range(200))]))
    encoded = pieces.encode_documents(documents(rows), vocabulary)
    found = pieces.decode_documents(encoded, vocabulary).collect()
    assert {x.doc_id: x.text for x in found} == dict(rows)
    assert all((x.pieces is None) == (x.text is None) for x in found)
    assert pieces.encode_documents(documents(rows).limit(0), vocabulary).count() == 0
