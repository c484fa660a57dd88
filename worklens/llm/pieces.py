"""Encoding texts with the pieces of a SentencePiece model, and decoding them.

An automaton of all pieces reads each word once. At every position it follows
the pieces that end there, each of which may extend the best path to where it
starts; the best path to the end gives the pieces. In a unigram model the path
with the highest sum of scores is the best. In a BPE model it is the one that
merging in order of rank leads to, and a piece extends a path if merging would
leave it and the path's last piece apart. A text is cut into words where no
piece can reach across, and each task keeps the paths of words it has met.
"""

from __future__ import annotations

import dataclasses
import functools
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from worklens.llm.words import slices

SPACE = "▁"
#: A space and the word after it, or a line break, which no piece contains.
_WORD = re.compile(rf"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+")
#: Memory for the paths of words that a task keeps, about. When half of it is full, the words not met since the last time go.
CACHE_BYTES = 32 << 20
#: What a kept word takes besides its characters and pieces.
WORD_BYTES = 180
#: Pairs of pieces of which a task keeps whether they merge.
CACHE_PAIRS = 400_000
#: Moves that the automaton remembers besides those along its pieces.
LEARNED_MOVES = 200_000
#: Score below the lowest piece's for a character that no piece has.
UNKNOWN = 10.0


@dataclasses.dataclass(frozen=True)
class Vocabulary:
    """The pieces of a model by id, with their scores, and the ids of the 256 byte pieces.

    ``merges`` tells a BPE model, whose scores are the ranks of its merges,
    from a unigram model, whose scores are logarithms of probabilities.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    plain: tuple[int, ...]
    merges: bool

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model file, on the driver; tasks get the pieces themselves."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        pieces = tuple(map(model.id_to_piece, ids))
        byte_ids = tuple(model.piece_to_id(f"<0x{value:02X}>") for value in range(256))
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("the model has no byte pieces, so texts couldn't be restored")
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in pieces):
            raise ValueError("the model has pieces that reach across words")
        plain = tuple(i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)))
        scores = tuple(map(model.get_score, ids))
        return cls(pieces, scores, byte_ids, plain, all(scores[i].is_integer() for i in plain))


class Automaton:
    """An Aho-Corasick automaton: for each position of a text, the pieces that end there.

    ``moves`` holds each state's next state by character, ``back`` the state to
    go on from where there is none, and ``ends`` the pieces that end in a state,
    the longest first: its own and those of the states behind it.
    """

    def __init__(self, pieces: dict[int, str]) -> None:
        self.moves: list[dict[str, int]] = [{}]
        self.ends: list[tuple[int, ...]] = [()]
        for piece, text in pieces.items():
            state = 0
            for character in text:
                state = self.moves[state].setdefault(character, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
                    self.ends.append(())
            self.ends[state] = (piece,)
        self.back = [0] * len(self.moves)
        self.learned = 0
        level = list(self.moves[0].values())
        while level:
            below = []
            for state in level:
                for character, after in self.moves[state].items():
                    self.back[after] = self._find(self.back[state], character)
                    self.ends[after] += self.ends[self.back[after]]
                    below.append(after)
            level = below

    def _find(self, state: int, character: str) -> int:
        while state and character not in self.moves[state]:
            state = self.back[state]
        return self.moves[state].get(character, 0)

    def move(self, state: int, character: str) -> int:
        """The state after a character that ``moves`` doesn't have; most are remembered there."""
        after = self._find(state, character)
        if self.learned < LEARNED_MOVES:
            self.learned += 1
            self.moves[state][character] = after
        return after


class Encoder:
    """The automaton of a vocabulary, and the paths of words met so far."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.automaton = Automaton({piece: vocabulary.pieces[piece] for piece in vocabulary.plain})
        self.scores = vocabulary.scores
        self.byte_ids = vocabulary.byte_ids
        self.unknown = min(vocabulary.scores[piece] for piece in vocabulary.plain) - UNKNOWN
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.known_bytes = 0
        self.merges, self.pieces, self.lengths = vocabulary.merges, vocabulary.pieces, list(map(len, vocabulary.pieces))
        self.pairs: dict[int, bool] = {}
        self.ranks = {vocabulary.pieces[piece]: vocabulary.scores[piece] for piece in vocabulary.plain}

    def path(self, word: str) -> list[int]:
        """The pieces of a word; a character that no piece has is spelled in bytes."""
        last = self._merging_path(word) if self.merges else self._scored_path(word)
        pieces, at = [], len(word)
        while at:
            if (piece := last[at]) < 0:
                pieces += [self.byte_ids[x] for x in reversed(word[at - 1].encode())]
                at -= 1
            else:
                pieces.append(piece)
                at -= self.lengths[piece]
        return pieces[::-1]

    def _merging_path(self, word: str) -> list[int]:
        """The last piece of the path to each position, -1 after a character that no piece has."""
        last = [-1]
        moves, ends, pairs, lengths, state = self.automaton.moves, self.automaton.ends, self.pairs, self.lengths, 0
        size = len(lengths)
        for character in word:
            after = moves[state].get(character)
            state = self.automaton.move(state, character) if after is None else after
            for piece in ends[state]:
                before = last[-lengths[piece]]
                apart = pairs.get(before * size + piece)
                if self._apart(before, piece) if apart is None else apart:
                    last.append(piece)
                    break
            else:
                last.append(-1)
        return last

    def _scored_path(self, word: str) -> list[int]:
        """The same with the highest sum of scores; of equal ones, that with the longest last piece."""
        best, last, state = [0.0], [-1], 0
        for character in word:
            state = self.automaton.moves[state].get(character) or self.automaton.move(state, character)
            sums = [best[-self.lengths[piece]] + self.scores[piece] for piece in self.automaton.ends[state]]
            best.append(max(sums, default=best[-1] + self.unknown))
            last.append(self.automaton.ends[state][sums.index(best[-1])] if sums else -1)
        return last

    def _apart(self, before: int, piece: int) -> bool:
        """Whether merging leaves a piece as it is after the one before it, if any."""
        if len(self.pairs) >= CACHE_PAIRS:
            self.pairs.clear()
        pair = [self.pieces[x] for x in (before, piece) if x >= 0]
        apart = self.pairs[before * len(self.lengths) + piece] = self._merged("".join(pair)) == pair
        return apart

    def _merged(self, text: str) -> list[str]:
        """A short text's pieces, by merging the neighbours with the best rank until none merge."""
        parts = list(text)
        while True:
            ranks = [(-self.ranks[one + other], at) for at, (one, other) in enumerate(zip(parts, parts[1:])) if one + other in self.ranks]
            if not ranks:
                return parts
            at = min(ranks)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _meet(self, word: str) -> bytes:
        # A text goes on with the words known when it began, even if they have aged since.
        if word in self.known:
            return self.known[word]
        found = self.older.get(word) or array("i", self.path(word)).tobytes()
        self.known_bytes += WORD_BYTES + len(word) + len(found)
        if self.known_bytes > CACHE_BYTES // 2:
            self.older, self.known, self.known_bytes = self.known, {}, 0
        self.known[word] = found
        return found

    def forget(self) -> None:
        """Drop the paths of all words."""
        self.older, self.known, self.known_bytes = {}, {}, 0

    def encode(self, text: str) -> bytes:
        """The ids of a text's pieces, as 32-bit integers in a row.

        As the models expect, a space is put before the text. The sign that
        stands for a space in pieces is spelled in bytes where a text has it.
        """
        if SPACE in text:
            sign = np.array([self.byte_ids[x] for x in SPACE.encode()], np.int32).tobytes()
            first, *others = text.split(SPACE)
            return self.encode(first) + b"".join(sign + self._words(other.replace(" ", SPACE)) for other in others)
        return self._words(SPACE + text.replace(" ", SPACE))

    def _words(self, text: str) -> bytes:
        known = self.known.get
        return b"".join([known(word) or self._meet(word) for word in _WORD.findall(text)])


class Decoder:
    """The bytes that each piece of a vocabulary stands for."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.texts = [piece.replace(SPACE, " ").encode() for piece in vocabulary.pieces]
        for value, piece in enumerate(vocabulary.byte_ids):
            self.texts[piece] = bytes([value])

    def decode(self, ids: np.ndarray) -> str:
        """The text of a row of ids, without the space put before it."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode(errors="replace")[1:]


@functools.lru_cache(maxsize=2)
def _encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder for all tasks that a worker process runs."""
    return Encoder(vocabulary)


@functools.lru_cache(maxsize=2)
def _decoder(vocabulary: Vocabulary) -> Decoder:
    """The same for decoding, which needs no automaton: a worker that only decodes stays small."""
    return Decoder(vocabulary)


def _encode(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            for start, end in slices(batch.column(0)):
                part = batch.slice(start, end - start)
                found = [None if text is None else encoder.encode(text) for text in part.column(0).to_pylist()]
                offsets = np.concatenate(([0], np.cumsum([len(x or b"") // 4 for x in found]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    offsets, np.frombuffer(b"".join(x or b"" for x in found), np.int32), mask=pa.array([x is None for x in found]))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], lists], [*part.schema.names[1:], "pieces"])
        # The worker process may wait for its next task long after this one.
        encoder.forget()
        pa.default_memory_pool().release_unused()

    return encode


def _decode(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(vocabulary)
        for batch in batches:
            lists = batch.column("pieces")
            texts = [None if ids is None else decoder.decode(ids) for ids in (x.values.to_numpy() if x.is_valid else None for x in lists)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])
        pa.default_memory_pool().release_unused()

    return decode


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and pieces, the ids of each text's pieces.

    Reads doc_id and text; other columns play no part. A null text has null
    pieces, an empty one the piece of the space put before it. An empty table
    gives an empty result.
    """
    rows = documents.select(F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").alias("doc_id"))
    return rows.mapInArrow(_encode(vocabulary), "doc_id long, pieces array<int>")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, pieces and text, the exact text that was encoded."""
    return encoded.select("doc_id", "pieces").mapInArrow(_decode(vocabulary), "doc_id long, pieces array<int>, text string")
