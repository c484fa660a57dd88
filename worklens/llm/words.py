"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop over words.

A text is cut at every byte outside a word class. Both word classes used here
keep all non-ASCII bytes together, so cutting UTF-8 bytes and cutting
characters give the same words. Letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256, dtype=np.uint8)
_FOLDED = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)

#: Bytes of a word that ends at white space: everything but space and \t \n \v \f \r.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of a word that also ends at punctuation: digits, letters and non-ASCII.
PLAIN = (
    ((_BYTES >= ord("0")) & (_BYTES <= ord("9"))) | ((_FOLDED >= ord("a")) & (_FOLDED <= ord("z"))) | (_BYTES >= 0x80)
)

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
#: Texts are handled in slices of about this many bytes, which bounds the working arrays:
#: those take about a hundred times as much in every Python worker.
SLICE_BYTES = 1 << 18


class Words(NamedTuple):
    """The words of some texts, in order.

    ``hashes`` has one value per word; the words of text i are
    ``hashes[bounds[i]:bounds[i + 1]]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                powers = np.full(size, np.uint64(base))
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``most`` bytes of text each, or one row."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield at, to
        at = to


def hash_words(column: pa.Array, word_bytes: np.ndarray = SPACED) -> Words:
    """The words of every text in the column; a null text has none."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw and offsets[-1] > offsets[0] else _BYTES[:0]
    offsets = offsets - offsets[0]
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = word_bytes[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside[:n]
    starts = np.flatnonzero(inside & (cut | ~before))
    ends = np.flatnonzero(before & (cut | ~inside))
    up, down = _powers.reach(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED[data].astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts]) if len(starts) else np.zeros(0, np.uint64)
    return Words(hashes, np.searchsorted(starts, offsets))


def hash_runs(words: Words, length: int) -> Words:
    """Hashes of every run of ``length`` words inside one text, in order.

    A text with fewer words, but at least one, has one run: all its words.
    """
    count = np.diff(words.bounds)
    runs = np.where(count >= length, count - length + 1, np.minimum(count, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    first = np.repeat(words.bounds[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    size = np.repeat(np.minimum(count, length), runs)
    hashes = np.zeros(bounds[-1], np.uint64)
    last = max(len(words.hashes) - 1, 0)
    for step in range(length):
        more = size > step
        word = words.hashes[np.minimum(first + step, last)] if len(first) else hashes
        hashes = np.where(more, hashes * _STEP + word, hashes)
    return Words(mix(hashes + size.astype(np.uint64)), bounds)


def distinct(words: Words) -> Words:
    """Each text's distinct hashes in ascending order."""
    hashes = words.hashes.copy()
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    starts = words.bounds[:-1]
    new[starts[starts < len(hashes)]] = True
    return Words(hashes[new], np.concatenate(([0], np.cumsum(new)))[words.bounds])
