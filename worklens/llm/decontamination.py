"""Passages of benchmark items in training texts.

The windows of all items, runs of ten normalised words, form a set of hashes
that travels to every task. Each text's own runs are looked up in it, and a hit
counts once its words equal the window's. Texts can then lose the passages, or
the corpus the documents.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.llm.groups import written
from worklens.llm.words import PLAIN, hash_runs, hash_words, slices

WINDOW_WORDS = 10
#: Windows that a task holds at a time; a larger benchmark is searched for in several passes.
BLOCK_WINDOWS = 1_000_000
HITS = "n_words long, spans array<struct<first_word: int, last_word: int>>, items array<string>"

#: A word in the UTF-8 bytes of a text in lower case.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclasses.dataclass
class Windows:
    """Distinct windows by ascending hash, with the ids of the items that hold each."""

    hashes: np.ndarray
    texts: pa.Array
    items: pa.Array
    lengths: list[int]

    @classmethod
    def of(cls, table: pa.Table) -> Windows:
        texts, items = (table[name].combine_chunks() for name in ("window", "items"))
        hashes = hash_runs(hash_words(texts, PLAIN), WINDOW_WORDS).hashes
        order = np.argsort(hashes)
        lengths = np.unique(table["length"].to_numpy()).tolist()
        return cls(hashes[order], texts.cast(pa.binary()).take(pa.array(order)), items.take(pa.array(order)), lengths)

    def lookup(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """(row, first word, number of words, place of the first window with that hash) of each possible hit."""
        words = hash_words(texts, PLAIN)
        counts = np.diff(words.bounds)
        for length in self.lengths:
            runs = hash_runs(words, length)
            place = np.searchsorted(self.hashes, runs.hashes)
            hit = np.flatnonzero(self.hashes[np.minimum(place, len(self.hashes) - 1)] == runs.hashes)
            row = np.searchsorted(runs.bounds, hit, side="right") - 1
            whole = counts[row] >= length
            first = hit - runs.bounds[row]
            yield from zip(row[whole].tolist(), first[whole].tolist(), [length] * int(whole.sum()), place[hit][whole].tolist(), strict=True)

    def matching(self, window: bytes, place: int) -> int | None:
        """The place of the window with these words, from the first one with its hash on."""
        value = self.hashes[place]
        while place < len(self.hashes) and self.hashes[place] == value:
            if self.texts[place].as_py() == window:
                return place
            place += 1
        return None


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            words = [word.decode() for word in _WORD.findall((text or "").encode().lower())]
            length = min(len(words), WINDOW_WORDS)
            found = [" ".join(words[at:at + length]) for at in range(len(words) - length + 1)] if words else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(found), pa.string()), pa.array([length] * len(found), pa.int32()), pa.array(found, pa.string())],
                ["item_id", "length", "window"])


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that overlap or touch as one."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(merged[-1][1], last))
        else:
            merged.append((first, last))
    return merged


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    raw = text.encode()
    places = [match.span() for match in _WORD.finditer(raw.lower())]
    pieces, at = [], 0
    for first, last in spans:
        pieces.append(raw[at:places[first][0]])
        at = places[last][1]
    return b"".join([*pieces, raw[at:]]).decode()


def _scan(windows: Windows | None, cut: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the hits of these windows to those found before; then cut them from the texts if asked to."""
    def hits(texts: pa.Array, spans: list[list[tuple[int, int]]], items: list[set[str]]) -> None:
        row, words = -1, []
        for at, first, length, place in sorted(windows.lookup(texts)):
            if at != row:
                row, words = at, _WORD.findall(texts[at].as_py().encode().lower())
            found = windows.matching(b" ".join(words[first:first + length]), place)
            if found is not None:
                spans[at].append((first, first + length - 1))
                items[at].update(windows.items[found].as_py())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start, end in slices(whole.column("text")):
                batch = whole.slice(start, end - start)
                texts = batch.column("text")
                spans = [[(x["first_word"], x["last_word"]) for x in found] for found in batch.column("spans").to_pylist()]
                items = [set(found) for found in batch.column("items").to_pylist()]
                if windows:
                    hits(texts, spans, items)
                spans = [_merged(found) for found in spans]
                if cut:
                    texts = pa.array([_cut(text, found) if found else text for text, found in zip(texts.to_pylist(), spans, strict=True)], pa.string())
                pair = pa.struct([("first_word", pa.int32()), ("last_word", pa.int32())])
                new = {
                    "text": texts,
                    "n_words": pa.array(np.diff(hash_words(batch.column("text"), PLAIN).bounds)),
                    "spans": pa.array([[{"first_word": a, "last_word": b} for a, b in found] for found in spans], pa.list_(pair)),
                    "items": pa.array([sorted(found) for found in items], pa.list_(pa.string())),
                }
                yield pa.RecordBatch.from_arrays([new.get(name, batch.column(name)) for name in batch.schema.names], batch.schema.names)

    return scan


def _searched(rows: DataFrame, benchmark: DataFrame, cut: bool) -> DataFrame:
    """The rows, which have a column text, with the columns of HITS."""
    windows = written(
        benchmark.filter("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_item_windows, "item_id string, length int, window string")
        .groupBy("window", "length").agg(F.collect_set("item_id").alias("items")), "benchmark-windows")
    held = windows.agg(F.sum(F.size("items"))).first()[0] or 0
    blocks = max(1, -(-held // BLOCK_WINDOWS))
    rows = rows.withColumns({"n_words": F.lit(0).cast("long"), "spans": F.expr("cast(array() as array<struct<first_word: int, last_word: int>>)"),
                             "items": F.expr("cast(array() as array<string>)")})
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema.fields)
    for block in range(blocks):
        found = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).toArrow()
        last = block == blocks - 1
        rows = rows.mapInArrow(_scan(Windows.of(found) if len(found) else None, cut and last), schema)
        if not last:
            rows = written(rows, "searched-texts")
    return rows


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of benchmark items in each text.

    Reads doc_id and text of the documents, item_id and text of the benchmark;
    other columns play no part. Words are runs of letters, digits and non-ASCII
    characters; A-Z count as a-z. A window is ten consecutive words of an item,
    or all words of a shorter one. Returns one row per document row: doc_id,
    n_words, spans (first and last word of each passage, from 0, overlapping and
    touching ones merged) and items (sorted ids of the items whose windows
    occur). Null texts have no words. Items without an id or words are not
    searched for, and repeated items count once. An empty table of documents
    gives an empty result, one of items no spans.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _searched(rows, benchmark, cut=False).drop("text")


def remove_contamination(documents: DataFrame, benchmark: DataFrame, whole_documents: bool = False) -> DataFrame:
    """The documents, in all their columns, without the passages found by ``find_contamination``.

    With ``whole_documents``, documents that hold such a passage are left out
    and the others stay as they are. Otherwise a column n_chars, if there is
    one, follows the text's new length.
    """
    names = documents.columns
    numbered = documents.select(F.col("text").cast("string").alias("text"), *(F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(names)))
    clean = _searched(numbered, benchmark, cut=not whole_documents)
    columns = {name: F.col(f"c{i}") for i, name in enumerate(names)}
    if whole_documents:
        return clean.filter(F.size("spans") == 0).select(*(columns[name].alias(name) for name in names))
    changed = F.size("spans") > 0
    columns["text"] = F.col("text")
    if "n_chars" in names:
        columns["n_chars"] = F.when(changed, F.length("text").cast(documents.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return clean.select(*(columns[name].alias(name) for name in names))
