"""Cheapest repairs of damaged conversations, found over a grammar of their faults.

Each turn becomes a symbol, its role and fault, and each conversation a string
of symbols. Re-Pair replaces the most frequent pairs of neighbouring symbols by
new ones, round after round over all different strings. A symbol stands for a
table of costs: from each state of the role order to each other one, the
cheapest way to edit its turns, with the edits as a rope. The table of a new
symbol is the min-plus product of its two parts' tables, so it is worked out
once and serves every conversation in which the pair occurs.
"""

from __future__ import annotations

import dataclasses
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.llm.groups import written

SPACE = " \t\n\x0b\x0c\r"
#: First letters of the roles that have a place in a conversation; any other comes last.
ROLES = "sua"
#: Faults of a turn in the order of their symbols.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
#: A conversation is nothing, or turns of user and assistant after at most one system turn.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
NAMES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5

#: Rounds of pairing, and new symbols a round; more of them save time but change no result.
ROUNDS, PAIRS = 8, 64
FIRST_SYMBOL, FIRST_RULE = ord("A"), 0x100

#: Edits in order: a string, or two ropes in a row.
Rope = str | tuple
Costs = dict[tuple[int, int], tuple[int, Rope]]


def spelled(rope: Rope) -> str:
    """The edits of a rope as one string."""
    letters, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            letters.append(part)
        else:
            todo += part[::-1]
    return "".join(letters)


def _keep_best(costs: Costs, ends: tuple[int, int], cost: int, edits: Rope) -> None:
    """Take these edits if they cost less, or as much and come first in ASCII order.

    Two ways to edit the same turns at the same cost insert equally often, so
    that neither is a prefix of the other and the order holds whatever follows.
    """
    old = costs.get(ends)
    if old is None or cost < old[0] or (cost == old[0] and spelled(edits) < spelled(old[1])):
        costs[ends] = cost, edits


def product(a: Costs, b: Costs) -> Costs:
    """The cheapest edits through both tables in a row."""
    costs: Costs = {}
    for (start, middle), (cost, edits) in a.items():
        for end in range(4):
            if (middle, end) in b:
                more, rest = b[middle, end]
                _keep_best(costs, (start, end), cost + more, (edits, rest))
    return costs


def _inserts() -> Costs:
    """No insert, one or two; further ones only lead back."""
    none: Costs = {(state, state): (0, "") for state in range(4)}
    one: Costs = {(start, end): (INSERT, "I") for (start, role), end in STEPS.items() if role in NAMES}
    costs = dict(none)
    for more in (one, product(one, one)):
        for ends, (cost, edits) in more.items():
            _keep_best(costs, ends, cost, edits)
    return costs


INSERTS = _inserts()


@dataclasses.dataclass(frozen=True)
class Stretch:
    """What some turns in a row amount to: their repairs, first and last role, and number of faults."""

    costs: Costs
    first: str
    last: str
    faults: tuple[int, int, int]
    illegal: int

    @classmethod
    def of_turn(cls, symbol: str) -> Stretch:
        role, fault = divmod(ord(symbol) - FIRST_SYMBOL, 4)
        letter = (ROLES + "-")[role]
        edits: Costs = {}
        for state in range(4):
            _keep_best(edits, (state, state), DELETE, "D")
        if fault in (SOUND, TRUNCATED):
            left = LEFT_TRUNCATED if fault == TRUNCATED else 0
            for (start, to), end in STEPS.items():
                if to == letter:
                    _keep_best(edits, (start, end), left, "K")
                elif to in NAMES:
                    _keep_best(edits, (start, end), left + REROLE, "R")
        return cls(product(INSERTS, edits), letter, letter, (int(fault == BLANK), int(fault == DUPLICATE), int(fault == TRUNCATED)), 0)

    def then(self, other: Stretch) -> Stretch:
        faults = tuple(a + b for a, b in zip(self.faults, other.faults, strict=True))
        illegal = self.illegal + other.illegal + (self.last + other.first not in ("su", "ua", "au"))
        return Stretch(product(self.costs, other.costs), self.first, other.last, faults, illegal)


@dataclasses.dataclass
class Grammar:
    """Pairs of symbols that became new ones, in order, and the stretch of each symbol."""

    pairs: list[str]
    stretches: dict[str, Stretch]

    @classmethod
    def plain(cls) -> Grammar:
        return cls([], {symbol: Stretch.of_turn(symbol) for symbol in map(chr, range(FIRST_SYMBOL, FIRST_SYMBOL + 16))})

    def add(self, pair: str) -> None:
        self.stretches[chr(FIRST_RULE + len(self.pairs))] = self.stretches[pair[0]].then(self.stretches[pair[1]])
        self.pairs.append(pair)

    def compressed(self, symbols: str) -> str:
        for number, pair in enumerate(self.pairs):
            symbols = symbols.replace(pair, chr(FIRST_RULE + number))
        return symbols

    def count_pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each two symbols stand side by side."""
        for batch in batches:
            symbols = self.compressed("\n".join(batch.column(0).to_pylist()))
            codes = np.frombuffer(symbols.encode("utf-32-le"), np.uint32).astype(np.int64)
            inside = (codes[:-1] != ord("\n")) & (codes[1:] != ord("\n"))
            pairs, counts = np.unique((codes[:-1] << 32 | codes[1:])[inside], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(counts, pa.int64())], ["pair", "count"])

    def repair(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The faults and the cheapest repair of each string of symbols."""
        for batch in batches:
            rows = []
            for symbols in batch.column(0).to_pylist():
                parts = [self.stretches[symbol] for symbol in self.compressed(symbols)]
                # Halves of about equal length, so that edits are compared log(n) times, not n times.
                while len(parts) > 1:
                    parts = [parts[i].then(parts[i + 1]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
                whole: Costs = {}
                for (start, end), (cost, edits) in product(parts[0].costs, INSERTS).items():
                    if start == 0 and end in COMPLETE:
                        _keep_best(whole, (0, 0), cost, edits)
                cost, edits = whole[0, 0]
                rows.append((symbols, *parts[0].faults, parts[0].illegal, cost, spelled(edits)))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 7
            types = [pa.string(), *[pa.int64()] * 5, pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
                ["symbols", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def learn_grammar(strings: DataFrame) -> Grammar:
    """Pair the most frequent neighbours over all strings; those of one round have no symbol in common."""
    grammar = Grammar.plain()
    for _ in range(ROUNDS):
        counted = strings.mapInArrow(grammar.count_pairs, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
        used, chosen = set(), []
        for row in counted.filter("count > 1").orderBy(F.desc("count"), "pair").limit(PAIRS * PAIRS).collect():
            pair = chr(row["pair"] >> 32) + chr(row["pair"] & 0xFFFFFFFF)
            if not used & set(pair) and len(chosen) < PAIRS:
                chosen.append(pair)
                used |= set(pair)
        if not chosen:
            break
        for pair in chosen:
            grammar.add(pair)
    return grammar


def _plain(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, digest) with nulls in role and text as empty strings."""
    return turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("digest", F.sha2("text", 256))


def _order() -> tuple[Column, ...]:
    """The order of a conversation's turns; turns that share a number and differ stand in a fixed order."""
    return F.asc_nulls_first("turn"), F.asc("role"), F.asc("digest")


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, gaps, symbols) of conversations whose turns come in order."""
    current, symbols, turns, first, last = None, [], 0, 0, 0

    def finished() -> pa.RecordBatch:
        gaps = last - first + 1 - turns if turns else 0
        return pa.RecordBatch.from_arrays(
            [pa.array([current], pa.int64()), pa.array([gaps], pa.int64()), pa.array(["".join(symbols)])], ["conv_id", "gaps", "symbols"])

    for batch in batches:
        done = []
        for conversation, turn, some in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "turn", "symbols")), strict=True):
            if conversation != current:
                if current is not None:
                    done.append(finished())
                current, symbols, turns = conversation, [], 0
            symbols.append(some)
            if turn is not None and (not turns or turn != last):
                first, last, turns = turn if not turns else first, turn, turns + 1
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if current is not None:
        yield finished()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    Reads conv_id, turn, role and text; other columns play no part. Turns count
    in order, null ones first; turns with the same number, by role and text.
    Each turn has at most one fault: it is blank (only white space), a duplicate
    (role and text occurred before) or truncated (doesn't end in ``.``, ``!`` or
    ``?``). Edits are K (keep), R (make it a user or assistant turn, 1), D
    (delete, 2; blank turns and duplicates have to go) and I (insert an empty
    user or assistant turn, 5); a truncated turn that stays adds 5. They have to
    leave an optional system turn and then pairs of user and assistant turns, or
    nothing. Roles go by their first letter.

    Returns conv_id, gaps (turn numbers left out), blank, duplicate, truncated,
    illegal (neighbours in an order that no repaired conversation has), cost and
    audit: the edits, of equally cheap ones the first in ASCII order.
    ``conversations`` may name further conv_ids, whose turns are all lost; they
    have zeros and no edits. Nulls in role and text count as empty strings, rows
    without a conv_id take no part, and an empty table gives an empty result.
    """
    blank = F.rtrim(F.col("text"), F.lit(SPACE)) == ""
    truncated = ~F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1)).isin(".", "!", "?")
    role = F.lit(len(ROLES))
    for number, letter in enumerate(ROLES):
        role = F.when(F.col("role").startswith(letter), number).otherwise(role)
    # Copies of a turn are counted before anything is shuffled by conversation.
    marked = (
        _plain(turns).withColumns({"own": F.when(blank, BLANK).when(truncated, TRUNCATED).otherwise(SOUND), "letter": role})
        .groupBy("conv_id", "turn", "role", "digest", "own", "letter").agg(F.count("*").cast("int").alias("copies")))
    place = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    first = marked.groupBy("conv_id", "role", "digest").agg(F.min(place).alias("first"))
    symbol = lambda fault: F.char(F.lit(FIRST_SYMBOL) + 4 * F.col("letter") + fault)
    repeated = F.when(F.col("own") == BLANK, BLANK).otherwise(DUPLICATE)
    symbols = F.concat(symbol(F.when(place.eqNullSafe(F.col("first")), F.col("own")).otherwise(repeated)), F.repeat(symbol(repeated), F.col("copies") - 1))
    strings = written(
        marked.join(first, ["conv_id", "role", "digest"]).select("conv_id", "turn", "role", "digest", symbols.alias("symbols"))
        .repartition("conv_id").sortWithinPartitions("conv_id", *_order())
        .mapInArrow(_strings, "conv_id long, gaps long, symbols string"), "fault-strings")
    different = written(strings.select("symbols").distinct(), "different-strings")
    repairs = different.mapInArrow(
        learn_grammar(different).repair, "symbols string, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    found = strings.join(repairs, "symbols").drop("symbols")
    if conversations is not None:
        ids = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        found = ids.join(found, "conv_id", "left").fillna(0).fillna("")
    return written(found, "repairs")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of repaired conversations, each of which comes as a row with its audit and then its turns in order."""
    state, edits, at, position = 0, "", 0, 0
    for batch in batches:
        out: list[tuple[int, int, str, str, str]] = []

        def add(conversation: int, edit: str, role: str, text: str) -> None:
            nonlocal state, position
            letter = role[:1] if edit == "K" else "a" if state == 2 else "u"
            state = STEPS[state, letter]
            out.append((conversation, position, edit, role if edit == "K" else NAMES[letter], text))
            position += 1

        for conversation, audit, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "audit", "role", "text")), strict=True):
            if audit is not None:
                state, edits, at, position = 0, audit, 0, 0
            elif edits[at] != "D":
                add(conversation, edits[at], role, text)
            at += audit is None
            # Turns inserted before the next one, or at the end.
            while at < len(edits) and edits[at] == "I":
                add(conversation, "I", "", "")
                at += 1
        columns = list(zip(*out, strict=True)) if out else [()] * 5
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], ["conv_id", "position", "edit", "role", "text"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, position (from 0), edit, role and text.

    ``repairs`` is the result of ``repair_conversations`` for these turns. A
    conversation's turns stand in one partition and in order: they stream
    through one task, which holds the edits and one batch of texts at a time.
    """
    rows = _plain(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(
        repairs.select("conv_id", "audit"), allowMissingColumns=True)
    return (
        rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
        .select("conv_id", "audit", "role", "text").mapInArrow(_apply, "conv_id long, position long, edit string, role string, text string"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of each conversation in the result of ``repaired_turns``."""
    return turns.mapInArrow(_digests, "conv_id long, sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[tuple[int, str]] = []
    current, digest = None, hashlib.sha256()
    for batch in batches:
        for conversation, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "role", "text")), strict=True):
            if conversation == current:
                digest.update(b"\n")
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256()
            digest.update(f"{role}:{text}".encode())
        yield _digest_rows(done)
        done = []
    yield _digest_rows([(current, digest.hexdigest())] if current is not None else [])


def _digest_rows(found: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.string())], ["conv_id", "sha256"])
