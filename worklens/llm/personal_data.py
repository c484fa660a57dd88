"""Personal data in texts: patterns propose spans, checksums confirm them, context words weigh them.

E-mail addresses, IP addresses, payment cards and international phone numbers
are reported wherever they are well-formed. Account numbers need their mod-97
checksum, and phone numbers without a country code a word such as "call" or
"tel" before them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
SPAN_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z+.])\(?0[0-9]{1,4}\)?[\x20/-]?[0-9]{3,5}[\x20-]?[0-9]{3,5}(?![0-9A-Za-z])")
#: Numbers without a leading 0, in up to three groups; they count with ten digits.
_NATIONAL_PHONE = re.compile(r"(?<![0-9A-Za-z+.])\(?[1-9][0-9]{1,4}(?:\)\x20?|[\x20./-])?[0-9]{2,5}[\x20.-]?[0-9]{3,5}(?![0-9A-Za-z])")
_DIGIT = re.compile("[0-9]")
#: Words near a span that make its kind more likely.
_CONTEXT = {
    "email": re.compile(r"e-?mail|contact|write", re.I), "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I), "phone": re.compile(r"phone|tel|call|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank", re.I), "local_phone": re.compile(r"phone|\btel|call|mobile|fax", re.I),
}
CONTEXT_CHARS = 40
#: Characters of the shortest international account number.
SHORTEST_ACCOUNT = 15
#: Score by kind before context adds its part; a span counts from 0.5 on.
_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8, "local_phone": 0.4}
CONTEXT_SCORE, LEAST_SCORE = 0.2, 0.5


def luhn(digits: str) -> bool:
    """Whether the digits pass the check of payment card numbers."""
    doubled = (2 * int(x) for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number without spaces passes its check."""
    return int("".join(str(int(x, 36)) for x in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ signs, in time in proportion to the text."""
    floor, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            start = floor + len(text[floor:at].rstrip(_LOCAL))
            if start < at:
                yield start, domain.end()
                floor = domain.end()
        floor = max(floor, at + 1)
        at = text.find("@", floor)


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text) if "@" in text else ():
        yield "email", start, end
    if not _DIGIT.search(text):
        return
    for match in _IP.finditer(text):
        parts = match[0].split(".")
        if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in parts):
            yield "ip", *match.span()
    longer = []
    for match in _CARD.finditer(text):
        if 14 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            longer.append(match.span())
            yield "card", *match.span()
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(match[0])) <= 15:
            longer.append(match.span())
            yield "phone", *match.span()
    for match in _IBAN.finditer(text):
        # A short word in capitals after the number may look like its last group.
        account = match[0]
        while len(account) >= SHORTEST_ACCOUNT and not mod_97(account.replace(" ", "")):
            account = account.rpartition(" ")[0]
        if len(account) >= SHORTEST_ACCOUNT:
            yield "iban", match.start(), match.start() + len(account)
    for match in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *match.span()
    longer.sort()
    for match in _NATIONAL_PHONE.finditer(text):
        before = bisect_right(longer, (match.start(), len(text)))
        if len(_digits(match[0])) == 10 and not (before and longer[before - 1][1] >= match.end()):
            yield "local_phone", *match.span()


def find_spans(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, kind, score) of personal data, by start and then in the order of KINDS."""
    found = []
    for kind, start, end in _proposals(text):
        near = text[max(0, start - CONTEXT_CHARS):start] + "\n" + text[end:end + CONTEXT_CHARS]
        score = _SCORE[kind] + CONTEXT_SCORE * bool(_CONTEXT[kind].search(near))
        if score >= LEAST_SCORE:
            found.append((start, end, kind, score))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def redact(text: str, spans: list[tuple[int, int, str, float]]) -> str:
    """The text with the name of its kind in place of each span; overlapping spans become one."""
    pieces, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            pieces += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(pieces) + text[at:]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, clean = [], []
        for text in batch.column(0).to_pylist():
            found = find_spans(text or "")
            spans.append([dict(zip(("start", "end", "kind", "score"), x, strict=True)) for x in found])
            clean.append(redact(text, found) if found else text)
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]
        columns = [pa.array(spans, pa.list_(pa.struct(fields))), pa.array(clean, pa.large_string())]
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns[: batch.num_columns]], [*batch.schema.names[1:], "spans", "redacted"])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in each text.

    Reads doc_id and text; other columns play no part. Returns one row per
    input row: doc_id and spans (kind, start and end in characters, end
    exclusive, and a score up to 1). Spans of different kinds may overlap. A
    null text has none. An empty table gives an empty result.
    """
    rows = documents.select(F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").alias("doc_id"))
    return rows.mapInArrow(_scan, f"doc_id long, spans {SPAN_TYPE}, redacted string").drop("redacted")


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """The documents, in all their columns, with [EMAIL], [IP] and so on in place of personal data.

    If there is a column n_chars, it follows the text's new length.
    """
    names = documents.columns
    others = [name for name in names if name != "text"]
    numbered = documents.select(F.col("text").cast("string").alias("text"), *(F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(others)))
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in numbered.schema.fields[1:])
    clean = numbered.mapInArrow(_scan, f"{schema}{', ' if schema else ''}spans {SPAN_TYPE}, redacted string")
    columns = {name: F.col(f"c{i}") for i, name in enumerate(others)} | {"text": F.col("redacted")}
    if "n_chars" in others:
        columns["n_chars"] = F.length("redacted").cast(documents.schema["n_chars"].dataType)
    return clean.select(*(columns[name].alias(name) for name in names))
