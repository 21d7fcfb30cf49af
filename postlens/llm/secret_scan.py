"""Finding credentials in text.

An Aho-Corasick automaton looks for the keywords of all kinds in one pass.
Regular expressions are tried only where a keyword was found, anchored there,
and tokens that carry their own checksum count only when it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 0-9, A-Z, a-z: the digits of token checksums.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_digits(random_part: bytes) -> bytes:
    """CRC-32 of a token's random part in base 62, six digits."""
    value, digits = zlib.crc32(random_part), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits.encode()


class Kind(NamedTuple):
    """A kind of secret: its keywords in lower case, the expression tried where
    one starts, and what a match must satisfy."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    accept: Callable[[re.Match], bool]


#: Values assigned to a credential's name, cloud access keys, service tokens
#: with a built-in checksum, and headers of private keys.
KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        lambda m: len(m[1]) >= 6,
    ),
    Kind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Kind(
        "service",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
        lambda m: checksum_digits(m[1]) == m[2],
    ),
    Kind("private_key", ("-----begin",), re.compile(rb"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"), lambda m: True),
)

#: Long hexadecimal strings have no keyword: any run of these many digits counts.
HEX_RUN = re.compile(rb"[0-9a-f]{24,}")

#: Order of spans that start together.
ORDER = {"assign": 0, "access": 1, "hex": 2, "service": 3, "private_key": 4}


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, kind in enumerate(KINDS):
        for word in kind.keywords:
            automaton.add_word(word, (number, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, str, int]]:
    """``(start, kind, stop)`` in characters, by start and kind.  Matches of
    one kind do not overlap; the leftmost counts."""
    data = text.encode("utf-8", "replace")
    spans = [(m.start(), ORDER["hex"], m.end(), "hex") for m in HEX_RUN.finditer(data)]
    passed = [0] * len(KINDS)
    hits = [(end + 1 - size, number) for end, (number, size) in automaton.iter(data.lower().decode("latin-1"))]
    for start, number in sorted(hits):
        kind = KINDS[number]
        if start >= passed[number] and (match := kind.pattern.match(data, start)):
            passed[number] = match.end()
            if kind.accept(match):
                spans.append((start, ORDER[kind.name], match.end(), kind.name))
    spans.sort()
    if len(data) == len(text):
        return [(start, name, stop) for start, _, stop, name in spans]
    found, at, characters = [], 0, 0
    for start, _, stop, name in spans:
        characters += len(data[at:start].decode())
        at = start
        found.append((characters, name, characters + stop - start))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = keyword_automaton()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
    for batch in batches:
        spans = [
            [{"kind": name, "start": start, "stop": stop} for start, name, stop in find_secrets(text.as_py() or "", automaton)]
            for text in batch.column("text")
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row: an array of ``kind, start, stop``
    (characters, ``stop`` exclusive), empty for clean and for NULL text."""
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return texts.mapInArrow(_scan, "doc_id long, spans array<struct<kind: string, start: long, stop: long>>")
