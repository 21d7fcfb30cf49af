"""What the corpus operators must return, said in plain Python over a few rows.

Documents are ``(doc_id, text)`` pairs; NULL ids come first.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from itertools import permutations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def id_key(doc_id: int | None) -> int:
    return -(2**63) if doc_id is None else doc_id


def repeated_words(docs: list[tuple], window: int = 50) -> dict:
    """``doc_id -> (words, removed, hash of the rest)``."""
    words = {i: WORD.findall(text or "") for i, text in docs}
    first: dict[tuple, int] = {}
    for i in sorted(words, key=id_key):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at : at + window]), id_key(i))
    out = {}
    for i, own in words.items():
        gone = [False] * len(own)
        for at in range(len(own) - window + 1):
            if first[tuple(own[at : at + window])] < id_key(i):
                gone[at : at + window] = [True] * window
        out[i] = (len(own), sum(gone), sha256(" ".join(w for w, g in zip(own, gone) if not g)))
    return out


def repeated_bytes(docs: list[tuple], window: int = 100) -> dict:
    """``doc_id -> (bytes, removed, runs removed, hash of the rest)``."""
    seen: set[bytes] = set()
    out = {}
    for i, text in sorted(docs, key=lambda d: id_key(d[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - window + 1):
            string = data[at : at + window]
            if string in seen:
                gone[at : at + window] = b"\1" * window
            seen.add(string)
        spans = len(re.findall(b"\1+", gone))
        out[i] = (len(data), sum(gone), spans, sha256(bytes(c for c, g in zip(data, gone) if not g)))
    return out


def exact_copies(docs: list[tuple]) -> dict:
    """``doc_id -> (keep_id, group size, kept, hash)``."""
    groups: dict[str, list[tuple]] = {}
    for i, text in docs:
        groups.setdefault(SPACE.sub("", text or ""), []).append((-len(text or ""), i is None, i))
    out = {}
    for body, rows in groups.items():
        keep = min(rows, key=lambda r: (r[0], r[1], r[2] or 0))[2]
        out |= {i: (keep, len(rows), i == keep, sha256(body)) for _, _, i in rows}
    return out


ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS, HEX = re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")


def base_secrets(text: str | None) -> tuple[int, int, int, str]:
    """How many of each kind, and the hash of their places."""
    text = text or ""
    found = [
        [(m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6],
        [(m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20],
        [(m.start(), m.end()) for m in HEX.finditer(text) if len(m[0]) >= 24],
    ]
    names = ("assign", "access", "hex")
    spans = sorted((start, kind, stop) for kind, own in enumerate(found) for start, stop in own)
    return *map(len, found), sha256(",".join(f"{names[kind]}:{start}:{stop}" for start, kind, stop in spans))


def repeated_lines(docs: list[tuple], min_chars: int = 10) -> dict:
    """``doc_id -> (lines, dropped, hash of the rest)``."""
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    first: dict[str, int | None] = {}
    out = {}
    for i, text in sorted(docs, key=lambda d: id_key(d[0])):
        lines = (text or "").split("\n")
        keys = [line.strip(" \t\n\x0b\f\r").translate(lower) for line in lines]
        kept = [line for line, key in zip(lines, keys) if len(key) < min_chars or first.setdefault(key, i) == i]
        out[i] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    return out


def filter_audit(docs: list[tuple], labels: dict) -> set[tuple]:
    """Rows of the audit from ``(doc_id, text, lang)`` and ``doc_id -> (quality, toxic)``,
    by applying the filters one after the other."""
    texts: dict[str, int] = {}
    failing = {}
    for i, text, _ in sorted(docs, key=lambda d: d[0]):
        text = text or ""
        words = WORD.findall(text)
        failing[i] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": texts.setdefault(text, i) != i,
        }
    out = set()
    for part in {lang or "" for _, _, lang in docs}:
        ids = [i for i, _, lang in docs if (lang or "") == part]
        rows, removed_by = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, f in enumerate(order, 1):
                fails = {i for i in ids if failing[i][f]}
                gone = left & fails
                left -= gone
                removed_by[f] += len(gone)
                alone = sum(all(failing[i][g] == (g == f) for g in "ABCDE") for i in ids)
                marked = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                rows.append((part, order, step, len(left), len(gone), len(fails - gone), alone, *marked))
        out |= {(*row, removed_by[row[1][row[2] - 1]]) for row in rows}
    return out
