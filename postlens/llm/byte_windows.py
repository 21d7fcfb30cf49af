"""Removing long byte strings that the corpus already holds earlier.

Stretches that may repeat meet by minimiser (see ``repeated_windows``).  There
a run-length index finds the long matches: the Burrows-Wheeler transform of
the stretches, sorted by as many bytes as a match needs, is kept as runs of
equal bytes, with the text position at each run's head and the length of its
match with the string sorted before it.  The text is then streamed once.
Between two sampled positions the match moves on with the text and gets one
byte shorter at each step, so the run heads alone give the matching statistics
of every position; in repetitive text there are few of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm.documents import original_id
from postlens.llm.repeated_windows import covered, first_copies, grouped_stretches, mark_batches, marked_texts
from postlens.llm.text_arrays import byte_codes, text_bytes

#: Bytes in a string that counts as repeated.
WINDOW_BYTES = 100

#: Bytes in a minimiser.
SEED_BYTES = 24

#: Bytes of stretches indexed together.
INDEX_BYTES = 1 << 20

#: Stretches cut out at once.
CUT_ROWS = 20_000


def _codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_codes(data), offsets


def _cut_runs(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            runs = batch.column("runs")
            row = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
            key, start, windows = (x.to_numpy() for x in runs.flatten().flatten())
            # Rows repeating an id and text come with each other's runs.
            once = np.unique(np.stack((row, start), 1), axis=0, return_index=True)[1] if batch.num_rows > 1 else slice(None)
            row, key, start, sizes = row[once], key[once], start[once], windows[once] + (window - 1)
            for first in range(0, len(row), CUT_ROWS):
                part = slice(first, first + CUT_ROWS)
                ends = np.append(0, np.cumsum(sizes[part], dtype=np.int64))
                source = np.repeat(offsets[row[part]] + start[part] - ends[:-1], sizes[part]) + np.arange(ends[-1])
                stretches = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data[source])]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key[part]),
                        batch.column("ord").take(pa.array(row[part])),
                        batch.column("ver").take(pa.array(row[part])),
                        pa.array(start[part]),
                        stretches.cast(pa.binary()),
                    ],
                    names=["minimiser", "ord", "ver", "start", "stretch"],
                )

    return cut


def earlier_starts(stretches: list[bytes], window: int) -> list[np.ndarray]:
    """For each stretch, whether the ``window`` bytes from each position also
    start earlier: in a stretch before it, or before that position in itself."""
    text = b"".join(stretches)
    lengths = np.array([len(s) for s in stretches])
    counts = lengths - window + 1
    ends = np.cumsum(counts)
    n = int(ends[-1])
    left = np.repeat(ends, counts) - np.arange(n)
    places = np.arange(n) + np.repeat(np.cumsum(lengths) - lengths - ends + counts, counts)

    # Positions by the string that starts there, equal strings in text order.
    strings = [text[p : p + window] for p in places.tolist()]
    suffixes = np.array(sorted(range(n), key=strings.__getitem__))
    ranks = np.empty(n, np.int64)
    ranks[suffixes] = np.cumsum([0, *map(bytes.__ne__, *_neighbours(strings, suffixes))])
    before = np.full(n, -1)
    before[suffixes[1:]] = suffixes[:-1]

    # The transform has the byte before each string; where none is, a run ends.
    transform = np.frombuffer(text, np.uint8)[places - 1].astype(np.int64)
    transform[ends - counts] = -1 - np.arange(len(stretches))
    # Runs of equal bytes keep neighbours together, but for ties with strings that end with their stretch.
    head = np.append(True, before[1:] != before[:-1] + 1)
    head |= transform != transform[before]
    heads = np.flatnonzero(head)
    length = _strings_in_common(ranks, heads, before[heads], np.minimum(left[heads], left[before[heads]]), window)

    # Matching statistics of every position, from the sample at or before it.
    sample = np.cumsum(head) - 1
    repeated = length[sample] > np.arange(n) - heads[sample]
    return np.split(repeated, ends[:-1])


def _neighbours(strings: list[bytes], order: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    ordered = [strings[i] for i in order.tolist()]
    return ordered[:-1], ordered[1:]


def _strings_in_common(ranks: np.ndarray, a: np.ndarray, b: np.ndarray, left: np.ndarray, window: int) -> np.ndarray:
    """How many strings in a row agree from positions ``a`` and ``b``, of
    ``left`` at most.  Strings that agree a whole window apart agree between."""
    last = np.where((b >= 0) & (ranks[a] == ranks[b]), 0, -1)
    steps = [window] + [1 << i for i in reversed(range(window.bit_length()))]
    while steps:
        further = np.minimum(last + steps[0], left - 1)
        more = (last >= 0) & (further > last)
        more[more] = ranks[a[more] + further[more]] == ranks[b[more] + further[more]]
        last[more] = further[more]
        if steps[0] < window or not more.any():
            steps.pop(0)
    return last + 1


def _ranges(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    yield from zip(edges[::2].tolist(), edges[1::2].tolist())


def _marks(groups: list[list[tuple]], window: int) -> Iterator[tuple[int, int, int, int]]:
    """Marks for groups of ``ord, ver, start, stretch`` rows, each group in
    document order and with its own minimiser."""
    distinct: dict[bytes, int] = {}
    copies = []
    for rows in groups:
        for order, version, start, stretch in rows:
            place = (order, start)
            known = distinct.setdefault(stretch, len(distinct))
            copies.append((order, version, start, stretch, known, place))
    flags = earlier_starts(list(distinct), window)
    original: dict[int, tuple[int, int]] = {}
    for order, version, start, stretch, known, place in copies:
        windows = len(stretch) - window + 1
        if original.setdefault(known, place) < place:
            yield order, version, start, start + len(stretch)
        else:
            for a, b in _ranges(flags[known][:windows]):
                yield order, version, start + a, start + b + window - 1


def _all_copies(rows: list[tuple], window: int) -> bool:
    """Whether the rows hold one stretch only, in which no string repeats."""
    stretch = rows[0][-1]
    n = len(stretch) - window + 1
    return all(r[-1] == stretch for r in rows) and len({stretch[i : i + window] for i in range(n)}) == n


def _matcher(window: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, int]]:
        groups, size = [], 0
        for _, rows in grouped_stretches(batches):
            if _all_copies(rows, window):
                # Nothing to look up: all but the first are repeated as a whole.
                first = (rows[0][0], rows[0][2])
                yield from ((o, v, start, start + len(s)) for o, v, start, s in rows if first < (o, start))
                continue
            groups.append(rows)
            size += sum(len(r[-1]) for r in rows)
            if size >= INDEX_BYTES:
                yield from _marks(groups, window)
                groups, size = [], 0
        if groups:
            yield from _marks(groups, window)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from mark_batches(found(batches))

    return match


def _without_marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        sizes, removed, spans, kept = np.diff(offsets), [], [], []
        for i, marks in enumerate(batch.column("marks").to_pylist()):
            text = data[offsets[i] : offsets[i + 1]]
            gone = covered(marks, len(text))
            removed.append(int(gone.sum()))
            spans.append(list(_ranges(gone)))
            kept.append(hashlib.sha256(text[~gone].tobytes()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("ord"),
                pa.array(sizes, pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array([[{"start": a, "stop": b} for a, b in s] for s in spans], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                pa.array(kept, pa.string()),
            ],
            names=["ord", "n_bytes", "n_removed", "removed", "kept_sha256"],
        )


def remove_repeated_byte_windows(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_BYTES,
    seed: int = SEED_BYTES,
) -> DataFrame:
    """``doc_id, n_bytes, n_removed, removed, kept_sha256`` per document:
    which UTF-8 bytes are covered by a string of ``window`` bytes that also
    starts earlier (in a document with a smaller id, or earlier in the same
    one), as ``removed`` ranges (``start``, ``stop`` exclusive), and the hash
    of the bytes that stay.

    Strings are judged on the input, not on what is left, and never cross
    documents.  The remaining bytes need not be valid UTF-8, so they are
    hashed, not returned.  NULL text is empty; a NULL id comes before all
    others; rows repeating an id do not remove bytes from each other at equal
    starts; other columns are ignored.
    """
    cut = first_copies(_cut_runs(window), len, within_documents=True)
    marked = marked_texts(docs, id_col, text_col, _codes, window, min(seed, window), cut, _matcher(window))
    judged = marked.select("ord", "text", "marks").mapInArrow(
        _without_marked,
        "ord long, n_bytes long, n_removed long, removed array<struct<start: long, stop: long>>, kept_sha256 string",
    )
    return judged.select(original_id().alias("doc_id"), "n_bytes", "n_removed", "removed", "kept_sha256")
