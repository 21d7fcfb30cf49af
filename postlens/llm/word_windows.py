"""Removing long word sequences that an earlier document already holds.

Consecutive windows that share a minimiser travel as one packed string to the
minimiser's task, where sorting brings equal windows together and counts them
exactly (see ``repeated_windows`` for the steps around it).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm.documents import original_id
from postlens.llm.repeated_windows import covered, first_copies, grouped_stretches, mark_batches, marked_texts
from postlens.llm.text_arrays import byte_codes, stretch_hashes, text_bytes, word_bounds

#: Words in a window.
WINDOW_WORDS = 50

#: Words in a minimiser: long enough to be rare, short enough that about
#: twenty windows share one.
SEED_WORDS = 10


def _word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_bounds(data, offsets)
    return stretch_hashes(byte_codes(data), starts, ends), first


def _packed_runs(window: int):
    """Cut each run out of its document as words joined by one space."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for i, (order, version, runs) in enumerate(
                zip(*(batch.column(c).to_pylist() for c in ("ord", "ver", "runs")), strict=True)
            ):
                words = data[offsets[i] : offsets[i + 1]].tobytes().split()
                found = {(r["start"], r["windows"], r["minimiser"]) for r in runs}
                starts, counts, keys = zip(*found)
                packed = [b" ".join(words[s : s + n + window - 1]) for s, n in zip(starts, counts)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, pa.int64()),
                        pa.array([order] * len(keys), pa.int64()),
                        pa.array([version] * len(keys), pa.int64()),
                        pa.array(starts, pa.int32()),
                        pa.array(packed, pa.binary()),
                    ],
                    names=["minimiser", "ord", "ver", "start", "stretch"],
                )

    return cut


def _windows(packed: bytes, window: int) -> list[bytes]:
    gaps = np.flatnonzero(np.frombuffer(packed, np.uint8) == 32).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(packed)]
    return [packed[s:e] for s, e in zip(starts, ends[window - 1 :])]


def repeated_in_bucket(rows: list[tuple], window: int) -> Iterator[tuple[int, int, int, int]]:
    """Marks for the windows of one minimiser that also start in a document
    with a smaller id; ``rows`` are ``ord, ver, start, packed`` in order."""
    if rows[0][0] == rows[-1][0]:
        return
    holder: dict[bytes, int] = {}
    for order, _, _, packed in rows:
        holder.setdefault(packed, order)
    held = {packed: _windows(packed, window) for packed in holder}
    first: dict[bytes, int] = {}
    for text, order in sorted((text, holder[packed]) for packed, texts in held.items() for text in texts):
        first.setdefault(text, order)
    for order, version, start, packed in rows:
        begun = None
        for i, earliest in enumerate([*(first[text] for text in held[packed]), order]):
            if earliest < order and begun is None:
                begun = i
            elif earliest >= order and begun is not None:
                yield order, version, start + begun, start + i + window - 1
                begun = None


def _matcher(window: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from mark_batches(m for _, rows in grouped_stretches(batches) for m in repeated_in_bucket(rows, window))

    return match


def _without_marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        totals, removed, kept_texts = [], [], []
        for i, marks in enumerate(batch.column("marks").to_pylist()):
            words = data[offsets[i] : offsets[i + 1]].tobytes().split()
            gone = covered(marks, len(words))
            if gone.any():
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            totals.append(len(gone))
            removed.append(int(gone.sum()))
            kept_texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("ord"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept_texts)],
            names=["ord", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_word_windows(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    seed: int = SEED_WORDS,
) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` per document: the text
    without each word covered by a window of ``window`` words that also
    starts in a document with a smaller id.

    Words are runs of anything but ASCII white space, unchanged; kept ones are
    joined by one space.  Windows are judged on the input, not on what is
    left.  NULL text is empty; a NULL id comes before all others; rows
    repeating an id never remove words from each other; other columns are
    ignored.
    """
    cut = first_copies(_packed_runs(window), lambda packed: packed.count(b" ") + 1, within_documents=False)
    marked = marked_texts(docs, id_col, text_col, _word_codes, window, min(seed, window), cut, _matcher(window))
    kept = marked.select("ord", "text", "marks").mapInArrow(
        _without_marked, "ord long, n_words long, n_removed long, kept_text string"
    )
    return kept.select(original_id().alias("doc_id"), "n_words", "n_removed", "kept_text")
