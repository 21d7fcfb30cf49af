"""Array views of Arrow text columns: words, window hashes and minimisers of a
whole batch of documents at once.

Hashes are polynomials over 64-bit integers, so a hash of any stretch is the
difference of two prefix sums.  They only choose where texts meet; the
operators compare the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer document is a piece of its own.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, end to end, and the n + 1 offsets."""
    column = pc.fill_null(column, "") if column.null_count else column
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents holding about ``limit`` bytes each."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, n)
        first = last


def _grown(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, PIECE_BYTES), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def stretch_hashes(codes: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of ``codes[start:end]`` for many stretches."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _grown("up", len(codes)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _grown("down", len(codes) + 1)[starts])


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of anything but space, tab, line
    feed, vertical tab, form feed, carriage return), which never cross
    documents, and for each document the index of its first word (n + 1)."""
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins = solid[:-1].copy()
    begins[1:] &= ~solid[:-2]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = solid[edges]
    stops = solid[:-1] & ~solid[1:]
    cuts = edges[edges > 0] - 1
    stops[cuts] = solid[cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each run of ``width`` neighbours."""
    n, span = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span : width - span + n])


def shared_minimiser_runs(
    codes: np.ndarray, offsets: np.ndarray, window: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows of ``window`` codes whose least hashed
    ``seed`` codes (their minimiser) are the same.

    Returns document, start within the document, number of windows, number of
    places where the minimiser stands and the minimiser of each run.  Equal windows have equal minimisers, wherever
    they stand; windows never cross documents.
    """
    if len(codes) < window:
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),)
    seeds = stretch_hashes(codes, slice(0, len(codes) - seed + 1), slice(seed, len(codes) + 1))
    least = window_minima(seeds, window - seed + 1)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    fits = np.arange(len(least)) + window <= offsets[doc + 1]
    change = np.ones(len(least), bool)
    change[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | (fits[1:] != fits[:-1])
    starts = np.flatnonzero(change)
    counts = np.diff(np.append(starts, len(least)))
    # A minimiser that leaves with its window's first code, in a run that goes on, stands again further on.
    moves = np.append(0, np.cumsum(seeds[: len(least)] == least))
    places = 1 + moves[starts + counts - 1] - moves[starts]
    keep = fits[starts]
    starts, counts, places = starts[keep], counts[keep], places[keep]
    return doc[starts], starts - offsets[doc[starts]], counts, places, least[starts]
