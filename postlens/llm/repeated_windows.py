"""Finding text windows that also occur earlier in the corpus.

The steps shared by the byte-level and the word-level operator:

1. Every document is cut into runs of consecutive windows that share a
   minimiser; equal windows have equal minimisers.
2. Minimisers are counted over the corpus (combined map-side).  One that
   occurs once cannot belong to a repeated window, so most text stops here.
3. The runs of repeated minimisers are cut out.  Of equal ones in a task
   only the first travels on, as one string, to the task of its minimiser,
   which finds the windows that start earlier; the others are known to.
4. The marked stretches go back to their documents.

The texts are shuffled once, by document, for both steps 3 and 4.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.documents import keyed_texts
from postlens.llm.text_arrays import mixed, pieces, shared_minimiser_runs, text_bytes
from postlens.session import saved

#: Turns texts (bytes end to end, offsets) into codes and their offsets.
Encoder = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

RUNS = "minimiser long, ord long, ver long, start int, windows int, places int"
STRETCHES = "minimiser long, ord long, ver long, start int, stretch binary, stop int"
MARKS = "ord long, ver long, start int, stop int"

#: Bytes of stretches a task remembers to recognise their copies.
SEEN_BYTES = 1 << 26


def _runs(encode: Encoder, window: int, seed: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            order, version = (batch.column(c).to_numpy() for c in ("ord", "ver"))
            for first, last in pieces(offsets):
                own = offsets[first : last + 1]
                codes, bounds = encode(data[own[0] : own[-1]], own - own[0])
                doc, start, count, places, minimiser = shared_minimiser_runs(codes, bounds, window, seed)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(minimiser.view(np.int64)),
                        pa.array(order[first:last][doc]),
                        pa.array(version[first:last][doc]),
                        pa.array(start.astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array(places.astype(np.int32)),
                    ],
                    names=["minimiser", "ord", "ver", "start", "windows", "places"],
                )

    return find


def first_copies(cut, length: Callable[[bytes], int], within_documents: bool):
    """``cut`` with a column ``stop``: NULL for stretches that must travel, the
    end for copies of an earlier one, which are marks already and lose their text.

    A passage that very many documents share thus leaves each task once.  When
    ``SEEN_BYTES`` are remembered the task starts afresh, and later copies
    travel too.  ``length`` counts the codes of a stretch; copies in the same
    document count only if ``within_documents``.
    """

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple[int, int]] = {}
        size = 0
        for batch in cut(batches):
            stretches, stops = batch.column("stretch").to_pylist(), []
            orders, starts = batch.column("ord").to_pylist(), batch.column("start").to_pylist()
            for i, (order, start, stretch) in enumerate(zip(orders, starts, stretches)):
                place = (order, start if within_documents else 0)
                first = seen.get(stretch)
                if first is not None and first < place:
                    stretches[i] = None
                    stops.append(start + length(stretch))
                    continue
                stops.append(None)
                if first is None:
                    size += len(stretch)
                seen[stretch] = place
                if size > SEEN_BYTES:
                    seen, size = {}, 0
            stop = pa.array(stops, pa.int32())
            # Marks need no minimiser; they are spread over all tasks.
            order, version = (batch.column(c).to_numpy().view(np.uint64) for c in ("ord", "ver"))
            anywhere = pa.array(mixed(order ^ version).view(np.int64))
            key = pc.if_else(stop.is_valid(), anywhere, batch.column("minimiser"))
            yield pa.RecordBatch.from_arrays(
                [key, *batch.columns[1:4], pa.array(stretches, pa.binary()), stop],
                names=["minimiser", "ord", "ver", "start", "stretch", "stop"],
            )

    return combined


def _match_undecided(match):
    """``match`` for the stretches without ``stop``; the others pass as marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks: list[pa.RecordBatch] = []

        def undecided() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                decided = batch.column("stop").is_valid()
                marks.append(batch.filter(decided).select(["ord", "ver", "start", "stop"]))
                yield batch.filter(pc.invert(decided)).select(["minimiser", "ord", "ver", "start", "stretch"])

        for found in match(undecided()):
            yield found
            yield from marks
            marks.clear()
        yield from marks

    return run


def grouped_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """Consecutive rows of one minimiser, from rows sorted by it:
    ``minimiser, [(ord, ver, start, stretch), ...]``."""
    current, rows = None, []
    for batch in batches:
        for key, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != current:
                if rows:
                    yield current, rows
                current, rows = key, []
            rows.append(tuple(row))
    if rows:
        yield current, rows


def mark_batches(marks: Iterator[tuple[int, int, int, int]], size: int = 50_000) -> Iterator[pa.RecordBatch]:
    """``ord, ver, start, stop`` tuples as record batches."""
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    names = ["ord", "ver", "start", "stop"]

    def packed(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    rows = []
    for mark in marks:
        rows.append(mark)
        if len(rows) == size:
            yield packed(rows)
            rows = []
    if rows:
        yield packed(rows)


def marked_texts(
    docs: DataFrame, id_col: str, text_col: str, encode: Encoder, window: int, seed: int, cut, match
) -> DataFrame:
    """``ord, ver, text, marks``: every document with the stretches (arrays of
    ``start, stop`` in codes, NULL if none) whose windows start earlier.

    ``cut`` (see ``first_copies``) takes batches of ``ord, ver, text, runs``
    and yields STRETCHES; ``match`` takes those that travel sorted by
    minimiser, then document order, and yields MARKS.
    """
    texts = keyed_texts(docs, id_col, text_col)
    runs = saved(texts.mapInArrow(_runs(encode, window, seed), RUNS), "window-runs")
    repeated = runs.groupBy("minimiser").agg(F.sum("places").alias("n")).where("n > 1").select("minimiser")
    by_doc = saved(
        runs.join(repeated, "minimiser")
        .groupBy("ord", "ver")
        .agg(F.collect_list(F.struct("minimiser", "start", "windows")).alias("runs")),
        "repeated-runs",
    )
    in_order = texts.join(by_doc, ["ord", "ver"]).sortWithinPartitions("ord", "ver")
    stretches = in_order.mapInArrow(cut, STRETCHES)
    marks = (
        stretches.repartition("minimiser")
        .sortWithinPartitions("minimiser", "ord", "ver", "start")
        .mapInArrow(_match_undecided(match), MARKS)
        .groupBy("ord", "ver")
        .agg(F.collect_list(F.struct("start", "stop")).alias("marks"))
    )
    return texts.join(marks, ["ord", "ver"], "left")


def covered(marks: list[dict] | None, n: int) -> np.ndarray:
    """True where a mark covers one of ``n`` codes."""
    steps = np.zeros(n + 1, np.int64)
    for mark in marks or ():
        steps[mark["start"]] += 1
        steps[mark["stop"]] -= 1
    return np.cumsum(steps[:-1]) > 0
