"""Near duplicates with order MinHash.

A text is a sequence of overlapping word k-mers, each labelled with how often
it occurred before.  For every hash function the sketch takes the k-mers with
the least values and keeps them in text order, so texts agree where they share
words in the same order, which follows edit similarity more closely than
shared words alone.  Texts that agree for some function are aligned word by
word within the band that the similarity allows.

A first pass compares a text with the first ones of its buckets of equal
sketches only: with the one that leads most of them, then with those that are not
in its class by then.  So a large group of copies costs one comparison per text.
The buckets of two functions together are narrower.

A passage that many texts share can put an unlike text first in all buckets,
and at the limit of similarity few sketches agree.  A second pass therefore
looks for every pair of near copies that is not in one class yet.  The edits that
the limit allows leave many runs of three words alone, so near copies still share
some when each leaves out a fixed part of its commonest ones.  Of long texts a
sample of the rest is enough: see CERTAINTY for the chance that a pair is missed.
Rare and common are told by a table of counters of fixed size; with any counts
near copies meet, good ones keep the groups small.  Large groups are dealt over
many tasks, each with a bounded part; lengths and counts of words rule out most
pairs.  In a large group the likeliest pairs are aligned at once, and what they
connect needs no other pair.

Words are only sent around for pairs whose lengths allow the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.llm.documents import document_key, id_order, original_id
from postlens.llm.text_arrays import byte_codes, mixed, pieces, stretch_hashes, text_bytes, word_bounds
from postlens.session import saved

#: Words in a k-mer.
SHINGLE_WORDS = 5

#: Least share of words that need no edit.
MIN_SIMILARITY = 0.8

#: Hash functions, each giving one chance to meet.
FUNCTIONS = 16

#: Counters that pairs of neighbouring words are spread over to tell rare from
#: common ones, besides one for each of the CODES words.
PAIR_COUNTERS = 1 << 18
CODES = 1 << 16

#: Two near copies fail to meet with a chance of exp(-CERTAINTY) at most.
CERTAINTY = 12

#: Texts of a group that are compared with each other in one piece of work.
BLOCK_TEXTS = 1024

#: Counters that the words of a text are spread over.
BAG_SIZE = 256

#: Groups of more texts look at the words themselves before they name a pair,
#: for texts of at most SHORT_WORDS words.
SMALL_GROUP = 32
SHORT_WORDS = 4096

#: Columns of an alignment whose words are looked up together.
BAND_COLUMNS = 4096

_salts = np.random.default_rng(23).integers(0, 1 << 63, (64, 1), dtype=np.uint64)


def labelled_kmers(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the k-mers of a text, each with its occurrence number; a
    shorter text is one k-mer."""
    size = min(size, len(words))
    return numbered(stretch_hashes(words, slice(0, len(words) - size + 1), slice(size, len(words) + 1)))


def numbered(kmers: np.ndarray) -> np.ndarray:
    """``kmers`` with the occurrence number of each worked into its value."""
    kmers, order = kmers.copy(), np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    repeats = np.append(False, ranked[1:] == ranked[:-1])
    if repeats.any():
        places = np.arange(len(kmers))
        number = places - np.maximum.accumulate(np.where(repeats, 0, places))
        kmers[order] = ranked + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return kmers


def order_sketch(words: np.ndarray, size: int = SHINGLE_WORDS, functions: int = FUNCTIONS) -> np.ndarray:
    """One value per hash function, its two least k-mers in text order, one
    per pair of neighbouring functions, and one for the whole text."""
    kmers = labelled_kmers(words, size)
    least = np.full((2, functions), 1 << 62)
    values = np.full((2, functions), np.iinfo(np.uint64).max, np.uint64)
    rows = np.arange(functions)
    for at in range(0, len(kmers), 1 << 16):
        hashed = (kmers[None, at : at + (1 << 16)] ^ _salts[:functions]) * np.uint64(0xBF58476D1CE4E5B9)
        hashed ^= hashed >> np.uint64(29)
        for _ in range(min(2, hashed.shape[1])):
            best = hashed.argmin(1)
            value = hashed[rows, best]
            hashed[rows, best] = np.iinfo(np.uint64).max
            worse = values.argmax(0)
            better = value < values[worse, rows]
            values[worse[better], rows[better]] = value[better]
            least[worse[better], rows[better]] = best[better] + at
    first, last = least.min(0), least.max(0)
    second = np.where(last < len(kmers), kmers[np.minimum(last, len(kmers) - 1)], np.uint64(0))
    single = mixed(kmers[first] + mixed(second))
    whole = mixed(stretch_hashes(words, np.zeros(1, int), np.full(1, len(words))))
    return np.concatenate((single, mixed(single ^ mixed(np.roll(single, 1))), whole))


def _word_pairs(codes: np.ndarray) -> np.ndarray:
    codes = codes.astype(np.uint64)
    return codes[:-1] << np.uint64(16) | codes[1:]


def _counter(pairs: np.ndarray) -> np.ndarray:
    return (mixed(pairs) & np.uint64(PAIR_COUNTERS - 1)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words, then how many pairs of words, fall on each counter."""
    words, pairs = np.zeros(CODES, np.int64), np.zeros(PAIR_COUNTERS, np.int64)
    for batch in batches:
        codes = np.frombuffer(b"".join(batch["words"].to_pylist()), "<u2")
        words += np.bincount(codes, minlength=CODES)
        pairs += np.bincount(_counter(_word_pairs(codes)), minlength=PAIR_COUNTERS)
    counts = np.concatenate((words, pairs))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])


def word_counts(sketches: DataFrame) -> np.ndarray:
    """The counters of all texts, as many for any number of them."""
    counts = np.zeros(CODES + PAIR_COUNTERS, np.int64)
    found = sketches.select("words").mapInArrow(_counts, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest_kmers(codes: np.ndarray, counts: np.ndarray, min_similarity: float = MIN_SIMILARITY) -> np.ndarray:
    """So many of the rarest k-mers of a text that every near copy has one of
    them among its own."""
    size = 3 if min_similarity >= 0.8 else 2 if min_similarity >= 0.7 else 1
    found = _rarest(codes, counts, min_similarity, size)
    # One edit can be in all k-mers of three words that a text of five has.
    return np.concatenate((found, _rarest(codes, counts, min_similarity, 2))) if size == 3 and len(codes) < 10 else found


def _rarest(codes: np.ndarray, counts: np.ndarray, min_similarity: float, size: int) -> np.ndarray:
    """An edit changes at most ``size`` k-mers, so near copies have at least
    ``shared`` in common.  Whoever leaves out fewer than that of the commonest
    keeps some that both have.  If these are many, the ones with small hashes
    do: all of them miss the limit once in exp(CERTAINTY) pairs.  A value is how
    common the k-mer is, then its hash."""
    size = min(size, len(codes))
    if not size:
        return np.empty(0, np.uint64)
    kmers, n = codes.astype(np.uint64), counts[codes]
    if size > 1:
        kmers = _word_pairs(codes)
        n = np.minimum(np.minimum(n[:-1], n[1:]), counts[CODES + _counter(kmers)])
    if size > 2:
        kmers, n = kmers[:-1] << np.uint64(16) | codes[2:], np.minimum(n[:-1], n[1:])
    values = (64 * np.log2(n + 1)).astype(np.uint64) << np.uint64(52) | mixed(numbered(kmers)) >> np.uint64(12)
    shared = max(1, int(np.ceil(len(codes) * (1 - size * (1 - min_similarity)) - size + 1 - 1e-6)))
    left_out = max(shared // 2, min(shared, 2 * CERTAINTY) - 1)
    kept = len(values) - left_out
    values = np.partition(values, kept - 1)[:kept]
    limit = min(1.0, CERTAINTY / (shared - left_out))
    return values[(values & np.uint64((1 << 52) - 1)) <= np.uint64(limit * (1 << 52))]


SKETCH_SCHEMA = "row long, ord long, key binary, n_words int, words binary, bag binary, sketch array<long>"


def word_bag(codes: np.ndarray) -> bytes:
    """How many words fall on each of BAG_SIZE counters, 255 at most."""
    return np.minimum(np.bincount(codes & (BAG_SIZE - 1), minlength=BAG_SIZE), 255).astype(np.uint8).tobytes()


def _sketches(batches: Iterator[pa.RecordBatch], size: int, functions: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for first, last in pieces(offsets):
            own = offsets[first : last + 1]
            part = data[own[0] : own[-1]]
            starts, ends, bounds = word_bounds(part, own - own[0])
            words = stretch_hashes(byte_codes(part), starts, ends)
            texts = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            codes = [(t >> np.uint64(48)).astype("<u2") for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c)[first:last] for c in ("row", "ord", "key")),
                    pa.array(np.diff(bounds), pa.int32()),
                    pa.array([c.tobytes() for c in codes], pa.binary()),
                    pa.array([word_bag(c) for c in codes], pa.binary()),
                    pa.array(
                        [order_sketch(t, size, functions).view(np.int64) if len(t) else np.zeros(1, np.int64) for t in texts],
                        pa.list_(pa.int64()),
                    ),
                ],
                names=["row", "ord", "key", "n_words", "words", "bag", "sketch"],
            )


def _connecting_pairs(a: np.ndarray, b: np.ndarray, known: np.ndarray, words: list[bytes], min_similarity: float) -> np.ndarray:
    """Which of the pairs ``a, b`` of one part are left when those with too few
    words in common are gone, and those whose classes other pairs connect.

    The pairs with most words in common are aligned at once, as long as they
    connect classes; after as many failures as there are classes, the others
    are left for later."""
    codes = [np.frombuffer(w, "<u2") for w in words]
    counts = np.stack([np.bincount(c & (SHORT_WORDS - 1), minlength=SHORT_WORDS) for c in codes]).astype(np.uint16)
    longest = np.maximum(*(np.array([len(c) for c in codes])[side] for side in (a, b)))
    common = np.concatenate(
        [np.minimum(counts[a[i : i + 1024]], counts[b[i : i + 1024]]).sum(1, dtype=np.int64) for i in range(0, len(a), 1024)]
    )
    spare = common - longest + np.floor((1 - min_similarity) * longest + 1e-9)
    order = np.argsort(-spare, kind="stable")[: np.count_nonzero(spare >= 0)]
    failures, joined, kept = len(np.unique(known[np.concatenate((a, b))])), {}, []

    def head(text: int) -> int:
        found = known[text]
        while found in joined:
            found = joined[found]
        return found

    for pair, x, y in zip(order.tolist(), a[order].tolist(), b[order].tolist()):
        first, second = head(x), head(y)
        if first == second:
            continue
        if failures:
            if not edit_similarity(words[x], words[y], min_similarity):
                failures -= 1
                continue
            joined[first] = second
        kept.append(pair)
    return np.array(kept, np.int64)


def _pairs_in_parts(rows: pa.Table, min_similarity: float) -> pa.RecordBatch:
    """Pairs of rows of one part, in different classes and on the sides to be
    compared, whose words can be those of near copies.  Rows come sorted by
    ``part`` and ``n_words``; those with ``words`` give only pairs enough to
    connect their classes."""
    part, side, known, row, n_words = (rows[c].to_numpy() for c in ("part", "side", "class", "row", "n_words"))
    bags = np.frombuffer(b"".join(rows["bag"].to_pylist()), np.uint8).reshape(-1, BAG_SIZE)
    first, lag, found = np.arange(len(part)), 0, [np.empty((2, 0), np.int64)]
    while len(first):
        lag += 1
        first = first[: np.searchsorted(first, len(part) - lag)]
        longest = n_words[first + lag]
        kept = longest - np.floor((1 - min_similarity) * longest + 1e-9)
        # Later rows of the part are longer still.
        near = (part[first] == part[first + lag]) & (n_words[first] >= kept)
        first, kept = first[near], kept[near]
        fits = (known[first] != known[first + lag]) & ((side[first] != side[first + lag]) | (side[first] == 0))
        a, kept = first[fits], kept[fits]
        b = a + lag
        apart = (np.maximum(bags[a], bags[b]) - np.minimum(bags[a], bags[b])).sum(1, dtype=np.int64)
        fits = n_words[a] + n_words[b] - apart >= 2 * kept
        found.append(np.stack((a[fits], b[fits])))
    pairs = np.concatenate(found, axis=1)
    with_words = rows["words"].is_valid().to_numpy()[pairs].all(0)
    found, pairs = [pairs[:, ~with_words]], pairs[:, with_words]
    pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
    for own in np.split(pairs, np.flatnonzero(np.diff(part[pairs[0]])) + 1, axis=1) if pairs.size else []:
        texts, places = np.unique(own, return_inverse=True)
        a, b = places.reshape(own.shape)
        found.append(own[:, _connecting_pairs(a, b, known[texts], rows["words"].take(pa.array(texts)).to_pylist(), min_similarity)])
    a, b = np.unique(np.sort(row[np.concatenate(found, axis=1)], axis=0), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _close_pairs(batches: Iterator[pa.RecordBatch], min_similarity: float) -> Iterator[pa.RecordBatch]:
    """``_pairs_in_parts`` for parts that batches may cut."""
    last: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*last, batch])
        part = rows["part"].to_numpy()
        ended = int(np.searchsorted(part, part[-1])) if len(part) else 0
        if ended:
            yield _pairs_in_parts(rows.slice(0, ended), min_similarity)
        last = rows.slice(ended).to_batches()
    if last:
        yield _pairs_in_parts(pa.Table.from_batches(last), min_similarity)


def _without_common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(2):
        short = min(len(a), len(b))
        differ = np.flatnonzero(a[:short] != b[:short])
        same = int(differ[0]) if len(differ) else short
        a, b = a[same:][::-1], b[same:][::-1]
    return a, b


def banded_edits(a: np.ndarray, b: np.ndarray, limit: int) -> int:
    """Word edits from ``a`` to ``b``, exact up to ``limit``.

    The alignment table is followed column by column.  Only cells that so few
    edits can reach are kept, as bits that tell where the count rises or falls
    from one row to the next, so one column is a few operations on integers.
    """
    a, b = _without_common_ends(a, b)
    n, m = len(a), len(b)
    slack = (limit - abs(n - m)) // 2
    above, below = max(0, m - n) + slack, max(0, n - m) + slack
    width = above + below + 1
    band, last = (1 << width) - 1, 1 << (n - m + above)
    rises, falls, edits = band >> above << above, 0, max(0, n - m)
    for at in range(0, m, BAND_COLUMNS):
        column_words = b[at : at + BAND_COLUMNS].tolist()
        first = max(0, at - above)
        rows = dict.fromkeys(column_words, 0)
        for row, word in enumerate(a[first : at + BAND_COLUMNS + below].tolist(), first - at + above):
            if word in rows:
                rows[word] |= 1 << row
        for column, word in enumerate(column_words):
            match = rows[word] >> column & band
            free = (((match & rises) + rises) ^ rises) | match | falls
            right_up, right_down = falls | (band & ~(free | rises)), free & rises
            edits += not free & last
            free = (free & band) >> 1
            rises, falls = right_down & band | (band & ~(free | right_up)), free & right_up
    return edits


def edit_similarity(a: bytes, b: bytes, least: float) -> float:
    """1 minus the word edits from ``a`` to ``b`` per word of the longer one,
    or 0 if that is under ``least``.  Words are 2-byte codes."""
    if a == b:
        return 1.0
    x, y = np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2")
    longest = max(len(x), len(y))
    limit = int((1 - least) * longest + 1e-9)
    if abs(len(x) - len(y)) > limit:
        return 0.0
    counts = (np.bincount(words & 4095, minlength=4096) for words in (x, y))
    if np.minimum(*counts).sum() < longest - limit:
        return 0.0
    edits = banded_edits(x, y, limit)
    return 1 - edits / longest if edits <= limit else 0.0


def text_sketches(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SHINGLE_WORDS,
    functions: int = FUNCTIONS,
) -> DataFrame:
    """The sketch and the words, as 2-byte codes, of every
    row of ``docs``.  Rows are numbered in ``row``, so that NULL and repeated
    ids do not matter."""
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        id_order(id_col).alias("ord"),
        document_key(id_col, text_col).alias("key"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
    )
    return saved(texts.mapInArrow(lambda batches: _sketches(batches, size, functions), SKETCH_SCHEMA), "order-sketches")


def pairs_across_classes(sketches: DataFrame, classes: DataFrame, min_similarity: float = MIN_SIMILARITY, kmers: Column | str = "kmers") -> DataFrame:
    """``a, b``: rows of ``sketches`` that have one of ``kmers`` in common, are
    in different ``classes`` (``node, root``) and have enough words in common to
    be near copies.  With the ``words`` of the texts, a large group names only
    pairs enough to connect its classes, else all."""
    texts = sketches.join(classes.withColumnRenamed("node", "row"), "row", "left").withColumn("class", F.coalesce("root", "row"))
    # Equal texts of a class have the same near copies, so one of them is enough; a sketch ends with the hash of the whole text.
    firsts = texts.groupBy("class", F.element_at("sketch", -1)).agg(F.min("row").alias("row")).select("row")
    held = texts.join(firsts, "row", "left_semi").select("row", "class", F.explode(kmers).alias("key"))
    same_key = Window.partitionBy("key")
    several = F.min("class").over(same_key) < F.max("class").over(same_key)
    held = held.select("*", F.count(F.lit(1)).over(same_key).alias("n"), several.alias("several")).where("several")
    # The texts of a large group are dealt into blocks, and every two blocks meet in a part of their own.
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS)
    held = held.withColumn("block", F.pmod(F.xxhash64("row"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    part = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    side = F.signum(F.col("block") - F.col("other")).cast("int")
    words = F.col("words") if "words" in sketches.columns else F.lit(None).cast("binary")
    short = sketches.select("row", "n_words", "bag", F.when(F.col("n_words") <= SHORT_WORDS, words).alias("words"))
    rows = held.select("row", "class", part.alias("part"), side.alias("side"), (F.col("n") > SMALL_GROUP).alias("large")).join(short, "row")
    rows = rows.withColumn("words", F.when(F.col("large"), F.col("words"))).drop("large")
    rows = rows.repartition("part").sortWithinPartitions("part", "n_words")
    return rows.mapInArrow(lambda batches: _close_pairs(batches, min_similarity), "a long, b long").distinct()


def near_copy_links(sketches: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``a, b, similarity``: rows ``a < b`` of ``sketches`` that are near
    copies, enough of them to connect every group."""

    def with_leaders(classes: DataFrame | None = None) -> DataFrame:
        """``a, b``: a text ``b`` and the first one ``a`` of each of its buckets, unless they share a class."""
        texts = sketches.select("row", "sketch", F.col("row").alias("class"))
        if classes is not None:
            texts = sketches.join(classes.withColumnRenamed("node", "row"), "row", "left").select("row", "sketch", F.coalesce("root", "row").alias("class"))
        buckets = texts.select("row", "class", F.explode("sketch").alias("value"))
        first = F.min(F.struct("row", "class")).alias("first")
        leaders = buckets.groupBy("value").agg(first, F.max("row").alias("last")).where("first.row < last").drop("last")
        return buckets.join(leaders, "value").where("class != first.class").select(F.col("first.row").alias("a"), F.col("row").alias("b"))

    def side(name: str, column: str) -> DataFrame:
        return sketches.select(F.col("row").alias(name), F.col(column).alias(f"{column}_{name}"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(
                [edit_similarity(x.as_py(), y.as_py(), min_similarity) for x, y in zip(batch["words_a"], batch["words_b"])],
                pa.float64(),
            )
            links = pa.RecordBatch.from_arrays([batch["a"], batch["b"], found], names=["a", "b", "similarity"])
            yield links.filter(pa.array(found.to_numpy(zero_copy_only=False) > 0, pa.bool_()))

    def aligned(pairs: DataFrame) -> DataFrame:
        longest = F.greatest("n_words_a", "n_words_b")
        fitting = longest - F.least("n_words_a", "n_words_b") <= F.floor((1 - min_similarity) * longest + 1e-9)
        pairs = pairs.join(side("a", "n_words"), "a").join(side("b", "n_words"), "b").where(fitting).select("a", "b")
        # Saved, so that the search's shuffles are gone before the words are sent around.
        texts = saved(pairs, "close-pairs").join(side("a", "words"), "a").join(side("b", "words"), "b")
        return saved(texts.mapInArrow(align, "a long, b long, similarity double"), "near-copy-links")

    links = aligned(with_leaders().groupBy("b").agg(F.mode("a", True).alias("a")).select("a", "b"))
    links = links.unionByName(aligned(with_leaders(connected_components(links)).distinct()))
    counts = word_counts(sketches)

    @F.arrow_udf("array<long>")
    def rarest(words: pa.Array) -> pa.Array:
        return pa.array([rarest_kmers(np.frombuffer(w.as_py(), "<u2"), counts, min_similarity).view(np.int64) for w in words], pa.list_(pa.int64()))

    return links.unionByName(aligned(pairs_across_classes(sketches, connected_components(links), min_similarity, rarest("words"))))


def judge_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``ord, key, class_ord, class_size, kept`` for every row: the sortable
    id, the document's key, the smallest sortable id of its class of near
    copies, and whether it is the one that stays of its class.

    Texts are near copies when at least 80% of the words of the longer one
    need no edit.  Texts without words are copies of each other; a NULL id
    comes before all others; every row is a member of its own.
    """
    sketches = text_sketches(docs, id_col, text_col)
    classes = connected_components(near_copy_links(sketches, min_similarity)).withColumnRenamed("node", "row")
    rows = sketches.select("row", "ord", "key").join(classes, "row", "left")
    # Both sides are saved, so that a class with very many rows can be dealt over several tasks when they are joined.
    rows = saved(rows.select("row", "ord", "key", F.coalesce("root", "row").alias("root")), "near-copy-rows")
    heads = rows.groupBy("root").agg(F.min(F.struct("ord", "row")).alias("first"), F.count(F.lit(1)).alias("class_size"))
    kept = F.col("row") == F.col("first.row")
    return rows.join(saved(heads, "near-copy-heads"), "root").select("ord", "key", F.col("first.ord").alias("class_ord"), "class_size", kept.alias("kept"))


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id, class_id, class_size`` for every row: documents joined by
    near copies (see ``judge_near_copies``) share the smallest id of their
    class."""
    judged = judge_near_copies(docs, id_col, text_col, min_similarity)
    return judged.select(original_id().alias("doc_id"), original_id("class_ord").alias("class_id"), "class_size")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row of ``docs`` of each class of near copies, the one with the
    smallest id, with all columns.  Rows that repeat both id and text stay
    together: drop exact copies first."""
    kept = judge_near_copies(docs, id_col, text_col, min_similarity).where("kept").select(F.col("key").alias("_document"))
    return docs.join(kept, document_key(id_col, text_col) == kept["_document"], "left_semi")
