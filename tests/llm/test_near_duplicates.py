"""Near copies: alignment, components and classes."""

import random

import numpy as np
import pytest

from postlens.llm.components import connected_components
from postlens.llm.near_duplicates import banded_edits, drop_near_copies, edit_similarity, near_copy_classes, near_copy_links, pairs_across_classes, text_sketches, word_bag


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        at = rng.randrange(len(words))
        words[at : at + rng.randrange(2)] = [f"new{rng.randrange(1000)}"] * rng.randrange(2)
    return words


def test_banded_edits_equal_the_full_table(monkeypatch):
    rng = random.Random(5)
    for columns in (3, 4096):
        monkeypatch.setattr("postlens.llm.near_duplicates.BAND_COLUMNS", columns)
        for _ in range(400):
            a, b = ([rng.randrange(3) for _ in range(rng.randrange(1, 30))] for _ in range(2))
            limit = abs(len(a) - len(b)) + rng.randrange(12)
            found, exact = banded_edits(np.array(a, "<u2"), np.array(b, "<u2"), limit), _edits(a, b)
            assert found == exact if exact <= limit else found > limit


def test_similarity_counts_edits_per_word_of_the_longer_text():
    a, b = (np.arange(n, dtype="<u2").tobytes() for n in (10, 8))
    assert edit_similarity(a, b, 0.8) == 0.8
    assert edit_similarity(a, b, 0.81) == 0.0


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (50, 41), (60, 50), (70, 70)] + [(100, i) for i in range(101, 140)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 40 for i in (40, 41, 50, 60)} | {i: 100 for i in range(100, 140)}


def test_classes(spark):
    rng = random.Random(2)
    texts = [[f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 300))] for _ in range(12)]
    docs = [(10 * i + j, " ".join(_edited(rng, t, len(t) * j // 50))) for i, t in enumerate(texts) for j in range(4)]
    docs += [(None, None), (900, ""), (901, "one"), (902, "one"), (902, "one"), (903, "two")]
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, a int, root int")
    got = [(r.doc_id, r.class_id, r.class_size) for r in near_copy_classes(frame).collect()]
    expected = [(10 * i + j, 10 * i, 4) for i in range(12) for j in range(4)]
    expected += [(None, None, 2), (900, None, 2), (901, 901, 3), (902, 901, 3), (902, 901, 3), (903, 903, 1)]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert near_copy_classes(frame.where("false")).collect() == []


def _replaced(rng, words, times):
    words = list(words)
    for at in rng.sample(range(len(words)), times):
        words[at] = f"new{rng.randrange(10**6)}"
    return words


def _joined_pairs(spark, docs, pairs):
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in docs], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_copy_classes(frame).collect()}
    return sum(classes[a] == classes[b] for a, b in pairs), len(set(classes.values()))


def test_copies_meet_behind_a_passage_that_unlike_texts_share(spark):
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(150)]
    docs = [(i, passage + [f"u{i}x{j}" for j in range(50)]) for i in range(3)]
    for i in range(60):
        text = passage + [f"t{i}x{j}" for j in range(50)]
        docs += [(10 + 2 * i, text), (11 + 2 * i, _replaced(rng, text, 24))]
    assert _joined_pairs(spark, docs, [(10 + 2 * i, 11 + 2 * i) for i in range(60)]) == (60, 63)


def test_copies_meet_that_share_long_runs_of_words_with_many_texts_only(spark):
    # What a text and its copy have in common is the passage, which all texts have, and runs of three words.
    passage, docs = [f"p{i}" for i in range(12)], []
    for i in range(40):
        text = passage + [f"t{i}x{j}" for j in range(28)]
        copy = [f"new{i}x{j}" if j in (12, 16, 20, 24, 28, 32, 36, 39) else word for j, word in enumerate(text)]
        docs += [(2 * i, text), (2 * i + 1, copy)]
    assert _joined_pairs(spark, docs, [(2 * i, 2 * i + 1) for i in range(40)]) == (40, 40)


@pytest.mark.parametrize(("size", "least"), [(10, 95), (20, 95), (50, 98), (200, 100)])
def test_copies_at_the_limit_of_similarity(spark, size, least):
    rng = random.Random(9)
    docs = []
    for i in range(100):
        text = [f"t{i}x{j}" for j in range(size)]
        docs += [(2 * i, text), (2 * i + 1, _replaced(rng, text, size // 5))]
    joined, classes = _joined_pairs(spark, docs, [(2 * i, 2 * i + 1) for i in range(100)])
    assert joined >= least and classes == 200 - joined


def test_one_of_each_class_stays_whatever_the_ids(spark):
    rng = random.Random(4)
    texts = [[f"t{i}x{j}" for j in range(100)] for i in range(4)]
    rows = [(i, " ".join(words), f"{n}{k}") for n, (i, t) in enumerate(zip([None, None, 7, 7], texts)) for k, words in enumerate((t, _replaced(rng, t, 3)))]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, kept string")).collect()
    assert sorted(r.kept[0] for r in kept) == ["0", "1", "2", "3"]


def test_copies_are_found_among_many_unlike_texts_with_the_same_kmers(spark):
    # Rows in one bucket by a shared k-mer, cut into several blocks: all pairs of different classes count.
    rng = random.Random(3)
    texts = [np.array([rng.randrange(60000) for _ in range(40)], "<u2") for _ in range(1500)]
    texts[1400] = np.append(texts[7][:-1], 5).astype("<u2")
    rows = [(i, 40, bytearray(word_bag(t)), [*range(5)], [*range(5, 10)]) for i, t in enumerate(texts)]
    sketches = spark.createDataFrame(rows, "row long, n_words int, bag binary, sketch array<long>, kmers array<long>")
    none = spark.createDataFrame([], "node long, root long")
    assert [tuple(r) for r in pairs_across_classes(sketches, none).collect()] == [(7, 1400)]
    joined = spark.createDataFrame([(7, 7), (1400, 7)], "node long, root long")
    assert pairs_across_classes(sketches, joined).collect() == []


def test_a_large_class_is_linked_once_per_text(spark):
    rng = random.Random(6)
    text = [f"t{j}" for j in range(100)]
    docs = [(i, " ".join(_replaced(rng, text, 6))) for i in range(200)]
    links = near_copy_links(text_sketches(spark.createDataFrame(docs, "doc_id long, text string")))
    assert 199 <= links.count() < 300
    assert {r.root for r in connected_components(links).collect()} == {links.agg({"a": "min"}).first()[0]}


def test_a_large_group_names_pairs_enough_to_connect_its_classes(spark):
    # 300 near copies in one bucket, half of them in two classes already, and as many texts that only share most words with them.
    rng = random.Random(7)
    base = [rng.randrange(1000, 60000) for _ in range(100)]
    near = [np.array([rng.randrange(60000) if rng.random() < 0.04 else w for w in base], "<u2") for _ in range(300)]
    unlike = [np.array(rng.sample(base[:75], 75) + [rng.randrange(60000) for _ in range(25)], "<u2") for _ in range(300)]
    rows = [(i, 100, bytearray(word_bag(t)), bytearray(t.tobytes()), [i], [5]) for i, t in enumerate(near + unlike)]
    sketches = spark.createDataFrame(rows, "row long, n_words int, bag binary, words binary, sketch array<long>, kmers array<long>")
    known = spark.createDataFrame([(i, i % 2) for i in range(150)], "node long, root long")
    pairs = pairs_across_classes(sketches, known)
    assert pairs.count() < 300
    joined = connected_components(pairs.union(known)).where("node < 300").collect()
    assert len(joined) == 300 and {r.root for r in joined} == {0}
