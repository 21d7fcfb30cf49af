"""Copies and repeated passages, against the plain versions."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postlens.llm import repeated_windows
from postlens.llm.byte_windows import earlier_starts, remove_repeated_byte_windows
from postlens.llm.exact_duplicates import drop_copies, judge_copies
from postlens.llm.repeated_windows import first_copies
from postlens.llm.word_windows import remove_repeated_word_windows

from . import plain


def _texts(seed: int = 1) -> list[tuple]:
    """Made-up documents: shared passages, copies, NULLs, loops and odd white space."""
    rng = random.Random(seed)
    words = ["a", "bé", " ", "ccc", "dd.", "漢字", "e f", "x"]
    passage = [" ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(70)) for _ in range(4)]
    docs = [(None, passage[0]), (1, None), (2, ""), (3, " \t\n"), (4, "loop " * 400), (5, "loop " * 90), (6, "ab" * 300)]
    for i in range(7, 40):
        parts = [rng.choice(passage) if rng.random() < 0.5 else f"own{rng.random()} " * 3 for _ in range(rng.randrange(1, 5))]
        docs.append((i, rng.choice([" ", "\r\n", "\x0b"]).join(parts)))
    return docs + [(i + 100, text) for i, text in docs[7:12]]


def _frame(spark, docs):
    """The documents with extra columns whose names the operators use inside."""
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    return rows.select("*", F.lit("x").alias("ord"), F.lit(1).alias("marks"), F.lit(2).alias("size"), F.lit(0).alias("bucket"))


def test_repeated_words(spark):
    docs = _texts()
    got = remove_repeated_word_windows(_frame(spark, docs)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, plain.sha256(r.kept_text)) for r in got} == plain.repeated_words(docs)


def test_repeated_bytes(spark):
    docs = _texts()
    got = remove_repeated_byte_windows(_frame(spark, docs)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.removed), r.kept_sha256) for r in got} == plain.repeated_bytes(docs)


def test_earlier_starts_of_every_string():
    rng = random.Random(3)
    for _ in range(300):
        size = rng.randrange(1, 9)
        stretches = list({bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(size, 30))): 1 for _ in range(5)})
        seen, expected = set(), []
        for s in stretches:
            expected.append([])
            for at in range(len(s) - size + 1):
                expected[-1].append(s[at : at + size] in seen)
                seen.add(s[at : at + size])
        assert [flags.tolist() for flags in earlier_starts(stretches, size)] == expected


def test_exact_copies(spark):
    docs = [*_texts(), (200, "a b"), (201, "a  b"), (202, "ab"), (203, "a b")]
    got = judge_copies(_frame(spark, docs), bucket_entries=3).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == plain.exact_copies(docs)


def test_rows_repeating_an_id_leave_one(spark):
    docs = _frame(spark, [(1, "same"), (1, "same"), (1, "s ame"), (None, "same"), (2, "other")])
    assert sorted(map(tuple, drop_copies(docs).select("doc_id", "text").collect())) == [(1, "s ame"), (2, "other")]


def test_texts_without_id_whose_32_bit_hashes_are_equal(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    numbers = spark.range(300_000)
    long, short = (numbers.select(F.concat(F.lit(start), "id").alias(name)) for name, start in (("long", passage), ("short", "x")))
    twins = long.join(short, F.hash("long") == F.hash("short")).first()
    docs = spark.createDataFrame([(None, twins.long), (None, twins.short), (1, passage)], "doc_id long, text string")
    got = {(r.doc_id, r.n_bytes, r.n_removed) for r in remove_repeated_byte_windows(docs).collect()}
    assert got == {(None, len(twins.long), 0), (None, len(twins.short), 0), (1, len(passage), len(passage))}


@pytest.mark.parametrize("remembered", [1, 1 << 20])
def test_a_passage_in_many_documents_leaves_a_task_once(monkeypatch, remembered):
    monkeypatch.setattr(repeated_windows, "SEEN_BYTES", remembered)
    rows = [(7, order, 0, start, b"same") for order in range(50) for start in (3, 9)] + [(8, 60, 0, 0, b"other")]
    columns = ["minimiser", "ord", "ver", "start", "stretch"]
    batches = [pa.RecordBatch.from_pylist([dict(zip(columns, r)) for r in rows[i : i + 30]]) for i in range(0, 101, 30)]
    batches = [b.set_column(3, "start", b["start"].cast(pa.int32())) for b in batches]
    for within, travelling in ((True, {(0, 3), (60, 0)}), (False, {(0, 3), (0, 9), (60, 0)})):
        got = [r for b in first_copies(lambda given: given, len, within)(iter(batches)) for r in b.to_pylist()]
        assert [(r["ord"], r["start"]) for r in got] == [r[1:4:2] for r in rows]
        assert all((r["stop"] is None) == (r["stretch"] is not None) for r in got)
        assert all(r["stop"] == r["start"] + 4 for r in got if r["stop"])
        travelled = {(r["ord"], r["start"]) for r in got if r["stretch"]}
        assert travelled == travelling if remembered > 1 else travelled >= travelling


@pytest.mark.parametrize("operator", [remove_repeated_word_windows, remove_repeated_byte_windows, judge_copies, drop_copies])
def test_no_documents(spark, operator):
    assert operator(_frame(spark, [(1, "x")]).where("false")).collect() == []
