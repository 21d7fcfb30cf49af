"""Repeated lines, the filter audit and whitening, against plain versions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import queries
from postlens.llm.filter_audit import audit_filters
from postlens.llm.line_duplicates import remove_repeated_lines
from postlens.llm.whitening import fit_whitening, leading_components, usable_vectors, whiten
from postlens.sources.tables import read_table

from ..conftest import data_dir
from . import plain


def _lined_texts(seed: int = 5) -> list[tuple]:
    """Made-up documents of shared and own lines, with odd white space and cases."""
    rng = random.Random(seed)
    shared = [f"Shared Line number {i}" for i in range(12)] + ["short", "", "ÄÖÜ straße İstanbul", "exactly 10"]
    docs = [(None, "Shared line NUMBER 3\nown"), (-4, None), (1, ""), (2, "\n\n"), (3, " \t\n"), (4, "loop me again\n" * 3000)]
    for i in range(5, 60):
        lines = [rng.choice(shared) if rng.random() < 0.6 else f"own {rng.random()}" for _ in range(rng.randrange(1, 12))]
        docs.append((i, "\n".join(rng.choice(["", " ", "\t"]) + (x.upper() if rng.random() < 0.2 else x) + rng.choice(["", "\r", " \x0b"]) for x in lines)))
    return docs + [(i + 100, text) for i, text in docs[6:12]]


@pytest.mark.parametrize(("batches", "fan_in"), [(1, 2), (6, 2)])
def test_repeated_lines(spark, batches, fan_in):
    docs = _lined_texts()
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    rows = rows.select("*", F.lit("x").alias("line"), F.lit(1).alias("ord"), F.lit(2).alias("batch"), F.lit(3).alias("lines"))
    got = remove_repeated_lines(rows, batches=batches, fan_in=fan_in).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, plain.sha256(r.kept_text)) for r in got} == plain.repeated_lines(docs)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_rows_repeating_an_id_are_documents_of_their_own(spark):
    rows = [(1, "a line of text\nfirst text"), (1, "a line of text\nother text"), (1, "a line of text\nfirst text"), (2, "a line of text")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r.kept_text for r in got}
    # One of the two texts of id 1 is the first to have the shared line; equal rows get equal results.
    assert len(got) == 4 and texts in ({rows[0][1], "other text", ""}, {"first text", rows[1][1], ""})


def test_filter_audit(spark):
    rng = random.Random(2)
    words = ["Word", "word", "and", "$5", "UPPER", "x", "y", "größer", *(f"w{i}" for i in range(300))]
    docs = [(1, None, "en"), (2, "", None), (3, " \n", "de"), (4, "word " * 5000, ""), (5, "word " * 200, "de")]
    for i in range(6, 90):
        pool = words[rng.choice([0, 4, 6]) : rng.choice([8, 100, 300])]
        text = rng.choice([" ", "\t\n"]).join(rng.choice(pool) for _ in range(rng.choice([5, 199, 200, 260])))
        docs.append((i, rng.choice(docs)[1] if rng.random() < 0.3 else text, rng.choice(["en", "de", None])))
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(1, 120, 2)}
    rows = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumns({"part": F.lit("x"), "failed": F.lit(1), "good": F.lit(0)})
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] * 2 + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    assert {tuple(r) for r in audit_filters(rows.repartition(4), marks).collect()} == plain.filter_audit(docs, labels)


def _covariance(x: np.ndarray) -> np.ndarray:
    x = x - x.mean(axis=0)
    return x.T @ x / len(x)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_whitening_of_the_embeddings(spark, sf):
    table = read_table(spark, data_dir(sf), "embeddings").toPandas()
    table = table[[v is not None and bool(np.isfinite(v).all()) for v in table["embedding"]]]
    x = np.floor(1024 * np.vstack(table["embedding"]).astype(float)).astype(np.int64) + 100_000
    values, vectors = np.linalg.eigh(_covariance(x))
    got = queries.whitened_embeddings(spark, data_dir(sf)).toPandas().sort_values(["vec_id", "component"])
    order = np.argsort(table["vec_id"].to_numpy())
    assert len(got) == 8 * len(x) and set(got["n"]) == {len(x)}
    exact = [sum((len(x) * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(axis=0))) for row in x[order]]
    assert got["deviation"].tolist() == [d for d in exact for _ in range(8)]
    white = got["whitened"].to_numpy().reshape(-1, 8)
    expected = (x[order] - x.mean(axis=0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-7)
    assert np.allclose(got["explained"].to_numpy()[:8], values[::-1][:8] / values.sum())
    assert np.abs(_covariance(white) - np.eye(8)).max() < 1e-9 and got["identity_error"].max() < 1e-9


@pytest.mark.parametrize("spectrum", [[3, 3, 1, 1, 0], [1, 1, 1], [2], [0, 0], [9, 5, 1e-9, 1e-9, 0], [*range(40)]])
def test_components_of_known_matrices(spectrum):
    basis, _ = np.linalg.qr(np.random.default_rng(4).standard_normal((len(spectrum),) * 2))
    a = basis * spectrum @ basis.T
    values, vectors = leading_components((a + a.T) / 2, 4)
    assert np.allclose(values, sorted(spectrum, reverse=True)[:4], atol=1e-12)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(len(values)))


def test_unusable_vectors_are_left_out(spark):
    bad = [None, [], [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [1.0, 2.0, 3.0]]
    rows = [(i, v) for i, v in enumerate([*bad, [0.0, 0.5], [0.5, 0.0], [0.5, 0.5], [0.5, 0.5]])] + [(None, [0.0, 0.0])]
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("x", F.lit("clash")))
    got = whiten(vectors, fit_whitening(vectors)).collect()
    assert {r.vec_id for r in got} == {None, 6, 7, 8, 9} and len(got) == 10
    same = vectors.where("vec_id >= 8")
    assert fit_whitening(same).weights.shape[1] == 0 and whiten(same, fit_whitening(same)).collect() == []


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert remove_repeated_lines(docs).collect() == []
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
    vectors = usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert whiten(vectors, fit_whitening(vectors)).collect() == []
