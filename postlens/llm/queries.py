"""The operators applied to whole tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.byte_windows import remove_repeated_byte_windows
from postlens.llm.exact_duplicates import judge_copies
from postlens.llm.filter_audit import audit_filters
from postlens.llm.language_id import language_of, learn_languages
from postlens.llm.line_duplicates import remove_repeated_lines
from postlens.llm.near_duplicates import near_copy_classes
from postlens.llm.page_text import extract_main_text
from postlens.llm.secret_scan import scan_secrets
from postlens.llm.source_mixing import mixing_plan
from postlens.llm.url_filter import judge_urls
from postlens.llm.whitening import fit_whitening, usable_vectors, whiten
from postlens.llm.word_windows import remove_repeated_word_windows
from postlens.sources.tables import read_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of 150% of all words takes each document, with sources
    weighed 5, 2, 1 in turn and repeated twice at most."""
    plan = mixing_plan(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of those with equal text."""
    return judge_copies(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them;
    the rest is held out to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    found = language_of(F.col("text"), learn_languages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it is 100-byte strings the corpus holds earlier."""
    judged = remove_repeated_byte_windows(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words are in 50-word windows of earlier documents."""
    kept = remove_repeated_word_windows(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: how many of each kind, and where."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    kinds = ("assign", "access", "hex")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def of_kind(*names):
        return F.filter("spans", lambda s: s["kind"].isin(*names))

    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in kinds]
    base = listed(of_kind(*kinds))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed("spans").alias("spans"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies every document belongs to."""
    return near_copy_classes(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its lines an earlier document has."""
    kept = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the leading principal components, with variance 1 each."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return whiten(vectors, fit_whitening(vectors))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes in every order, by language."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
