"""Hashtag (and mention) counting over post rows.

A hashtag is any token starting with '#' after an optional clean-up: a bare
'#' counts, '#a#b' is one tag and 'x#y' is none.  Seven tokenisations are
kept reachable because they rank differently on dirty dumps; see
:data:`VARIANTS`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import post_day
from postlens.functions.predicates import equals, has_valid_day, in_year, well_formed
from postlens.functions.text import (
    SPACE_PATTERN,
    WHITESPACE_PATTERN,
    prefixed_tokens,
    row_text,
)
from postlens.operators.ranking import semi_join_small, top_k, top_k_per_group
from postlens.operators.trends import moving_average
from postlens.schema import POST_COLUMNS
from postlens.session import checkpointed


@dataclass(frozen=True)
class HashtagVariant:
    """One way of cutting hashtags out of a post row.

    ``scope`` is ``"row"`` (all 18 post columns joined by a space, so tags
    that slid into other columns count) or ``"text"``.  ``country`` keeps only
    rows of that exact ``country_code``.
    """

    name: str
    scope: str = "row"
    country: str | None = None
    blank: bool = True
    lowercase: bool = True
    pattern: str = SPACE_PATTERN

    def source_text(self, row_col: str | None = None) -> Column:
        if self.scope == "row":
            return F.col(row_col) if row_col else row_text(POST_COLUMNS)
        return F.col("text")

    def row_filter(self) -> Column:
        cond = F.lit(True)
        if self.country is not None:
            cond = cond & equals("country_code", self.country)
        if self.scope == "text":
            cond = cond & F.col("text").isNotNull()
        return cond

    def tags(self, prefix: str = "#", row_col: str | None = None) -> Column:
        return prefixed_tokens(
            self.source_text(row_col),
            prefix,
            blank=self.blank,
            lowercase=self.lowercase,
            pattern=self.pattern,
        )


VARIANTS: dict[str, HashtagVariant] = {
    v.name: v
    for v in (
        HashtagVariant("global", scope="row"),
        HashtagVariant("country", scope="text", country="BR"),
        HashtagVariant("raw_text", scope="text", blank=False, lowercase=False),
        HashtagVariant("raw_row", scope="row", blank=False, lowercase=False),
        HashtagVariant("cased_row", scope="row", blank=True, lowercase=False),
        HashtagVariant("raw_country", scope="text", country="BR", blank=False, lowercase=False),
        HashtagVariant("whitespace_row", scope="row", blank=False, pattern=WHITESPACE_PATTERN),
    )
}

# Normalised tags of the post text: punctuation blanked, lower-cased, single-space split.
TEXT_TAGS = HashtagVariant("text", scope="text")


def _ranking(key: str) -> list[Column]:
    return [F.desc("n"), F.asc_nulls_last(key)]


def tag_occurrences(
    df: DataFrame, variant: HashtagVariant, *keep: str, prefix: str = "#", alias: str = "hashtag"
) -> DataFrame:
    """One row per tag occurrence (repeats within a row included), with ``keep`` columns."""
    return df.where(variant.row_filter()).select(
        *keep, F.explode(variant.tags(prefix)).alias(alias)
    )


def tag_counts(
    df: DataFrame, variant: HashtagVariant, *by: str, prefix: str = "#", alias: str = "hashtag"
) -> DataFrame:
    """Occurrences per tag (and per ``by`` keys); partial aggregation runs map-side."""
    occ = tag_occurrences(df, variant, *by, prefix=prefix, alias=alias)
    return occ.groupBy(*by, alias).agg(F.count(F.lit(1)).alias("n"))


def top_hashtags(df: DataFrame, variant: HashtagVariant | str = "global", k: int = 15) -> DataFrame:
    """The ``k`` most used tags, ties by tag in code-point order: ``hashtag, n``."""
    v = VARIANTS[variant] if isinstance(variant, str) else variant
    return top_k(tag_counts(df, v), _ranking("hashtag"), k)


def top_mentions(df: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most mentioned '@' tokens of post text, normalised like tags."""
    counts = tag_counts(df, TEXT_TAGS, prefix="@", alias="mention")
    return top_k(counts, _ranking("mention"), k)


def _labelled(name: str):
    def label(tag: Column) -> Column:
        return F.struct(F.lit(name).alias("variant"), tag.alias("hashtag"))

    return label


def hashtag_variant_table(
    df: DataFrame, variants: Sequence[str] = tuple(VARIANTS), k: int = 15
) -> DataFrame:
    """Top ``k`` tags of several variants from a single scan.

    Each row yields a ``(variant, tag)`` array over all variants, exploded
    once; one aggregation counts them and a per-variant row-number keeps the
    top ``k``.  Columns: ``variant, rank, hashtag, n``.
    """
    parts = []
    for name in variants:
        v = VARIANTS[name]
        tagged = F.transform(v.tags(row_col="_row"), _labelled(name))
        parts.append(F.when(v.row_filter(), tagged).otherwise(F.array()))
    # The whole-row text is built once per row and shared by the row variants.
    rows = df.select("text", "country_code", row_text(POST_COLUMNS).alias("_row"))
    pairs = rows.select(F.explode(F.concat(*parts)).alias("p")).select("p.variant", "p.hashtag")
    counts = pairs.groupBy("variant", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["variant"], _ranking("hashtag"), k)
    return ranked.select("variant", F.col("rank").cast("int"), "hashtag", "n")


def top_hashtags_per_group(df: DataFrame, group: str = "country_code", k: int = 15) -> DataFrame:
    """The ``k`` most used normalised text tags within each non-NULL ``group``."""
    counts = tag_counts(df.where(F.col(group).isNotNull()), TEXT_TAGS, group)
    ranked = top_k_per_group(counts, [group], _ranking("hashtag"), k)
    return ranked.select(group, F.col("rank").cast("int"), "hashtag", "n")


def top_hashtags_by_authors(df: DataFrame, k: int = 15) -> DataFrame:
    """Tags used by the most distinct authors, so one prolific account cannot
    dominate; ties by more occurrences, then tag.

    The distinct count is planned as a two-step aggregation (first by tag and
    author, then by tag), so a tag used by a hot account is combined map-side.
    """
    occ = tag_occurrences(df.where(well_formed()), TEXT_TAGS, "user_id")
    counts = occ.groupBy("hashtag").agg(
        F.count_distinct("user_id").alias("n_authors"), F.count(F.lit(1)).alias("n")
    )
    return top_k(counts, [F.desc("n_authors"), F.desc("n"), F.asc("hashtag")], k)


def _ordered_pairs(tags: Column) -> Column:
    """All pairs (a, b) with a < b from a sorted, de-duplicated tag array."""
    return F.flatten(
        F.transform(
            tags,
            lambda a, i: F.transform(
                F.slice(tags, i + 2, F.greatest(F.size(tags), F.lit(1))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )


def hashtag_cooccurrence(df: DataFrame) -> DataFrame:
    """Posts whose text holds both tags, for every pair of distinct tags.

    Pairs are formed within one post's own distinct tag set (bounded by the
    post's length), never across posts.
    """
    tag_set = F.array_sort(F.array_distinct(TEXT_TAGS.tags()))
    pairs = df.where(F.col("text").isNotNull()).select(F.explode(_ordered_pairs(tag_set)).alias("p"))
    return pairs.groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("n"))


def hashtag_lifetimes(df: DataFrame, year: int = 2020) -> DataFrame:
    """First and last post day of each text tag, and its total occurrences."""
    rows = df.where(in_year("created_at", year) & has_valid_day("created_at")).withColumn(
        "day", post_day(F.col("created_at"))
    )
    occ = tag_occurrences(rows, TEXT_TAGS, "day")
    return occ.groupBy("hashtag").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n")
    )


def _top_tags_by_day(df: DataFrame, k: int, year: int) -> tuple[DataFrame, DataFrame]:
    """The top ``k`` global tags, and their occurrences on each day of ``year``.

    Rows are tokenised once: occurrences are counted by tag and day (NULL for
    rows without a valid day of ``year``) and saved, and both answers come
    from these counts.
    """
    dated = in_year("created_at", year) & has_valid_day("created_at")
    rows = df.withColumn("day", F.when(dated, post_day(F.col("created_at"))))
    counts = checkpointed(tag_counts(rows, VARIANTS["global"], "day"))
    top = top_k(counts.groupBy("hashtag").agg(F.sum("n").alias("n")), _ranking("hashtag"), k)
    return top, semi_join_small(counts.where(F.col("day").isNotNull()), top, "hashtag")


def hashtag_daily_trend(df: DataFrame, k: int = 15, days: int = 5, year: int = 2020) -> DataFrame:
    """Trailing ``days``-day mean of daily occurrences of the top ``k`` global tags."""
    _, daily = _top_tags_by_day(df, k, year)
    return moving_average(daily, ["hashtag"], days)


def compare_hashtag_trends(df: DataFrame, k: int = 15, days: int = 5, year: int = 2020) -> DataFrame:
    """The trends of the ``k`` top tags side by side: ``day, hashtags, tag_1,
    tag_2, ...`` in rank order, NULL where a tag has no value."""
    ranking, daily = _top_tags_by_day(df, k, year)
    top = [r["hashtag"] for r in ranking.collect()]
    trend = moving_average(daily, ["hashtag"], days)
    values = [F.max(F.when(F.col("hashtag") == tag, F.col("moving_avg"))) for tag in top]
    values += [F.max(F.lit(None).cast("double"))] * (k - len(top))
    ranked = F.array(*map(F.lit, top)).cast("array<string>").alias("hashtags")
    wide = trend.groupBy("day").agg(*(v.alias(f"tag_{i}") for i, v in enumerate(values, 1)))
    return wide.select("day", ranked, *(f"tag_{i}" for i in range(1, k + 1)))


def user_top_hashtags(df: DataFrame, authors: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` favourite text tags of each listed author (a bounded top list)."""
    rows = semi_join_small(df.where(well_formed()), authors, "user_id")
    counts = tag_counts(rows, TEXT_TAGS, "user_id")
    ranked = top_k_per_group(counts, ["user_id"], _ranking("hashtag"), k)
    return ranked.select("user_id", F.col("rank").cast("int"), "hashtag", "n")


def top_hashtags_per_day(df: DataFrame, k: int = 15, year: int = 2020) -> DataFrame:
    """The ``k`` most used whole-row tags of each post day of ``year``:
    ``day, rank, hashtag, n``.  A hot tag is combined map-side, and each day
    keeps only its ``k`` best rows per task before the shuffle."""
    rows = df.where(in_year("created_at", year) & has_valid_day("created_at")).withColumn(
        "day", post_day(F.col("created_at"))
    )
    counts = tag_counts(rows, VARIANTS["global"], "day")
    ranked = top_k_per_group(counts, ["day"], _ranking("hashtag"), k)
    return ranked.select("day", F.col("rank").cast("int"), "hashtag", "n")
