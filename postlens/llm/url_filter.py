"""Judging pages by their address: site rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds the vocabulary's terms in host and path.  A
term counts where it stands alone; some also count as part of a site's name.
One strict term rejects a page; soft terms, which also occur in harmless addresses, reject it
when several different ones meet.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


#: Site rules; the longest that fits wins.
RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

#: Terms of gambling, adult and drug-selling sites that site names also join
#: with other words (``bestcasino``, ``pokerroom``).
NAME_TERMS = ("blackjack", "casino", "gambling", "jackpot", "poker", "porn", "sportsbook", "viagra")

#: Terms of such sites that other words contain by chance.
STRICT_TERMS = ("cialis", "hentai", "roulette", "sex", "xxx")

#: Terms of advertising and selling that need company; a plural is the same term.
SOFT_TERMS = (
    "ad", "adult", "bet", "bonus", "buy", "cheap", "click", "deal", "discount", "escort", "free", "loan", "nude",
    "offer", "payday", "pill", "prize", "promo", "slot", "spin", "tracker", "win", "winner",
)

#: Different soft terms that reject a page.
SOFT_LIMIT = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def vocabulary_rejects(
    names: Sequence[str] = NAME_TERMS,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
):
    """A function that tells whether a host and path are rejected by their terms.

    A term stands alone, or has a plural s.  In the host, terms of ``names``
    may also begin or end a longer word.
    """
    automaton = ahocorasick.Automaton()
    for weight, joined, terms in ((1, False, soft), (soft_limit, False, strict), (soft_limit, True, names)):
        for term in terms:
            automaton.add_word(term, (term, weight, joined))
    automaton.make_automaton()

    def rejects(host: str, path: str) -> bool:
        # A space on both sides spares the tests for the ends.
        address = f" {host}{path}  ".lower()
        found = {}
        for last, (term, weight, joined) in automaton.iter(address):
            before, after = address[last - len(term)], address[last + 1 : last + 3]
            begins = not before.isalpha()
            ends = not after[0].isalpha() or (after[0] == "s" and not after[1].isalpha())
            if (begins and ends) or (joined and last <= len(host) and (begins or ends)):
                found[term] = weight
        return sum(found.values()) >= soft_limit

    return rejects


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row.

    ``rule`` is the longest site rule that fits (NULL if none) and
    ``verdict`` its verdict, else the vocabulary's: ``allow`` or ``block``.
    A NULL url and one without ``://`` have an empty host and path.
    """

    @F.pandas_udf("boolean")
    def rejected(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series(list(map(vocabulary_rejects(), hosts, paths)), dtype=bool)

    url = F.col(f"`{url_col}`")
    parts = pages.select(F.col(f"`{id_col}`").alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    judged = parts.withColumn("fit", F.coalesce(*fits)).withColumn("rejected", rejected("host", "path"))
    return judged.select(
        "page_id", "host", "path", "fit.rule",
        F.coalesce("fit.verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"),
    )
