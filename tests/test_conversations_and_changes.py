"""Conversations, delivery changes, samples and rank correlation against plain Python."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from postlens.operators.changes import delivery_changes
from postlens.operators.components import connected_components
from postlens.operators.correlation import correlation
from postlens.operators.samples import group_samples
from postlens.plans import replies
from postlens.schema import TWEET_COLUMNS, TWEET_SCHEMA

from .conftest import data_dir

STAMP = "2020-04-01T10:00:00Z"


def _posts(spark, rows):
    """Made-up posts; columns not given are NULL."""
    full = [{"created_at": STAMP, "account_created_at": STAMP} | r for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in TWEET_COLUMNS) for r in full], TWEET_SCHEMA)


def _union_find(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in list(root)}


def test_components_of_chains_circles_and_stars(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10**6), 4000)
    chain, circle, hub = ids[:1500], ids[1500:1700], ids[1700:2500]
    links = [*zip(chain, chain[1:]), *zip(circle, circle[1:] + circle[:1]), *((hub[0], x) for x in hub[1:])]
    links += [(rng.choice(ids[2500:]), rng.choice(ids[2500:])) for _ in range(900)]
    frame = spark.createDataFrame([*links, *links[:50], (5, None), (None, None), (7, 7)], "a long, b long").repartition(4)
    got = {r.node: r.component for r in connected_components(frame).collect()}
    assert got == _union_find([(a, b) for a, b in links if a != b])
    assert connected_components(frame.where("a = 7")).collect() == []


def _id(text):
    return int(text) if text and text.isascii() and text.isdigit() and len(text) < 20 and int(text) < 2**63 else None


def _shaped(text):
    """LIKE '%-%-%T%:%:%Z'"""
    import re

    return text is not None and re.fullmatch(r".*-.*-.*T.*:.*:.*Z", text, re.S) is not None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_conversations(spark, sf):
    rows = pq.read_table(f"{data_dir(sf)}/tweets.parquet").to_pylist()
    rows = [(_id(r["status_id"]), _id(r["reply_to_status_id"])) for r in rows if _shaped(r["created_at"]) and _shaped(r["account_created_at"])]
    links = [(a, b if b is not None else a) for a, b in rows if a is not None]
    root = _union_find(links)
    posts = {a for a, _ in links}
    sizes = Counter(root[a] for a in posts)
    got = [tuple(r) for r in replies.reply_conversations(spark, data_dir(sf)).collect()]
    assert sorted(got) == sorted((a, root[a], sizes[root[a]]) for a in posts)


def test_changes_of_a_delivery(spark):
    base = {"text": "café", "lang": "", "favourites_count": "1"}
    stored = [{"status_id": str(i)} | base for i in range(1, 9)] + [{"status_id": "1", "text": "older", "favourites_count": "0"}, {"status_id": "99"}]
    news = {
        "1": base,
        "2": base | {"text": "café"},  # the same letters in another Unicode form
        "3": base | {"lang": None},
        "4": base | {"lang": None, "favourites_count": "2", "user_id": "u"},
        "5": base | {"text": "café "},
        "20": base,
        "no id": base,
    }
    got = delivery_changes(_posts(spark, stored), _posts(spark, [{"status_id": i} | v for i, v in news.items()])).collect()
    assert {r.status_id: (r.change, r.changed_columns) for r in got} == {
        "1": ("same", []),
        "2": ("changed", ["text"]),
        "3": ("changed", ["lang"]),
        "4": ("changed", ["user_id", "favourites_count", "lang"]),
        "5": ("changed", ["text"]),
        "20": ("new", []),
    }


def _mean_ranks(values):
    places = defaultdict(list)
    for place, v in enumerate(sorted(values), 1):
        places[v].append(place)
    return [sum(places[v]) / len(places[v]) for v in values]


def _pearson(x, y):
    mx, my = sum(x) / len(x), sum(y) / len(y)
    over = sum((a - mx) * (b - my) for a, b in zip(x, y))
    return over / (sum((a - mx) ** 2 for a in x) * sum((b - my) ** 2 for b in y)) ** 0.5


def test_correlation_with_ties(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 2, rng.randrange(50)]), rng.choice([0, 0, 0, rng.randrange(10**9)])) for _ in range(3000)]
    frame = spark.createDataFrame([*rows, (None, 1), (1, None)], "x long, y long").repartition(5)
    n, pearson, spearman = correlation(frame, "x", "y").collect()[0]
    x, y = map(list, zip(*rows))
    assert n == 3000 and pearson == pytest.approx(_pearson(x, y)) and spearman == pytest.approx(_pearson(_mean_ranks(x), _mean_ranks(y)))
    assert tuple(correlation(frame.where("y = 0"), "x", "y").collect()[0])[1:] == (None, None)
    assert tuple(correlation(frame.where("false"), "x", "y").collect()[0]) == (0, None, None)


def _sample(frame, size, seed):
    return {tuple(r) for r in group_samples(frame, "g", size, seed).collect()}


def test_samples_are_repeatable_nested_and_fair(spark):
    rows = [("big", i, None) for i in range(40)] + [("small", 1, 2), ("small", 1, None), ("small", None, 1), (None, 1, 1), (None, None, None)]
    frame = spark.createDataFrame(rows * 2 + [("big", 3, None)] * 500, "g string, a int, b int")
    ten = _sample(frame.repartition(7), 10, 1)
    assert Counter(r[0] for r in ten) == {"big": 10, "small": 3, None: 2}
    assert ten == _sample(frame.distinct().orderBy("a").coalesce(1), 10, 1) and ten != _sample(frame, 10, 2)
    assert _sample(frame, 4, 1) < ten and {r for r in ten if r[0] == "big"} == _sample(frame.where("g = 'big'"), 10, 1)
    drawn = Counter(r[1] for seed in range(40) for r in _sample(frame.where("g = 'big'").distinct().coalesce(1), 10, seed))
    # 10 times in 40 draws on average; 25 would be more than five standard deviations off.
    assert len(drawn) >= 38 and max(drawn.values()) < 25
