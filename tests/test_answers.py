"""Answers worked out by hand for cases that are easy to get wrong."""

from pyspark.sql import functions as F
from postlens.operators.hashtags import compare_hashtag_trends, user_top_hashtags
from postlens.schema import TWEET_COLUMNS, TWEET_SCHEMA
from postlens.sources.dump_files import parse_dump_lines

STAMP = "2020-04-01T10:00:00Z"


def _posts(spark, *rows):
    """Made-up posts; columns not given are NULL."""
    full = [{"created_at": STAMP, "account_created_at": STAMP} | r for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in TWEET_COLUMNS) for r in full], TWEET_SCHEMA)


def test_posts_without_author_are_one_author(spark):
    posts = _posts(spark, {"text": "#a #b #a"}, {"text": "#b, #a"}, {"text": "#c", "user_id": "7"})
    authors = spark.createDataFrame([(None,), ("7",)], "user_id string")
    got = sorted(map(tuple, user_top_hashtags(posts, authors).collect()), key=str)
    assert got == [("7", 1, "#c", 1), (None, 1, "#a", 3), (None, 2, "#b", 2)]


def test_hashtag_trends_side_by_side(spark):
    posts = _posts(
        spark,
        {"text": "#A, #a #b"},
        {"text": "#a", "created_at": "2020-04-03T01:00:00Z"},
        {"text": "#b #b #b #b", "created_at": "2019-04-03T01:00:00Z"},
        {"text": "#c #c #c", "created_at": None},
        {"text": "#d", "created_at": "2020-04-31T01:00:00Z"},
    )
    got = {r.day.day: (r.hashtags, r.tag_1, r.tag_2, r.tag_3) for r in compare_hashtag_trends(posts, 3).collect()}
    means = {1: (1.0, 2.0), 2: (1.0, 2.0), 3: (1.0, 1.5), 4: (1.0, 1.5), 5: (1.0, 1.5), 6: (None, 1.0), 7: (None, 1.0)}
    assert got == {day: (["#b", "#a", "#c"], *both, None) for day, both in means.items()}


def test_complete_records_of_any_length_are_good(spark):
    header = ",".join(c for c in TWEET_COLUMNS if c != "dump_date")
    lines = [header, '1,2,,,"long', *["x"] * 10_001, 'end"' + "," * 13, '3,4,,,"open', *["y"] * 5]
    df = spark.createDataFrame([("2020-04-01_posts_00001.csv", i, t) for i, t in enumerate(lines, 1)], "file_name string, line_no long, line string")
    records = parse_dump_lines(df, max_record_lines=3).records
    got = records.select("kind", "first_line", "n_lines", F.length("text")).orderBy("first_line", "part").collect()
    assert tuple(got[0]) == ("good", 2, 10_003, len("long\n" + "x\n" * 10_001 + "end"))
    assert [(r.kind, r.n_lines) for r in got[1:]] == [("bad", 3), ("continued", 3)]
