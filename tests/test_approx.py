"""Sketch-based jobs stay within their stated error of exact answers."""

import pytest

from postlens.plans import approx

from .compare import duckdb_rows
from .conftest import data_dir


def _close(est, exact, rel=0.05):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_users_per_day(spark, sf):
    d = data_dir(sf)
    _, exact = duckdb_rows(
        """SELECT try_strptime(split_part(created_at, 'T', 1), '%Y-%m-%d')::DATE AS day,
                  count(DISTINCT user_id) FROM tweets
           WHERE created_at LIKE '%-%-%T%:%:%Z' AND account_created_at LIKE '%-%-%T%:%:%Z'
             AND regexp_matches(split_part(created_at, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             AND try_strptime(split_part(created_at, 'T', 1), '%Y-%m-%d') IS NOT NULL
           GROUP BY 1""",
        d,
    )
    got = {r["day"]: r["n_users_est"] for r in approx.approx_distinct_users_per_day(spark, d).collect()}
    assert set(got) == {day for day, _ in exact}
    for day, n in exact:
        assert _close(got[day], n), (day, got[day], n)


def test_top_hashtags_heavy_hitters(spark):
    d = data_dir("sf0.01")
    row = "concat_ws(' ', " + ", ".join(
        "status_id user_id created_at screen_name text source reply_to_status_id is_retweet favourites_count "
        "retweet_count country_code place_full_name place_type followers_count friends_count "
        "account_created_at verified lang".split()
    ) + ")"
    _, exact = duckdb_rows(
        f"""WITH t AS (SELECT unnest(string_split(lower(translate({row}, '.,"', '   ')), ' ')) AS h FROM tweets)
            SELECT h, count(*) FROM t WHERE h LIKE '#%' GROUP BY h""",
        d,
    )
    total = sum(n for _, n in exact)
    got = {r["hashtag"]: r["n_est"] for r in approx.approx_top_hashtags(spark, d).collect()}
    counts = dict(exact)
    for h, n in counts.items():
        if n >= 0.01 * total:
            assert h in got
    for h, est in got.items():
        assert counts[h] >= 0.005 * total
        assert abs(est - counts[h]) <= 0.05 * counts[h]


def test_follower_quantiles_rank(spark):
    d = data_dir("sf0.01")
    _, values = duckdb_rows(
        """SELECT country_code, TRY_CAST(regexp_extract(trim(followers_count), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS f
           FROM tweets WHERE created_at LIKE '%-%-%T%:%:%Z' AND account_created_at LIKE '%-%-%T%:%:%Z'
             AND country_code IN ('US', 'BR', 'MX')""",
        d,
    )
    by_country = {}
    for c, f in values:
        if f is not None:
            by_country.setdefault(c, []).append(f)
    rows = approx.approx_follower_quantiles(spark, d).collect()
    assert {r["country_code"] for r in rows} == set(by_country)
    for r in rows:
        vals = sorted(by_country[r["country_code"]])
        n = len(vals)
        lo = sum(1 for v in vals if v < r["followers"])
        hi = sum(1 for v in vals if v <= r["followers"])
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
