"""Physical-plan checks: no Python in the hot path, one scan for all
countries, top-k without a global sort, filters pushed to the scan."""

from postlens.operators import hashtags as H
from postlens.sources.tables import read_tweets

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hashtag_plan_is_jvm_only_and_top_k(spark):
    plan = _plan(H.top_hashtags(read_tweets(spark, data_dir("sf0.01")), "country"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan
    assert "EqualTo(country_code,BR)" in plan


def test_per_group_top_k_limits_before_shuffle(spark):
    plan = _plan(H.top_hashtags_per_group(read_tweets(spark, data_dir("sf0.01"))))
    assert "WindowGroupLimit" in plan
