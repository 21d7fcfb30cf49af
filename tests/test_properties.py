"""Properties over generated inputs: partitioning does not change results,
moving averages stay within their window, growth is never negative."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from postlens.schema import POST_COLUMNS

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

daily_rows = st.dictionaries(st.integers(min_value=0, max_value=40), st.integers(min_value=1, max_value=500), min_size=1, max_size=15)


counters = st.one_of(st.none(), st.sampled_from(["n/a", "", " 42", "12.7", "1e3", "3000000000", "-5", "+7"]), st.integers(0, 10**6).map(str))


# Made-up post texts for the test.
_texts = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(["#", "@", "a", "B", ".", ",", '"', " ", "\t", "é", "Ç", "x"]), max_size=30),
)


def _python_tags(text, variant):
    import re
    from collections import Counter

    if text is None:
        return Counter()
    if variant.blank:
        text = text.replace(".", " ").replace(",", " ").replace('"', " ")
    if variant.lowercase:
        text = text.lower()
    tokens = re.split(r"[ \t\n\r\x0b\x0c]", text) if variant.pattern != " " else text.split(" ")
    return Counter(t for t in tokens if t.startswith("#"))


@SETTINGS
@given(rows=st.lists(st.tuples(_texts, st.sampled_from(["BR", "US", None])), min_size=1, max_size=12), parts=st.integers(1, 3))
def test_hashtag_counts_match_python(spark, rows, parts):
    from collections import Counter

    from postlens.operators.hashtags import VARIANTS, tag_counts

    full = [tuple({"text": t, "country_code": c}.get(col) for col in POST_COLUMNS) for t, c in rows]
    df = spark.createDataFrame(full, ", ".join(f"{c} string" for c in POST_COLUMNS)).repartition(parts)
    for name in ("country", "raw_text", "raw_country"):
        v = VARIANTS[name]
        expected = Counter()
        for t, c in rows:
            if v.country is None or c == v.country:
                expected += _python_tags(t, v)
        got = Counter({r["hashtag"]: r["n"] for r in tag_counts(df, v).collect()})
        assert got == expected, name
