"""Small hand-made inputs with answers derived by hand.

All rows here are made up for the tests.
"""

import datetime as dt


from postlens.operators import hashtags as H
from postlens.schema import POST_COLUMNS

FX1 = (
    "post_id,user_id,created_at,text,source,country_code\n"
    "1,u1,2020-04-01T08:00:00Z,\"plain, #one\",Twitter Web App,BR\n"
    "2,u2,2020-04-01T09:00:00Z,\"first #two\nsecond #three\",Twitter Web App,BR\n"
    "3,u3,2020-04-01T10:00:00Z,\"say \"\"hi\"\", #four\",Twitter Web App,US\n"
)
FX1_SCHEMA = "post_id string, user_id string, created_at string, text string, source string, country_code string"


def _posts(spark, rows):
    schema = ", ".join(f"{c} string" for c in POST_COLUMNS)
    full = [tuple(r.get(c) for c in POST_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schema)


FX2 = [
    {"text": "#Covid, #covid. #covid!", "country_code": "BR"},
    {"text": "a,#Home x#no #", "country_code": "BR"},
    {"text": None, "source": "#Home"},
    {"text": "#Covid\t#Tab", "country_code": "US"},
]
FX2_EXPECTED = {
    "global": {"#covid": 2, "#home": 2, "#": 1, "#covid\t#tab": 1, "#covid!": 1},
    "country": {"#covid": 2, "#": 1, "#covid!": 1, "#home": 1},
    "raw_text": {"#": 1, "#Covid\t#Tab": 1, "#Covid,": 1, "#covid!": 1, "#covid.": 1},
    "raw_row": {"#": 1, "#Covid\t#Tab": 1, "#Covid,": 1, "#Home": 1, "#covid!": 1, "#covid.": 1},
    "cased_row": {"#Home": 2, "#": 1, "#Covid": 1, "#Covid\t#Tab": 1, "#covid": 1, "#covid!": 1},
    "raw_country": {"#": 1, "#Covid,": 1, "#covid!": 1, "#covid.": 1},
    "whitespace_row": {"#": 1, "#covid": 1, "#covid!": 1, "#covid,": 1, "#covid.": 1, "#home": 1, "#tab": 1},
}


def test_hashtag_variants(spark):
    df = _posts(spark, FX2)
    for name, expected in FX2_EXPECTED.items():
        got = {r["hashtag"]: r["n"] for r in H.top_hashtags(df, name, 15).collect()}
        assert got == expected, name
    table = H.hashtag_variant_table(df).collect()
    assert {(r["variant"], r["hashtag"]): r["n"] for r in table} == {
        (v, h): n for v, tags in FX2_EXPECTED.items() for h, n in tags.items()
    }
