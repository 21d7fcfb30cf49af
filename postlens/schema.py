"""Column layouts of the post tables."""

from pyspark.sql import types as T

# The 18 columns of a daily post dump, in file order.
POST_COLUMNS = (
    "status_id",
    "user_id",
    "created_at",
    "screen_name",
    "text",
    "source",
    "reply_to_status_id",
    "is_retweet",
    "favourites_count",
    "retweet_count",
    "country_code",
    "place_full_name",
    "place_type",
    "followers_count",
    "friends_count",
    "account_created_at",
    "verified",
    "lang",
)

# The post table: the dump columns as text plus the day of the dump file.
TWEET_COLUMNS = POST_COLUMNS + ("dump_date",)

POST_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in POST_COLUMNS])

TWEET_SCHEMA = T.StructType(
    list(POST_SCHEMA.fields) + [T.StructField("dump_date", T.DateType(), True)]
)

# Rows of raw dump files: one physical line per row.
DUMP_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# A parsed dump record: where it came from plus the 18 post columns.
DUMP_RECORD_COLUMNS = ("file_name", "dump_date") + POST_COLUMNS


def ddl(schema: T.StructType) -> str:
    """Schema as a DDL string, e.g. for ``spark.read.schema``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
