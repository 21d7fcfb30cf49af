"""Session SQL functions, so SQL text can call the normalisers by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

# SQL bodies of the registered functions; they mirror postlens.functions.text
# and postlens.functions.dates.
_DEFINITIONS = {
    "normalise_text": (
        "CREATE OR REPLACE TEMPORARY FUNCTION normalise_text(s STRING) RETURNS STRING "
        "RETURN lower(regexp_replace(s, '[.,\"]', ' '))"
    ),
    "post_day": (
        "CREATE OR REPLACE TEMPORARY FUNCTION post_day(s STRING) RETURNS DATE "
        "RETURN CASE WHEN substring_index(s, 'T', 1) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' "
        "THEN try_to_date(substring_index(s, 'T', 1), 'yyyy-MM-dd') END"
    ),
}


def register_text_functions(spark: SparkSession) -> list[str]:
    """Register ``normalise_text(s)`` and ``post_day(s)`` in the session.

    They are SQL functions, not Python UDFs, so calls are inlined into the
    plan and stay in generated code.
    """
    for statement in _DEFINITIONS.values():
        spark.sql(statement)
    return list(_DEFINITIONS)
