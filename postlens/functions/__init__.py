"""Column expressions shared by the operators."""

from postlens.functions.dates import date_in_name, day_text, padded_date, post_day, week_start
from postlens.functions.sql_functions import register_text_functions
from postlens.functions.text import (
    BLANKED_PUNCTUATION,
    SPACE_PATTERN,
    WHITESPACE_PATTERN,
    blank_punctuation,
    normalise_text,
    prefixed_tokens,
    row_text,
    split_tokens,
    tokens_with_prefix,
)

__all__ = [
    "BLANKED_PUNCTUATION",
    "SPACE_PATTERN",
    "WHITESPACE_PATTERN",
    "blank_punctuation",
    "date_in_name",
    "day_text",
    "normalise_text",
    "padded_date",
    "post_day",
    "prefixed_tokens",
    "register_text_functions",
    "row_text",
    "split_tokens",
    "tokens_with_prefix",
    "week_start",
]
