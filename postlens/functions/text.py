"""Text expressions: punctuation blanking, case folding, whole-row text, tokens."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three characters the hashtag jobs turn into spaces: period, comma, double quote.
BLANKED_PUNCTUATION = '.,"'

# The same three characters as a regex class; regexp_replace runs about twice
# as fast as translate on long texts.
_BLANKED_CLASS = '[.,"]'

# Separators of the "any whitespace" tokenisation: space, tab, line feed,
# carriage return, vertical tab and form feed (Java regex class).
WHITESPACE_PATTERN = "[ \\t\\n\\r\\x0B\\f]"

# Separators of the single-space tokenisation (a regex matching one space).
SPACE_PATTERN = " "


def blank_punctuation(col: Column) -> Column:
    """Replace each '.', ',' and '"' by a space; nothing else changes."""
    return F.regexp_replace(col, _BLANKED_CLASS, " ")


def normalise_text(col: Column) -> Column:
    """Blank the three punctuation marks, then lower-case (Unicode)."""
    return F.lower(blank_punctuation(col))


def row_text(columns: Iterable[str]) -> Column:
    """The non-NULL values of ``columns`` joined by one space; never NULL."""
    return F.concat_ws(" ", *[F.col(c) for c in columns])


def split_tokens(col: Column, pattern: str = SPACE_PATTERN) -> Column:
    """Split on a separator regex; empty tokens are kept, NULL gives NULL."""
    return F.split(col, pattern)


def tokens_with_prefix(tokens: Column, prefix: str) -> Column:
    """Keep the tokens that start with ``prefix`` (a bare prefix counts)."""
    return F.filter(tokens, lambda t: t.startswith(prefix))


def prefixed_tokens(
    text: Column,
    prefix: str = "#",
    *,
    blank: bool = True,
    lowercase: bool = True,
    pattern: str = SPACE_PATTERN,
) -> Column:
    """Array of the tokens of ``text`` starting with ``prefix``.

    ``blank`` turns '.', ',' and '"' into spaces first, ``lowercase`` folds
    case, and ``pattern`` is the separator regex.  NULL text gives NULL,
    which ``explode`` turns into no rows.
    """
    if blank:
        text = blank_punctuation(text)
    if lowercase:
        text = F.lower(text)
    return tokens_with_prefix(split_tokens(text, pattern), prefix)
