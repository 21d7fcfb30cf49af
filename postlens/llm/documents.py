"""The narrow table the document operators work on, and row selection by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a NULL id: it sorts before every other document.
NULL_ID = -(2**63)


def id_order(id_col: str) -> Column:
    return F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NULL_ID))


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``ord, ver, text``: the id with NULL made sortable, a 64-bit hash that tells
    apart different texts under one id, and the text with NULL as empty.
    Rows that repeat both id and text are one document."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    return docs.select(id_order(id_col).alias("ord"), F.xxhash64(text).alias("ver"), text.alias("text"))


def fingerprint(text: Column) -> Column:
    """128 bits that tell texts apart."""
    return F.unhex(F.md5(text))


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """What tells documents apart when ids are NULL or repeated: 128 bits of
    id and text.  Only rows that repeat both share it."""
    number = F.coalesce(F.col(f"`{id_col}`").cast("long").cast("string"), F.lit(""))
    return fingerprint(F.concat(number, F.lit("\n"), F.coalesce(F.col(f"`{text_col}`"), F.lit(""))))


def original_id(order: str = "ord") -> Column:
    return F.when(F.col(order) != F.lit(NULL_ID), F.col(order))
