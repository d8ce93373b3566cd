"""Schema conventions for document tables, and helpers for applying operator results to them.

A document is a row with a bigint ``doc_id`` and a ``text``. Null text is treated as empty. Ids may be null or
duplicated: rows are identified by id and text together, and rows that match on both get the same result. Operators work
on their own narrow projections, so other input columns can have any name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches words delimited by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, the format that tasks expect."""
    return text_or_empty().cast("binary")


def row_key(docs: DataFrame) -> Column:
    """Build a compact, uniformly distributed, non-null surrogate key from a row's id and text."""
    return F.concat_ws(
        ":", F.hex(F.xxhash64(docs["doc_id"], docs["text"])), docs["doc_id"]
    ).alias("row_key")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``row_key``, preserving all columns."""
    rejected_keys = rejected.select("row_key")
    return docs.join(
        rejected_keys, row_key(docs) == rejected_keys["row_key"], "left_anti"
    )


def wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Return ``row_key`` and all input columns nested in a ``row`` struct, so new column names cannot collide."""
    return docs.select(row_key(docs), F.struct("*").alias("row"))
