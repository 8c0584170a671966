"""Input contract and shared helpers for this package's document operators.

* ``doc_id`` is an integer and ``text`` a string. Other columns may have any name: reports omit
  them, and operators that return documents pass them through unchanged.
* Null text is treated as empty. Texts are never truncated.
* Rows that share a ``doc_id`` are treated as duplicates; each gets its own result row.
* A row with a null ``doc_id`` is processed normally and identified by its text.
* Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tickerloom.llm.staging import broadcast_if_small, checkpoint_table

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Return ``doc_id`` or, if null, a surrogate key of at least 2^62 hashed from the text."""
    surrogate_key = shiftrightunsigned(xxhash64(text_or_empty()), 2) + (1 << 62)
    return coalesce(col("doc_id").cast("long"), surrogate_key)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc`` (the :func:`document_key`) and ``text``, both non-null."""
    return docs.select(document_key().alias("doc"), text_or_empty().alias("text"))


def to_keyed_structs(docs: DataFrame) -> DataFrame:
    """Select ``doc`` (the :func:`document_key`) and a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose key is in the ``doc`` column of the materialized table ``excluded``."""
    keys = broadcast_if_small(excluded.select("doc"))
    return to_keyed_structs(docs).join(keys, "doc", "left_anti").select("row.*")


def deduplicate_by_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep one row per group. ``members`` has ``doc`` and ``kept`` for every row in a group."""
    duplicates = checkpoint_table(
        members.groupBy("doc", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = exclude_documents(docs, duplicates)
    repeated_keys = duplicates.filter("kept").select("doc")
    if not repeated_keys.count():
        return unique_docs
    repeated_docs = to_keyed_structs(docs).join(
        broadcast_if_small(repeated_keys), "doc", "left_semi"
    )
    return unique_docs.union(
        repeated_docs.groupBy("doc").agg(first("row").alias("row")).select("row.*")
    )
