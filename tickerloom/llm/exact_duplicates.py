"""Exact deduplication by tree-merging sorted runs of digests. No Python runs on executors.

Every input partition is a leaf: a sorted, deduplicated run of digests. Each round merges
``fan_in`` adjacent runs into one, as in a binomial reduction, until only the root remains. Merged
runs are partitioned by digest, so neither the root nor a text with millions of duplicates
overloads a single task: each merge combines at most ``fan_in`` entries per digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from tickerloom.llm.corpus import document_key, deduplicate_by_group, text_or_empty
from tickerloom.llm.staging import Workspace, broadcast_if_small, checkpoint_table
from tickerloom.operators.joins import lookup_join

# Whitespace that is not already a single space.
_IRREGULAR_SPACE = r"\s{2,}|[\t-\r]"
_FINGERPRINT_COLUMNS = ["digest", "n_bytes", "witness"]


class DigestCollision(RuntimeError):
    """Raised when different texts share a digest, length and secondary hash (``witness``)."""


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space; null becomes empty."""
    return regexp_replace(text_or_empty(), _IRREGULAR_SPACE, " ")


def exact_duplicates(
    docs: DataFrame, fan_in: int = 8, compare_texts: bool = True
) -> DataFrame:
    """Group documents by whitespace-normalized text and mark the smallest ``doc_id`` as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``
    (the SHA-256 of the :func:`normalized_text`) and the document key, ``doc``.

    At every level, entries merge only if their digest, length and an independent secondary hash
    all match. With ``compare_texts``, the members of each final group are also compared byte for
    byte, which rescans the documents and raises :class:`DigestCollision` on a mismatch.

    Null and empty texts form one group. A null ``doc_id`` is kept only if its group has no other
    id. Repeated rows all count towards ``group_size`` and get the same ``kept`` value.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    texts = docs.select(
        "doc_id", document_key().alias("doc"), normalized_text().alias("text")
    )
    fingerprints = checkpoint_table(
        texts.select("doc_id", "doc", *_identity(), spark_partition_id().alias("run"))
    )
    groups = checkpoint_table(
        _merge_runs(fingerprints, fan_in).filter("group_size > 1")
    )
    members = lookup_join(fingerprints, groups, _FINGERPRINT_COLUMNS)
    if compare_texts:
        _check_digest_collisions(docs, members.filter("group_size > 1"))
    keep_id = when(isnull("group_size"), col("doc_id")).otherwise(col("keep_id"))
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
        "doc",
    )


def drop_exact_duplicates(docs: DataFrame, compare_texts: bool = True) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicates`, unchanged. Repeated rows appear once."""
    groups = exact_duplicates(docs, compare_texts=compare_texts)
    return deduplicate_by_group(docs, groups.filter("group_size > 1"))


def _identity() -> list[Column]:
    exprs = unhex(sha2("text", 256)), octet_length("text"), xxhash64("text")
    return [expr.alias(name) for expr, name in zip(exprs, _FINGERPRINT_COLUMNS)]


def _merge_runs(fingerprints: DataFrame, fan_in: int) -> DataFrame:
    """Tree-aggregate the runs into a ``keep_id`` and ``group_size`` per distinct text."""
    max_run_id = fingerprints.agg(F.max("run")).first()[0] or 0
    # Spark uses sort-based aggregation for the minimum of a struct, which merges the runs.
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id")
    level = fingerprints.select(
        "run", *_FINGERPRINT_COLUMNS, sort_key.alias("smallest"), lit(1).alias("rows")
    )
    while True:
        parent_run = F.expr(f"run div {fan_in}").alias("run")
        level = level.groupBy(parent_run, *_FINGERPRINT_COLUMNS).agg(
            F.min("smallest").alias("smallest"), F.sum("rows").alias("rows")
        )
        max_run_id //= fan_in
        if not max_run_id:
            return level.selectExpr(
                *_FINGERPRINT_COLUMNS,
                "smallest.doc_id AS keep_id",
                "rows AS group_size",
            )


def _check_digest_collisions(docs: DataFrame, members: DataFrame) -> None:
    """Raise if a group's texts differ. Comparing min and max allows partial aggregation."""
    with Workspace(docs.sparkSession) as workspace:
        keys = broadcast_if_small(workspace.store(members.select("doc")))
        duplicates = docs.select(document_key().alias("doc"), "text").join(
            keys, "doc", "left_semi"
        )
        texts = duplicates.select(normalized_text().alias("text"))
        groups = texts.groupBy(*_identity()).agg(
            (F.min("text") != F.max("text")).alias("mixed")
        )
        for group in groups.filter("mixed").head(1):
            raise DigestCollision(
                f"different texts have the digest {group.digest.hex()}"
            )
