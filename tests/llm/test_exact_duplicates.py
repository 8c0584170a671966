"""Test merge-tree deduplication against an in-memory grouping by text."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import documents, sorted_tuples, random_text
from tickerloom.llm import exact_duplicates as module
from tickerloom.llm.exact_duplicates import (
    DigestCollision,
    drop_exact_duplicates,
    exact_duplicates,
)


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("fan_in, partitions", [(2, 11), (8, 1)])
def test_duplicate_groups_are_independent_of_merge_tree_shape(
    spark, fan_in, partitions
):
    edge_cases = [
        None,
        "",
        " ",
        "\t\r\n",
        "a b",
        "a \v\f b",
        "a\nb",
        " a b",
        "A b",
        "a\xa0b",
        "a\x85b",
    ]
    texts = (
        edge_cases
        + ["hot"] * 150
        + [random_text(n % 9, 5) for n in range(30)]
        + [random_text(0, 30_000)] * 2
    )
    rows = [
        *enumerate(texts, -3),
        (None, "hot"),
        (None, "unnamed"),
        (900, "twice"),
        (900, "twice"),
    ]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep_id = min(set(ids) - {None}, default=None)
        digest = hashlib.sha256(text.encode()).digest()
        expected += [
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        ]
    result_df = exact_duplicates(documents(spark, rows, partitions=partitions), fan_in)
    assert sorted_tuples(result_df.drop("doc").collect()) == sorted_tuples(expected)


def test_digest_collision_is_resolved_by_witness_column_or_raises(spark, monkeypatch):
    docs = documents(spark, [(1, "one"), (2, "two"), (3, "two")])
    _, length, witness = module._identity()
    constant_digest = lit(b"same").alias("digest")
    monkeypatch.setattr(module, "_identity", lambda: [constant_digest, length, witness])
    assert sorted(exact_duplicates(docs).select("doc_id", "keep_id").collect()) == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    monkeypatch.setattr(
        module,
        "_identity",
        lambda: [constant_digest, length, lit("same").alias("witness")],
    )
    with pytest.raises(DigestCollision):
        exact_duplicates(docs)


def test_deduplication_keeps_one_unmodified_row_per_text(spark):
    docs = documents(
        spark, [(3, "a b"), (2, "a\nb"), (2, "a\nb"), (None, "c"), (5, None), (6, "")]
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_tuples(row[:2] for row in deduplicated_df.collect()) == [
        (2, "a\nb"),
        (5, None),
        (None, "c"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
