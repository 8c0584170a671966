"""Test BagMinHash against exact weighted Jaccard, and clusters against an all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, replace_words, sorted_tuples, random_text
from tickerloom.llm.bagminhash import shingle_bags, compute_signatures
from tickerloom.llm.components import connected_components
from tickerloom.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_clusters,
)
from tickerloom.llm.staging import Workspace
from tickerloom.session import create_local_df


def bag(text, width=5):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def weighted_jaccard(left, right):
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


@pytest.mark.parametrize(
    "one, other",
    [
        ("a", "a a"),
        ("a " * 5, "a " * 7),
        ("a " * 900 + "b c", "a " * 600 + "c d"),
        ("a b c", "b c d e"),
    ],
    ids=["one and two", "within a subtree", "heavy", "plain sets"],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    left_signature, right_signature = compute_signatures(
        shingle_bags(pa.array([one, other]), 1), 20_000
    )
    expected = weighted_jaccard(bag(one, 1), bag(other, 1))
    assert np.mean(left_signature == right_signature) == pytest.approx(
        expected, abs=0.012
    )


def test_signatures_are_independent_of_batching():
    texts = ["", random_text(1, 300, 20), "x " * 50]
    batched = compute_signatures(shingle_bags(pa.array(texts), 5), 64)
    unbatched = [
        compute_signatures(shingle_bags(pa.array([text]), 5), 64)[0] for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_clusters_match_connected_components_of_similar_pairs(spark):
    rng = random.Random(3)
    base_text = random_text(1, 120)
    shared_prefix = random_text(2, 80)
    chain_text = random_text(3, 200)
    texts = [
        *(
            replace_words(base_text, *rng.sample(range(120), rng.randint(1, 4)))
            for _ in range(70)
        ),
        *(f"{shared_prefix} {random_text(100 + n, n)}" for n in range(2, 40)),
        *(
            chain_text[60 * n :] + " " + random_text(4, 200)[: 60 * n]
            for n in range(12)
        ),
        *(random_text(seed, 60) for seed in range(200, 220)),
        *[
            random_text(5, 44),
            random_text(5, 54),
            random_text(6, 43),
            random_text(6, 54),
            random_text(7, 9000),
            random_text(7, 8500),
        ],
        *[
            "x " * 40,
            "x " * 45,
            "x " * 90,
            None,
            "",
            " \n",
            "One two",
            "one\tTWO",
            "one two three",
        ],
    ]
    rng.shuffle(texts)
    bags = list(map(bag, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if weighted_jaccard(bags[a], bags[b]) >= 0.8]
    roots = reference_component_roots(range(len(texts)), edges)
    sizes = Counter(roots.values())

    clusters_df = near_duplicate_clusters(
        documents(spark, enumerate(texts)), SimilaritySettings(tile_rows=8)
    )
    rows = clusters_df.select("doc_id", "class_id", "class_size", "kept").collect()
    assert sorted(rows) == [
        (n, root, sizes[root], n == root) for n, root in roots.items()
    ]


@pytest.mark.usefixtures("at_scale")
def test_keeps_one_row_per_cluster_with_skew_duplicate_rows_and_null_ids(spark):
    hot_text = random_text(1, 100)
    duplicate_text = random_text(2, 100)
    null_id_text = random_text(3, 100)
    rows = [
        (n, replace_words(hot_text, n % 100) if n % 3 else hot_text)
        for n in range(10, 310)
    ]
    rows += [
        (1, duplicate_text),
        (1, duplicate_text),
        (None, duplicate_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [rows[0], (1, duplicate_text), (None, null_id_text)]
    assert sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_tuples(expected)


def test_long_path_with_random_node_order_forms_one_component(spark):
    nodes = random.Random(0).sample(range(-10, 14), 24)
    edges_df = create_local_df(
        spark, [*itertools.pairwise(nodes), (70, 71), (80, 80)], "a long, b long"
    )
    with Workspace(spark) as workspace:
        roots = dict(connected_components(edges_df, workspace).collect())
    assert roots == {node: -10 for node in nodes if node != -10} | {71: 70}
