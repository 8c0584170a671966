"""Test lookup and as-of joins against nested-loop references and check their physical plans."""

import random
from datetime import datetime

import pytest

from tests.support import assert_same_rows, get_physical_plan, collect_records
from tickerloom.operators.joins import asof_join, lookup_join, estimate_size_bytes
from tickerloom.queries import features, prices
from tickerloom.session import create_local_df


def make_skewed_df(spark, num_rows, id_col, seed):
    """Return rows and their DataFrame, with one hot key, null keys, and null and duplicate timestamps."""
    rng = random.Random(seed)
    timestamps = [None] + [datetime(2020, 1, day) for day in range(1, 12)]
    keys = ["hot"] * 5 + ["a", "b", None, None, id_col]
    rows = [
        (rng.choice(keys), rng.choice(timestamps), row_id) for row_id in range(num_rows)
    ]
    schema = f"key string, {id_col}_time timestamp_ntz, {id_col} long"
    return rows, create_local_df(spark, rows, schema)


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_returns_each_match_once(spark, how):
    (facts, left), (entries, right) = make_skewed_df(
        spark, 600, "fact", 1
    ), make_skewed_df(spark, 9, "entry", 2)
    expected = []
    for key, _, fact in facts:
        matches = [
            entry
            for right_key, _, entry in entries
            if key is not None and right_key == key
        ]
        expected += [
            {"fact": fact, "entry": e} for e in matches or [None] * (how == "left")
        ]
    assert_same_rows(collect_records(lookup_join(left, right, "key", how)), expected)


@pytest.mark.usefixtures("at_scale")
def test_lookup_join_uses_salting_above_broadcast_threshold(spark):
    joined = lookup_join(
        make_skewed_df(spark, 600, "fact", 1)[1],
        make_skewed_df(spark, 9, "entry", 2)[1],
        "key",
    )
    assert any(
        "SortMergeJoin" in line and "_salt" in line
        for line in get_physical_plan(joined).splitlines()
    )


def test_size_estimate_accounts_for_string_length(spark):
    assert (
        estimate_size_bytes(spark.range(10).selectExpr("repeat('x', 100000) AS text"))
        > 1_000_000
    )


@pytest.mark.usefixtures("either_scale")
def test_asof_join_matches_latest_entry_and_breaks_ties_by_highest_id(spark):
    (facts, left), (entries, right) = make_skewed_df(
        spark, 400, "fact", 3
    ), make_skewed_df(spark, 300, "entry", 4)
    expected = []
    for key, time, fact in facts:
        candidates = [
            (t, e)
            for k, t, e in entries
            if key and time and k == key and t and t <= time
        ]
        expected.append(
            {"fact": fact, "entry": max(candidates)[1] if candidates else None}
        )
    joined = asof_join(
        left, right, "key", ("fact_time", "fact"), ("entry_time", "entry")
    )
    assert_same_rows(collect_records(joined.rows), expected)


@pytest.mark.parametrize("query", [prices.relative_strength, prices.price_returns])
def test_indicators_use_one_shuffle_one_sort_and_no_python_udfs(
    spark, small_data, query
):
    plan = get_physical_plan(query(spark, small_data))
    assert plan.count("Exchange") == plan.count("Sort ") == 1
    assert "Python" not in plan and "Arrow" not in plan and "volume" not in plan


@pytest.mark.usefixtures("at_scale")
def test_large_feature_plans_have_no_nested_loops_or_single_partitions(spark, odd_data):
    plan = get_physical_plan(features.training_set_build(spark, odd_data))
    for forbidden in (
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
        "Python",
        "Arrow",
    ):
        assert forbidden not in plan
