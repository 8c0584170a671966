"""Splits have exact sizes and do not depend on partitioning; metrics match worked examples."""

import math
from collections import Counter

import pytest

from tests.support import collect_column, collect_records
from tickerloom.operators import splits
from tickerloom.operators.labels import balanced_weights
from tickerloom.operators.splits import TEST_FILTER, Holdout
from tickerloom.queries import prices

LABELS = [0, 0, 0, 1, 1, 1, 1, 1]


def make_examples(spark, count):
    return spark.range(count).selectExpr("id", "int(id % 7 < 2) AS label")


def held_out_ids(split_df):
    return {row.id for row in split_df.where(TEST_FILTER).collect()}


@pytest.mark.parametrize(
    ("count", "held_out"), [(0, 0), (1, 1), (15, 3), (16, 4), (50_001, 10_001)]
)
def test_random_split_holds_out_20_percent_rounded_up(spark, count, held_out):
    assert (
        len(held_out_ids(splits.random_split(make_examples(spark, count), ["id"])))
        == held_out
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_examples(spark, 20_000)
    test_ids = held_out_ids(splits.stratified_split(df, ["id"]))
    assert test_ids == held_out_ids(splits.stratified_split(df.repartition(13), ["id"]))
    reseeded_ids = held_out_ids(splits.stratified_split(df, ["id"], Holdout(seed=1)))
    assert len(test_ids & reseeded_ids) / len(test_ids) == pytest.approx(0.2, abs=0.03)
    assert all(
        150 < count < 250 for count in Counter(n // 1000 for n in test_ids).values()
    )


def test_stratified_split_preserves_class_proportions_and_adds_weights(spark, odd_data):
    rows = collect_records(prices.stratified_split(spark, odd_data))
    counts = Counter(row["label"] for row in rows)
    test_counts = Counter(row["label"] for row in rows if row["split"] == "test")
    assert len(rows) == prices.action_labels(spark, odd_data).count()
    assert test_counts.total() == math.ceil(len(rows) / 5)
    assert all(
        abs(test_counts[k] - test_counts.total() * n / len(rows)) < 1
        for k, n in counts.items()
    )
    assert all(row["weight"] == len(rows) / (2 * counts[row["label"]]) for row in rows)


def test_expanding_folds_grow_train_set_with_fixed_test_size(spark):
    folds_df = splits.expanding_folds(make_examples(spark, 10), ["id"])
    for fold, n_train in enumerate((4, 6, 8)):
        assignments = collect_column(
            folds_df.where(f"fold = {fold}"), "split", "position"
        )
        assert assignments == ["train"] * n_train + ["test"] * 2
    assert splits.expanding_folds(make_examples(spark, 3), ["id"]).isEmpty()


def test_balanced_bootstrap_samples_minority_count_per_class_with_replacement(spark):
    bags = splits.balanced_bootstrap(
        make_examples(spark, 7000), ["id"], n_bags=3
    ).toPandas()
    assert (bags.label == (bags.id % 7 < 2)).all() and not bags.duplicated(
        ["bag", "id"]
    ).any()
    totals = bags.groupby(["bag", "label"]).draws.agg(["sum", "size"])
    assert list(totals["sum"]) == [2000] * 6
    for (_, label), n_distinct in totals["size"].items():
        class_size = (5000, 2000)[label]
        assert n_distinct / class_size == pytest.approx(
            1 - math.exp(-2000 / class_size), abs=0.03
        )
    assert set(bags[bags.bag == 0].id) != set(bags[bags.bag == 1].id)


def test_balanced_bootstrap_is_empty_for_single_class(spark):
    assert splits.balanced_bootstrap(make_examples(spark, 2), ["id"]).isEmpty()
