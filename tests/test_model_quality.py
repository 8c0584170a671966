"""Tests for the model queries on the sample tables: holdout quality and persisted job output."""

import math
import os

import numpy as np
import pytest

from tests.support import run_sql
from tickerloom.operators.splits import TEST_FILTER, time_split
from tickerloom.plans.features import build_point_in_time_examples
from tickerloom.queries import cleaning, prices
from tickerloom.queries.features_sql import LOGISTIC_SET_BUILD, TRAINING_SET_BUILD
from tickerloom.queries.prices_sql import ACTION_LABELS
from tickerloom.sources.catalog import load, load_market
from tickerloom.sources.scratch import materialize
from tickerloom.sources.table import Table


@pytest.fixture(scope="module")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def dated_examples(spark, large_data):
    return materialize(build_point_in_time_examples(load_market(spark, large_data)))


def test_random_split_and_bootstrap_have_exact_sizes(spark, odd_data):
    labels = run_sql(ACTION_LABELS, odd_data)["label"].to_numpy()
    assert prices.random_split(spark, odd_data).where(TEST_FILTER).count() == math.ceil(
        len(labels) / 5
    )
    draw_counts = (
        prices.balanced_bootstrap(spark, odd_data)
        .groupBy("bag", "label")
        .sum("draws")
        .collect()
    )
    assert [row[2] for row in draw_counts] == [np.bincount(labels).min()] * 20


def test_approx_imputation_uses_single_value_near_median(spark, odd_data):
    raw = (
        load(spark, odd_data, "prices")
        .toPandas()
        .set_index("price_id")
        .close.sort_index()
    )
    imputed = (
        cleaning.approx_impute_prices(spark, odd_data)
        .toPandas()
        .set_index("price_id")
        .close
    )
    observed = raw[np.isfinite(raw)]
    (fill_value,) = imputed.drop(observed.index).unique()
    assert (
        imputed[observed.index].equals(observed)
        and abs((observed < fill_value).mean() - 0.5) < 0.005
    )
