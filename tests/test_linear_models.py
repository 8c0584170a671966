"""Test the linear and logistic models against NumPy reference calculations."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import run_sql
from tickerloom.operators.cleaning import column_moments, standardize
from tickerloom.plans.linear import sweep_thresholds, fit_least_squares, train_linear
from tickerloom.queries.features_sql import LOGISTIC_SET_BUILD, TRAINING_SET_BUILD
from tickerloom.schemas import (
    LINEAR_FEATURES,
    LINEAR_WEIGHTS,
    MERGED_IDS,
    TABLE_SCHEMAS,
)
from tickerloom.session import create_local_df
from tickerloom.sources.table import Table

X = list(LINEAR_FEATURES)
W = list(LINEAR_WEIGHTS)
IDS = list(MERGED_IDS)


@pytest.fixture(scope="module")
def examples(odd_data):
    return run_sql(TRAINING_SET_BUILD, odd_data).to_pandas()


def split_train_test(examples):
    return (
        examples[examples.date < "2020-01-01"],
        examples[examples.date >= "2020-01-01"],
    )


def compute_mse(pdf, weights):
    return ((pdf[X] @ weights - pdf.label) ** 2).mean()


def row_weights(pdf):
    return (len(pdf) / (2 * pdf.groupby("label").label.transform("size"))).to_numpy()


def random_rows(num_rows=300):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(num_rows, 6)), columns=X)
    labels = pdf.ret_1d + rng.normal(size=num_rows) > 0.7
    return pdf.assign(label=labels.astype(int), split="train")


def test_collinear_features_yield_minimum_norm_weights(spark):
    pdf = random_rows().assign(
        ma_5d=0.0, rsi_14=lambda r: 50 * r.ret_1d - r.momentum_5d
    )
    fit = (
        fit_least_squares(spark.createDataFrame(pdf))
        .where("weighting = 'none'")
        .first()
    )
    assert fit[1:7] == pytest.approx(np.linalg.lstsq(pdf[X], pdf.label)[0], abs=1e-9)
    assert fit.test_mse is None


def test_score_equal_to_threshold_is_predicted_negative(spark):
    scores = [percent / 100 for percent in range(101)] + [-1e300]
    pdf = pd.DataFrame(0.0, range(len(scores)), X).assign(ret_1d=scores, label=1)
    model = create_local_df(
        spark, [(1, 1, 0, 0, 0, 0, 0)], TABLE_SCHEMAS["linear_models"]
    )
    sweep = (
        sweep_thresholds(spark.createDataFrame(pdf), model).orderBy("cut_pct").collect()
    )
    assert [row.tp for row in sweep] == list(range(100, 0, -1))
    assert sweep[0].balanced_accuracy == pytest.approx(100 / 102)
