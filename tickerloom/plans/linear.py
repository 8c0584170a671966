"""Train, evaluate and apply the six-feature linear model."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import nullcontext
from functools import reduce
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from tickerloom.functions.numbers import exceeds_threshold
from tickerloom.functions.text import label_text
from tickerloom.models.linear import (
    UNWEIGHTED,
    Descent,
    LinearModel,
    SquaredError,
    finite_or_none,
    full_batch_descent,
    least_squares,
    mini_batch_descent,
)
from tickerloom.operators.labels import balanced_weights
from tickerloom.operators.splits import TEST_FILTER, TRAIN_FILTER, Holdout, random_split
from tickerloom.plans.training import write_evaluation
from tickerloom.schemas import LINEAR_FEATURES, LINEAR_WEIGHTS, MERGED_IDS
from tickerloom.session import create_local_df
from tickerloom.sources.scratch import materialized

# Predict Action when the absolute score exceeds this threshold.
DEFAULT_SCORE_THRESHOLD = 0.01

_MODELS_PER_PASS = 64
_WEIGHTS_AND_ERRORS_SCHEMA = ", ".join(
    f"{n} double" for n in (*LINEAR_WEIGHTS, "train_mse", "test_mse")
)


def train_linear(
    examples: DataFrame,
    output_dir: str,
    descent: Descent = Descent(),
    holdout: Holdout = Holdout(),
    threshold: float = DEFAULT_SCORE_THRESHOLD,
    is_materialized: bool = False,
) -> DataFrame:
    """Train by mini-batch gradient descent and return each step's batch, weights and MSE.

    MSE is computed over the full train and test sets. Writes ``model``, ``loss_curve``, ``report``
    and ``confusion_matrix``. Set ``is_materialized`` to avoid copying examples that are read
    directly from files.
    """
    spark = examples.sparkSession
    inputs = examples.select(*MERGED_IDS, *LINEAR_FEATURES, "label")
    with nullcontext(inputs) if is_materialized else materialized(inputs) as stored:
        split_df = random_split(stored, MERGED_IDS, holdout)
        errors = SquaredError.by_split(split_df, LINEAR_FEATURES)
        sizes = errors["train"].n, errors["test"].n
        steps = list(
            mini_batch_descent(
                split_df.filter(TRAIN_FILTER),
                sizes[0],
                LINEAR_FEATURES,
                MERGED_IDS,
                descent,
            )
        )
        loss_curve = create_local_df(
            spark,
            [
                (i, *sizes, batch, *_weights_with_mse(w, errors))
                for i, (batch, w) in enumerate(steps)
            ],
            "step int, n_train long, n_test long, "
            "batch array<struct<price_id:long, report_id:long, rating_id:long>>, "
            + _WEIGHTS_AND_ERRORS_SCHEMA,
        )
        _, final_weights = steps[-1]
        model = LinearModel(dict(zip(LINEAR_FEATURES, final_weights.tolist())))
        model.save(spark, f"{output_dir}/model")
        write_evaluation(
            with_scores(split_df.filter(TEST_FILTER), model, threshold),
            output_dir,
            loss_curve=loss_curve,
        )
    return loss_curve


def fit_least_squares(split_df: DataFrame) -> DataFrame:
    """Return least-squares weights and their MSE, with and without balanced class weights."""
    errors = SquaredError.by_split(split_df, LINEAR_FEATURES)
    train = errors["train"]
    weightings = (
        {"none": UNWEIGHTED, "balanced": balanced_weights(train.counts)}
        if train.n
        else {}
    )
    results = [
        (name, *_weights_with_mse(least_squares(train, w), errors))
        for name, w in weightings.items()
    ]
    return create_local_df(
        split_df.sparkSession,
        results,
        f"weighting string, {_WEIGHTS_AND_ERRORS_SCHEMA}",
    )


def full_batch_loss_curve(
    split_df: DataFrame, descent: Descent = Descent()
) -> DataFrame:
    """Return the weights and their MSE after each step of full-batch gradient descent."""
    errors = SquaredError.by_split(split_df, LINEAR_FEATURES)
    weight_history = (
        full_batch_descent(errors["train"], descent) if errors["train"].n else []
    )
    steps = [
        (step, *_weights_with_mse(weights, errors))
        for step, weights in enumerate(weight_history, start=1)
    ]
    return create_local_df(
        split_df.sparkSession, steps, f"step int, {_WEIGHTS_AND_ERRORS_SCHEMA}"
    )


def get_latest_model(models: DataFrame) -> LinearModel | None:
    """Return the stored model with the highest ``model_id``, or None if there are no models."""
    latest_row = models.orderBy(desc("model_id")).first()
    return _row_to_model(latest_row) if latest_row else None


def with_scores(
    df: DataFrame, model: LinearModel | None, threshold: float
) -> DataFrame:
    """Add ``score``, ``prediction`` and ``recommendation``, all null if ``model`` is None."""
    score = model.score() if model else lit(None).cast("double")
    prediction = exceeds_threshold("score", threshold)
    return df.withColumn("score", score).withColumns(
        {"prediction": prediction, "recommendation": label_text(prediction)}
    )


def compute_model_mse(split_df: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each stored model's MSE per split, without cross joining examples and models."""
    split_metrics = [
        struct(
            lit(split_name).alias("split"),
            lit(error.n).cast("long").alias("n"),
            (error.mean_for(LINEAR_WEIGHTS) if error.n else lit(0.0)).alias("mse"),
        )
        for split_name, error in SquaredError.by_split(
            split_df, LINEAR_FEATURES
        ).items()
    ]
    return models.select("model_id", inline(array(*split_metrics))).filter("n > 0")


def sweep_thresholds(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each stored model's confusion matrix at score thresholds from 0.01 to 1.

    Each example is counted once per model, in the bucket of the highest threshold it exceeds.
    Cumulative sums over the 101 buckets then give the matrix at every threshold.
    """
    schema = "model_id long, cut_pct int, actions long, holds long"
    batch_counts = (
        _count_by_highest_threshold(examples, batch)
        for batch in _iter_model_batches(models)
    )
    counts = reduce(
        DataFrame.unionByName,
        batch_counts,
        create_local_df(examples.sparkSession, [], schema),
    )
    grid = models.selectExpr("model_id", "explode(sequence(0, 100)) AS cut_pct")
    running_window = Window.partitionBy("model_id").orderBy(desc("cut_pct"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tp = F.sum("actions").over(running_window)
    fp = F.sum("holds").over(running_window)
    recalls = expr("try_divide(tp, tp + fn)"), expr("try_divide(tn, tn + fp)")
    return (
        grid.join(counts, ["model_id", "cut_pct"], "left")
        .fillna(0)
        .select(
            "model_id",
            "cut_pct",
            tp.alias("tp"),
            (F.sum("actions").over(full_window) - tp).alias("fn"),
            fp.alias("fp"),
            (F.sum("holds").over(full_window) - fp).alias("tn"),
        )
        .filter("cut_pct > 0")
        .withColumn(
            "balanced_accuracy", coalesce((recalls[0] + recalls[1]) / 2, *recalls)
        )
    )


def _row_to_model(row: Row) -> LinearModel:
    return LinearModel(
        {name: row[weight] for name, weight in zip(LINEAR_FEATURES, LINEAR_WEIGHTS)}
    )


def _weights_with_mse(
    weights: np.ndarray, errors: dict[str, SquaredError]
) -> list[float | None]:
    return [
        *finite_or_none(weights),
        errors["train"].mean(weights),
        errors["test"].mean(weights),
    ]


def _iter_model_batches(models: DataFrame) -> Iterator[list[Row]]:
    rows = models.toLocalIterator()
    while batch := list(islice(rows, _MODELS_PER_PASS)):
        yield batch


def _count_by_highest_threshold(examples: DataFrame, models: list[Row]) -> DataFrame:
    def build_score_struct(row: Row) -> Column:
        abs_score = least(F.abs(_row_to_model(row).score()), lit(2.0))
        return struct(
            lit(row["model_id"]).cast("long").alias("model_id"), abs_score.alias("size")
        )

    # Compare directly with the nearest threshold so rounding error cannot change the bucket.
    bucket = expr(
        "least(int(rint(size * 100)) - int(size <= rint(size * 100) / 100), 100)"
    )
    return (
        examples.select("label", inline(array(*map(build_score_struct, models))))
        .groupBy("model_id", greatest(bucket, lit(0)).alias("cut_pct"))
        .agg(
            F.sum("label").alias("actions"), expr("count_if(label = 0)").alias("holds")
        )
    )
