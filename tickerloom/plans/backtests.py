"""Backtests that avoid look-ahead bias by using point-in-time features and time-based splits."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickerloom.models.forest import Forest
from tickerloom.models.linear import LinearModel, fit_balanced_regression
from tickerloom.models.logistic import fit_logistic
from tickerloom.models.settings import ForestSettings
from tickerloom.operators.cleaning import column_moments, z_scores
from tickerloom.operators.metrics import Confusion, cell_counts
from tickerloom.operators.splits import (
    DEFAULT_CUTOFF,
    TEST_FILTER,
    TRAIN_FILTER,
    time_split,
)
from tickerloom.plans.prices import BAR_KEYS
from tickerloom.plans.training import write_tables
from tickerloom.schemas import FEATURES
from tickerloom.session import run_concurrently, create_local_df
from tickerloom.sources.scratch import materialized
from tickerloom.sources.table import Table

_BACKTEST_COLUMNS = (
    "price_id long, symbol string, date timestamp_ntz, label int, test_year int, n_train long, "
    "p_action double, prediction int"
)


def walk_forward(
    examples: DataFrame, output_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Predict each year with a random forest trained on the labels known before that year.

    Years whose training data lacks either class are skipped. Writes ``predictions`` and yearly
    ``reports``.
    """
    spark = examples.sparkSession
    with materialized(examples) as stored:

        def predict_year(year: int, n_train: int) -> DataFrame:
            train = stored.filter(F.year("label_date") < year)
            forest = Forest.fit(train, FEATURES, ["price_id"], settings)
            scored = forest.predict(
                stored.filter(F.year("date") == year), in_blocks=True
            )
            scored = scored.select(*BAR_KEYS, "label", "p_action", "prediction")
            return scored.withColumns({"test_year": lit(year), "n_train": lit(n_train)})

        years = _find_testable_years(stored)
        scored = run_concurrently(
            spark, [partial(predict_year, *fold) for fold in years.items()]
        )
        empty_df = create_local_df(spark, [], _BACKTEST_COLUMNS)
        table = Table(spark, f"{output_dir}/predictions")
        predictions = table.replace(
            reduce(DataFrame.unionByName, scored, empty_df)
        ).read()
    if years:
        write_tables(output_dir, reports=_yearly_reports(predictions))
    return predictions


def compare_models(
    examples: DataFrame,
    output_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compare the three model types on a time split at ``cutoff`` and save the best as ``model``.

    The linear and logistic models are fitted on features standardised with training statistics,
    then converted back to raw units. Trees are unaffected by scaling, so the saved model always
    takes unscaled features.
    """
    spark = examples.sparkSession
    with materialized(time_split(examples, cutoff)) as split_df:
        train = split_df.filter(TRAIN_FILTER)
        test = split_df.filter(TEST_FILTER)
        moments = column_moments(train, FEATURES)
        scaled = train.withColumns(z_scores(moments))
        forest, linear, logistic = run_concurrently(
            spark,
            [
                partial(Forest.fit, train, FEATURES, ["price_id"], settings),
                lambda: fit_balanced_regression(scaled, FEATURES).in_raw_units(moments),
                lambda: fit_logistic(scaled, FEATURES).in_raw_units(moments),
            ],
        )
        models = {"forest": forest, "linear": linear, "logistic": logistic}
        results = {"forest": Confusion.of(forest.predict(test, in_blocks=True))}
        results |= {
            name: _compute_confusion_matrix(models[name], test)
            for name in ("linear", "logistic")
        }
        best = max(sorted(results), key=lambda name: results[name].balanced_accuracy)
        models[best].save(spark, f"{output_dir}/model")
    n_train = moments[FEATURES[0]].n
    return create_local_df(
        spark,
        [
            (
                name,
                n_train,
                sum(cm),
                cm.tp + cm.fn,
                *cm,
                cm.accuracy,
                cm.balanced_accuracy,
                name == best,
            )
            for name, cm in results.items()
        ],
        "model string, n_train long, n_test long, n_test_action long, tp long, fn long, fp long, "
        "tn long, accuracy double, balanced_accuracy double, is_best boolean",
    )


def _find_testable_years(examples: DataFrame) -> dict[int, int]:
    """Return the training set size for each year whose earlier labels include both classes."""
    counts = (
        examples.groupBy(F.year("date"), F.year("label_date"), "label")
        .count()
        .collect()
    )
    train_sizes = {}
    for year in sorted({row[0] for row in counts}):
        prior_counts = [
            (label, n) for _, label_year, label, n in counts if label_year < year
        ]
        if len({label for label, _ in prior_counts}) == 2:
            train_sizes[year] = sum(n for _, n in prior_counts)
    return train_sizes


def _yearly_reports(predictions: DataFrame) -> DataFrame:
    counts = predictions.groupBy("test_year").agg(
        *cell_counts(col("label"), col("prediction"))
    )
    reports = (
        Confusion(*cells)
        .report(predictions.sparkSession)
        .withColumn("test_year", lit(year))
        for year, *cells in counts.collect()
    )
    return reduce(DataFrame.unionByName, reports)


def _compute_confusion_matrix(model: LinearModel, test: DataFrame) -> Confusion:
    return Confusion.of(
        test.withColumn("prediction", (model.score() > 0.5).cast("int"))
    )
