"""Indicators, labels, splits and baselines on unscaled prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from tickerloom.operators import indicators, labels, metrics, splits
from tickerloom.operators.series import KeyedSeries
from tickerloom.plans import prices
from tickerloom.plans.daily import build_daily_bars
from tickerloom.plans.prices import BAR_KEYS, PRICE_ORDER
from tickerloom.sources.catalog import load
from tickerloom.sources.scratch import materialize, create_scratch_folder


def daily_bars_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store exactly one bar per normalised symbol and trading day, filling gaps."""
    return build_daily_bars(
        load(spark, data_dir, "prices"), create_scratch_folder(spark)
    )


def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-, two- and three-row returns and five-row momentum for each bar."""
    returns_df = indicators.with_returns(_load_price_series(spark, data_dir)).rows
    return returns_df.select(*BAR_KEYS, "ret_1d", "ret_2d", "ret_3d", "momentum_5d")


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-row moving average and volatility for each bar."""
    return indicators.with_rolling_stats(_load_price_series(spark, data_dir)).rows.drop(
        "close"
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change, gain, loss and acceleration for each bar."""
    return indicators.with_changes(_load_price_series(spark, data_dir)).rows.drop(
        "close"
    )


def smoothed_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of non-null closes over each symbol's full history."""
    bars_df = prices.select_valid_bars(load(spark, data_dir, "prices")).dropna(
        subset=["close"]
    )
    return indicators.with_smoothed(KeyedSeries.of(bars_df, "symbol", PRICE_ORDER)).rows


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed gain and loss and the 14-row relative strength index for each bar."""
    return indicators.with_rsi(_load_price_series(spark, data_dir)).rows.drop("close")


def series_custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running peak and drawdown for each bar using a custom pandas function."""
    return prices.compute_drawdowns(load(spark, data_dir, "prices")).drop("close")


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols per day, ranked by the absolute return of their latest bar."""
    return prices.daily_movers(load(spark, data_dir, "prices"))


def action_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars with a non-null 21-row forward return, labelled Action or Hold."""
    return prices.label_bars(load(spark, data_dir, "prices"))


def next_row_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar from its next-row return, defaulting to Hold when the return is null."""
    labels_df = labels.next_row_labels(_load_price_series(spark, data_dir))
    return labels_df.select(*BAR_KEYS, "next_return", "label")


def label_balance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and balanced class weights for three horizons and two thresholds."""
    return prices.label_balance(load(spark, data_dir, "prices"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled bars, holding out exactly 20% for testing."""
    return splits.random_split(_materialize_examples(spark, data_dir), ["price_id"])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add balanced class weights to the labelled bars and randomly hold out 20% of each class."""
    examples_df = _materialize_examples(spark, data_dir)
    weight = labels.value_by_label(
        labels.balanced_weights(labels.class_counts(examples_df))
    )
    return splits.stratified_split(
        examples_df.withColumn("weight", weight), ["price_id"]
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled bars into three expanding-window cross-validation folds."""
    folds_df = splits.expanding_folds(
        _materialize_examples(spark, data_dir).drop("symbol"), PRICE_ORDER
    )
    return folds_df.select("fold", "price_id", "date", "label", "position", "split")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled bars at 2020-01-01, purging labels whose horizon crosses the cutoff."""
    return splits.time_split(action_labels(spark, data_dir).drop("forward_return"))


def balanced_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw ten bootstrap samples of the labelled bars, with equal draws per class in each."""
    examples_df = _materialize_examples(spark, data_dir).select("price_id", "label")
    samples_df = splits.balanced_bootstrap(examples_df, ["price_id"])
    return samples_df.select("bag", "price_id", "label", "draws")


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly confusion matrices for a baseline assuming the last 21-row return repeats."""
    predictions_df = prices.baseline_predictions(load(spark, data_dir, "prices"))
    return metrics.confusion_matrix(
        predictions_df.withColumn("year", year("date")), by=["year"]
    )


def baseline_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for the naive persistence baseline."""
    predictions_df = prices.baseline_predictions(load(spark, data_dir, "prices"))
    return metrics.classification_report(predictions_df)


def action_rate_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Action label rate and mean ESG risk score per sector and month."""
    ratings_df = load(spark, data_dir, "esg_ratings")
    return prices.sector_action_rates(load(spark, data_dir, "prices"), ratings_df)


def approx_sector_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate box-plot statistics of one-row returns per sector and year."""
    ratings_df = load(spark, data_dir, "esg_ratings")
    return prices.sector_return_boxes(load(spark, data_dir, "prices"), ratings_df)


def _load_price_series(spark: SparkSession, data_dir: str) -> KeyedSeries:
    return prices.build_price_series(load(spark, data_dir, "prices"))


def _materialize_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(action_labels(spark, data_dir).select(*BAR_KEYS, "label"))
