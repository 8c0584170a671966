"""Queries that run streaming jobs over all available input and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans.prices import BAR_KEYS
from tickerloom.queries.inputs import load_cleaned_market, write_feature_table
from tickerloom.schemas import INDICATORS
from tickerloom.sources.catalog import load
from tickerloom.sources.scratch import create_scratch_folder
from tickerloom.sources.table import Table
from tickerloom.streaming import prices, visitors
from tickerloom.streaming.runtime import read_stream


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven indicators for each streamed bar."""
    folder = create_scratch_folder(spark)
    prices.track_indicators(
        read_stream(spark, data_dir, "prices"), folder
    ).awaitTermination()
    return (
        prices.indicator_table(spark, folder)
        .read()
        .select(*BAR_KEYS, "close", *INDICATORS)
    )


def stream_matured_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels completed or corrected by streamed price updates."""
    folder = create_scratch_folder(spark)
    updates_df = read_stream(spark, data_dir, "price_updates")
    prices.track_labels(
        updates_df, load(spark, data_dir, "prices"), folder
    ).awaitTermination()
    return prices.label_table(spark, folder).read()


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest streamed bar and the update count for each symbol."""
    folder = create_scratch_folder(spark)
    updates_df = read_stream(spark, data_dir, "price_updates")
    prices.track_latest_bars(updates_df, folder).awaitTermination()
    return Table(spark, f"{folder}/latest_bars").read()


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per streamed request, scored with the latest linear model."""
    folder = create_scratch_folder(spark)
    requests_df = read_stream(spark, data_dir, "ticker_requests")
    features_df = Table(
        spark, write_feature_table(load_cleaned_market(spark, data_dir))
    ).read()
    models_df = load(spark, data_dir, "linear_models")
    visitors.answer_stream(
        requests_df, features_df, models_df, folder
    ).awaitTermination()
    return Table(spark, f"{folder}/answers").read()


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed requests by hour and status (blank, unknown or known)."""
    folder = create_scratch_folder(spark)
    requests_df = read_stream(spark, data_dir, "ticker_requests")
    visitors.count_requests(
        requests_df, load(spark, data_dir, "prices"), folder
    ).awaitTermination()
    return Table(spark, f"{folder}/hourly_counts").read()


def stream_form_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed forms by day, status and first invalid field."""
    folder = create_scratch_folder(spark)
    visitors.route_forms(
        read_stream(spark, data_dir, "feature_forms"), folder
    ).awaitTermination()
    return Table(spark, f"{folder}/daily_counts").read()
