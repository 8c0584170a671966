"""Queries that build and audit the merged table, feature tables and training sets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.drift import monthly_drift
from tickerloom.operators.profiling import profile_by_label
from tickerloom.operators.splits import DEFAULT_CUTOFF
from tickerloom.plans import audits, features
from tickerloom.plans.cleaning import read_cleaned
from tickerloom.plans.companies import with_reports_asof
from tickerloom.plans.features import FEATURE_COLUMNS
from tickerloom.plans.prices import BAR_KEYS
from tickerloom.queries.inputs import (
    write_cleaned_sources,
    load_cleaned_market,
    load_training_set,
    write_feature_table,
)
from tickerloom.schemas import FEATURES, REPORT_FEATURES
from tickerloom.sources.catalog import load, load_market
from tickerloom.sources.scratch import materialize, create_scratch_folder
from tickerloom.sources.table import Table


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price to every report and rating for its symbol, using the cleaned CSV tables."""
    return features.merge_sources(
        read_cleaned(spark, write_cleaned_sources(spark, data_dir, "csv"))
    )


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the serving table: every merged row that has all 16 features."""
    path = create_scratch_folder(spark)
    features.build_feature_table(
        read_cleaned(spark, write_cleaned_sources(spark, data_dir)), path
    )
    return Table(spark, path).read().select(*FEATURE_COLUMNS)


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row of the serving table for each symbol."""
    path = write_feature_table(load_cleaned_market(spark, data_dir))
    return features.latest_features(Table(spark, path).read())


def training_set_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 16-feature training set, labelled from the cleaned close 21 merged rows ahead."""
    return load_training_set(spark, data_dir)


def logistic_set_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the logistic model's 34 median-imputed features, labelled from the next row."""
    return features.build_logistic_set(load_cleaned_market(spark, data_dir))


def join_reports_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each price to the latest report whose period ended on or before the price date."""
    prices = load(spark, data_dir, "prices").select(*BAR_KEYS)
    joined = with_reports_asof(prices, load(spark, data_dir, "fundamentals")).rows
    return joined.select(*BAR_KEYS, "report_id", "period_ending", *REPORT_FEATURES)


def feature_table_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the point-in-time table: 16 unscaled features, one row per price."""
    market = load_market(spark, data_dir)
    features_df = features.build_point_in_time_features(market)
    stored_df = features.store_features(
        features_df, market["prices"], create_scratch_folder(spark)
    )
    return stored_df.select(*FEATURE_COLUMNS)


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each point-in-time feature by label (Hold or Action)."""
    return profile_by_label(
        features.build_point_in_time_examples(load_market(spark, data_dir)), FEATURES
    )


def feature_drift_report(
    spark: SparkSession, data_dir: str, training_end: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute each point-in-time feature's monthly drift relative to the training period."""
    features_df = features.build_point_in_time_features(load_market(spark, data_dir))
    return monthly_drift(
        materialize(features_df.select("date", *FEATURES)), FEATURES, training_end
    )


def feature_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw price rows that reach the training set and those dropped at each stage."""
    return audits.row_attrition(load_market(spark, data_dir))


def label_distortion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-symbol mismatch rate between training labels and labels from true returns."""
    return audits.label_distortion(load_market(spark, data_dir))
