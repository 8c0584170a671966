"""Intermediate tables shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.labels import LabelRule
from tickerloom.plans.cleaning import MarketTables, clean_market, clean_sources
from tickerloom.plans.features import store_merged_features, build_training_set
from tickerloom.sources.catalog import load_market
from tickerloom.sources.scratch import create_scratch_folder


def load_cleaned_market(spark: SparkSession, data_dir: str) -> MarketTables:
    """Load and clean the three sources without writing output tables."""
    return clean_market(load_market(spark, data_dir))


def write_cleaned_sources(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> str:
    """Write the three cleaned sources to a new scratch folder and return its path."""
    cleaned_dir = create_scratch_folder(spark)
    clean_sources(spark, data_dir, cleaned_dir, file_format=file_format)
    return cleaned_dir


def write_feature_table(
    cleaned_market: MarketTables, label_rule: LabelRule | None = None
) -> str:
    """Write a new serving table and return its path.

    If ``label_rule`` is given, the table can also be used for training.
    """
    path = create_scratch_folder(cleaned_market["prices"].sparkSession)
    store_merged_features(cleaned_market, path, label_rule)
    return path


def load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled 16-feature training set from the raw sources."""
    return build_training_set(load_cleaned_market(spark, data_dir))
