"""Queries for cleaning and profiling the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.cleaning import Cleaner
from tickerloom.operators.splits import DEFAULT_CUTOFF
from tickerloom.plans import cleaning, profiling
from tickerloom.queries.inputs import write_cleaned_sources
from tickerloom.schemas import OHLCV_COLUMNS
from tickerloom.sources.catalog import load, load_market
from tickerloom.sources.scratch import create_scratch_folder
from tickerloom.sources.table import Table


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed, outlier-filtered, standardised prices, read back from CSV."""
    return _build_cleaned_table(spark, data_dir, "prices")


def clean_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed, outlier-filtered, standardised reports, read back from CSV."""
    return _build_cleaned_table(spark, data_dir, "fundamentals")


def clean_esg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed, outlier-filtered, standardised ESG ratings, read back from CSV."""
    return _build_cleaned_table(spark, data_dir, "esg_ratings")


def clean_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write all three sources, and return the fitted statistics."""
    return cleaning.clean_sources(spark, data_dir, create_scratch_folder(spark))


def clean_updates_with_fitted_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale price updates with statistics fitted on the history, and flag outliers."""
    scratch_dir = create_scratch_folder(spark)
    cleaner = Cleaner.fit(load(spark, data_dir, "prices"), OHLCV_COLUMNS)
    cleaning.save_cleaner(spark, cleaner, scratch_dir, "prices")
    return cleaning.clean_updates(load(spark, data_dir, "price_updates"), scratch_dir)


def price_outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlier value that causes a price row to be dropped, with its z-score."""
    return cleaning.audit_price_outliers(
        load(spark, data_dir, "prices"), create_scratch_folder(spark)
    )


def impute_report_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports unscaled, with missing values imputed from pre-2020 medians."""
    reports = load(spark, data_dir, "fundamentals")
    return cleaning.impute_reports(
        reports, DEFAULT_CUTOFF.date(), create_scratch_folder(spark)
    )


def approx_impute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all prices unscaled, imputing missing values with single-pass approximate medians."""
    prices = load(spark, data_dir, "prices")
    return cleaning.impute_prices_approximately(prices, create_scratch_folder(spark))


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of the first numeric column of each cleaned table."""
    histograms = profiling.write_histograms(
        spark, write_cleaned_sources(spark, data_dir)
    )
    return histograms.select("source", "bin", "column_name", "lo", "hi", "n")


def profile_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the first numeric column of each cleaned table."""
    return profiling.write_box_stats(spark, write_cleaned_sources(spark, data_dir))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing counts, range, exact quartiles, mean and stddev per raw numeric column."""
    return profiling.profile_sources(spark, data_dir)


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and approximate quartiles of every numeric column in the raw sources."""
    profile = profiling.profile_sources(spark, data_dir, rank_error=0.001)
    return profile.drop("n_missing", "mean", "sd")


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's source coverage, number of raw variants and merged row count."""
    return profiling.compute_symbol_coverage(load_market(spark, data_dir))


def _build_cleaned_table(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    scratch_dir = create_scratch_folder(spark)
    cleaning.clean_source(load(spark, data_dir, source), source, scratch_dir)
    return Table(spark, f"{scratch_dir}/{source}").read()
