"""Clean the three market sources for modelling and audit the results."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import DoubleType, StringType

from tickerloom.operators.cleaning import Z_LIMIT, Cleaner, fill_numbers, z_scores
from tickerloom.operators.columns import (
    columns_of_type,
    conform_source,
    normalize_headers,
)
from tickerloom.operators.ordering import sort_rows
from tickerloom.operators.quantiles import approximate_quantiles, exact_medians
from tickerloom.schemas import OHLCV_COLUMNS, MARKET_SOURCES, REPORT_MEASURES
from tickerloom.session import run_concurrently, create_local_df
from tickerloom.sources.catalog import load_market
from tickerloom.sources.table import Table

# Prices, company reports and risk ratings, keyed by table name.
MarketTables = Mapping[str, DataFrame]

STORAGE_SORT_KEYS = {
    "prices": ("symbol", "date", "price_id"),
    "fundamentals": ("ticker_symbol", "period_ending", "report_id"),
    "esg_ratings": ("symbol", "rating_id"),
}


def fit_cleaner(source: DataFrame, z_limit: float = Z_LIMIT) -> Cleaner:
    """Fit a cleaner on a source's double and string columns. IDs and dates are excluded."""
    numeric_cols = columns_of_type(source, DoubleType)
    string_cols = columns_of_type(source, StringType)
    return Cleaner.fit(source, numeric_cols, string_cols, z_limit)


def fit_cleaners(market: MarketTables, z_limit: float = Z_LIMIT) -> dict[str, Cleaner]:
    """Fit a cleaner for each source concurrently."""
    jobs = [partial(fit_cleaner, source, z_limit) for source in market.values()]
    return dict(zip(market, run_concurrently(market["prices"].sparkSession, jobs)))


def clean_market(market: MarketTables, z_limit: float = Z_LIMIT) -> MarketTables:
    """Return the cleaned sources as projections of the raw ones, without writing them."""
    cleaners = fit_cleaners(market, z_limit)
    return {name: cleaners[name].transform(source) for name, source in market.items()}


def clean_source(
    source: DataFrame,
    name: str,
    output_dir: str,
    z_limit: float = Z_LIMIT,
    file_format: str = "csv",
) -> Cleaner:
    """Clean one source and write the sorted table ``<name>`` along with ``<name>_statistics``."""
    spark = source.sparkSession
    cleaner = fit_cleaner(source, z_limit)
    cleaned = sort_rows(cleaner.transform(source), STORAGE_SORT_KEYS[name])
    run_concurrently(
        spark,
        [
            partial(Table(spark, f"{output_dir}/{name}").replace, cleaned, file_format),
            partial(save_cleaner, spark, cleaner, output_dir, name),
        ],
    )
    return cleaner


def clean_sources(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    z_limit: float = Z_LIMIT,
    file_format: str = "csv",
) -> DataFrame:
    """Clean and write all three sources, and return the fitted statistics per numeric column.

    Nothing is written unless all three sources pass schema validation.
    """
    market = load_market(spark, input_dir)
    jobs = [
        partial(clean_source, market[n], n, output_dir, z_limit, file_format)
        for n in market
    ]
    summary = []
    for source, cleaner in zip(market, run_concurrently(spark, jobs)):
        for name, median in cleaner.medians.items():
            raw = cleaner.raw[name]
            inliers = cleaner.kept[name]
            stats = (
                raw.n_rows,
                raw.n_missing,
                median,
                inliers.n_rows,
                inliers.mean,
                inliers.sd,
            )
            summary.append((source, name, *stats))
    return create_local_df(
        spark,
        summary,
        "source string, column_name string, n_rows long, n_missing long, fill_value double, "
        "n_kept long, scale_mean double, scale_sd double",
    )


def read_cleaned(spark: SparkSession, cleaned_dir: str) -> MarketTables:
    """Read the three tables written by :func:`clean_sources` and apply their declared schemas."""

    def read_table(name: str) -> DataFrame:
        stored = Table(spark, f"{cleaned_dir}/{name}").read()
        return conform_source(normalize_headers(stored), name)

    jobs = [partial(read_table, name) for name in MARKET_SOURCES]
    return dict(zip(MARKET_SOURCES, run_concurrently(spark, jobs)))


def save_cleaner(
    spark: SparkSession, cleaner: Cleaner, cleaned_dir: str, name: str
) -> None:
    """Save the statistics fitted on a source."""
    Table(spark, f"{cleaned_dir}/{name}_statistics").replace(cleaner.to_frame(spark))


def load_cleaner(spark: SparkSession, cleaned_dir: str, name: str) -> Cleaner:
    """Load the statistics fitted on a source."""
    return Cleaner.from_frame(Table(spark, f"{cleaned_dir}/{name}_statistics").read())


def clean_updates(updates: DataFrame, cleaned_dir: str) -> DataFrame:
    """Deduplicate price updates, scale them with saved historical statistics and flag outliers."""
    cleaner = load_cleaner(updates.sparkSession, cleaned_dir, "prices")
    missing_cols = {
        name: lit(None).cast("double")
        for name in cleaner.medians.keys() - updates.columns
    }
    return cleaner.flag(updates.drop("sent_at").distinct().withColumns(missing_cols))


def audit_price_outliers(
    prices: DataFrame, output_dir: str, z_limit: float = Z_LIMIT
) -> DataFrame:
    """Quarantine rejected rows in ``price_outliers`` and return one row per outlier value."""
    cleaner = Cleaner.fit_unscaled(prices, OHLCV_COLUMNS, z_limit=z_limit)
    originals = prices.withColumn("_original", struct("*"))
    rejected = fill_numbers(originals, cleaner.medians).filter(cleaner.is_outlier())
    quarantine = Table(prices.sparkSession, f"{output_dir}/price_outliers")
    quarantine.replace(rejected.select("_original.*"))
    z_score_structs = [
        struct(lit(name).alias("column_name"), col(name).alias("value"), z.alias("z"))
        for name, z in z_scores(cleaner.filled).items()
    ]
    return (
        fill_numbers(quarantine.read(), cleaner.medians)
        .select("price_id", "symbol", "date", inline(array(*z_score_structs)))
        .filter(F.abs("z") >= z_limit)
    )


def impute_reports(reports: DataFrame, fit_before: date, output_dir: str) -> DataFrame:
    """Impute missing measures with medians of earlier periods, saved as ``report_medians``."""
    medians = exact_medians(
        reports.filter(col("period_ending") < fit_before), REPORT_MEASURES
    )
    _save_fill_values(reports.sparkSession, medians, f"{output_dir}/report_medians")
    return fill_numbers(reports, medians, count_as="n_filled")


def impute_prices_approximately(
    prices: DataFrame, output_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Impute missing prices with single-pass approximate medians, saved as ``price_medians``."""
    estimates = approximate_quantiles(prices, OHLCV_COLUMNS, [0.5], rank_error)
    medians = {name: median for name, (median,) in estimates.items()}
    _save_fill_values(prices.sparkSession, medians, f"{output_dir}/price_medians")
    return fill_numbers(prices, medians, count_as="n_filled")


def load_fill_values(spark: SparkSession, path: str) -> dict[str, float | None]:
    """Load saved medians as the column-to-value mapping that ``fill_numbers`` expects."""
    return dict(Table(spark, path).read().collect())


def _save_fill_values(
    spark: SparkSession, values: Mapping[str, float | None], path: str
) -> None:
    values_df = create_local_df(
        spark, values.items(), "column_name string, fill_value double"
    )
    Table(spark, path).replace(values_df)
