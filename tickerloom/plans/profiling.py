"""Data profiling for the raw and cleaned source tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import DoubleType, NumericType

from tickerloom.functions.text import normalize_ticker
from tickerloom.operators.columns import columns_of_type
from tickerloom.operators.profiling import box_stats, column_profile, histogram
from tickerloom.plans.cleaning import MarketTables
from tickerloom.schemas import MARKET_SOURCES, MERGED_IDS
from tickerloom.session import run_concurrently, create_local_df
from tickerloom.sources.catalog import load_all_columns
from tickerloom.sources.table import Table

log = logging.getLogger(__name__)


def write_histograms(
    spark: SparkSession, cleaned_dir: str, bins: int = 50
) -> DataFrame:
    """Write and return ``histograms`` for each cleaned table's first numeric column."""
    return _profile_cleaned(
        spark, cleaned_dir, partial(histogram, bins=bins), "histograms"
    )


def write_box_stats(spark: SparkSession, cleaned_dir: str) -> DataFrame:
    """Write and return ``box_stats`` for each cleaned table's first numeric column."""
    return _profile_cleaned(spark, cleaned_dir, box_stats, "box_stats")


def profile_sources(
    spark: SparkSession, input_dir: str, rank_error: float | None = None
) -> DataFrame:
    """Profile every double column of the raw sources, including those dropped by cleaning."""

    def profile_source(source: str) -> DataFrame:
        df = load_all_columns(spark, input_dir, source)
        column_stats = column_profile(df, columns_of_type(df, DoubleType), rank_error)
        return column_stats.select(lit(source).alias("source"), "*")

    profiles = run_concurrently(
        spark, [partial(profile_source, source) for source in MARKET_SOURCES]
    )
    return reduce(DataFrame.unionByName, profiles)


def compute_symbol_coverage(market: MarketTables) -> DataFrame:
    """Count rows per source, raw variants and merged rows for each normalised symbol."""
    symbol_dfs = {
        "n_prices": market["prices"].select("symbol"),
        "n_reports": market["fundamentals"].select(
            col("ticker_symbol").alias("symbol")
        ),
        "n_ratings": market["esg_ratings"].select("symbol"),
    }
    tagged_dfs = (
        df.withColumn("tally", lit(count_col)) for count_col, df in symbol_dfs.items()
    )
    raw_symbol_counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("symbol")
        .agg(
            *(
                count_if(col("tally") == count_col).alias(count_col)
                for count_col in symbol_dfs
            )
        )
    )
    return (
        raw_symbol_counts.groupBy(normalize_ticker("symbol").alias("symbol"))
        .agg(
            *(F.sum(count_col).alias(count_col) for count_col in symbol_dfs),
            count("*").alias("n_spellings"),
        )
        .dropna(subset=["symbol"])
        .selectExpr(
            "*",
            "n_prices * greatest(n_reports, 1) * greatest(n_ratings, 1) AS merged_rows",
            "least(n_prices, n_reports, n_ratings) > 0 AS complete",
        )
    )


def _profile_cleaned(
    spark: SparkSession,
    cleaned_dir: str,
    profile_fn: Callable[[DataFrame, str], DataFrame],
    output_name: str,
) -> DataFrame:
    def profile_source(source: str) -> DataFrame:
        df, column_name = _first_numeric_column(spark, f"{cleaned_dir}/{source}")
        metadata_cols = lit(source).alias("source"), lit(column_name).alias(
            "column_name"
        )
        return profile_fn(df, column_name).select(*metadata_cols, "*")

    profiles = run_concurrently(
        spark, [partial(profile_source, source) for source in MARKET_SOURCES]
    )
    table = Table(spark, f"{cleaned_dir}/{output_name}")
    return table.replace(reduce(DataFrame.unionByName, profiles)).read()


def _first_numeric_column(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Return the table at ``path`` and the name of its first numeric, non-ID column.

    If the table or column is missing, log a warning and return an empty placeholder.
    """
    table = Table(spark, path)
    if not table.exists():
        log.warning("skipping %s: there is no such table", path)
    elif numeric_cols := columns_of_type(
        df := table.read(), NumericType, exclude=MERGED_IDS
    ):
        return df, numeric_cols[0]
    else:
        log.warning("skipping %s: it has no numeric column", path)
    return create_local_df(spark, [], "nothing double"), "nothing"
