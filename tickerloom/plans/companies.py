"""Prepare company reports and risk ratings for joining to prices.

Report and rating symbols are trimmed of whitespace, while price symbols are used as is. Matching
is case-sensitive, and null symbols never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerloom.functions.numbers import replace_non_finite_columns
from tickerloom.functions.text import strip
from tickerloom.operators.joins import asof_join
from tickerloom.operators.ordering import latest_rows
from tickerloom.operators.series import KeyedSeries
from tickerloom.schemas import (
    REPORT_FEATURES,
    REPORT_MEASURES,
    RISK_FEATURES,
    RISK_SCORES,
)


def prepare_reports_for_join(
    reports: DataFrame, measures: Sequence[str] = REPORT_MEASURES
) -> DataFrame:
    """Drop reports with a null ticker and expose the trimmed ticker as the join key ``symbol``."""
    valid_reports = reports.filter("ticker_symbol IS NOT NULL")
    symbol = strip("ticker_symbol").alias("symbol")
    return valid_reports.select(symbol, "report_id", "period_ending", *measures)


def prepare_ratings_for_join(
    ratings: DataFrame, columns: Sequence[str] = ("sector", "industry", *RISK_SCORES)
) -> DataFrame:
    """Drop ratings with a null symbol and trim the join key ``symbol``."""
    valid_ratings = ratings.filter("symbol IS NOT NULL")
    return valid_ratings.select(strip("symbol").alias("symbol"), "rating_id", *columns)


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rating with the highest ``rating_id`` for each symbol."""
    prepared = replace_non_finite_columns(
        prepare_ratings_for_join(ratings, ("sector", *RISK_FEATURES)), RISK_FEATURES
    )
    return latest_rows(prepared, ["symbol"], ["rating_id"])


def with_reports_asof(
    prices: DataFrame, reports: DataFrame, max_offset: int = 1
) -> KeyedSeries:
    """As-of join prices to reports on period end. A restatement supersedes the original report."""
    prepared = replace_non_finite_columns(
        prepare_reports_for_join(reports, REPORT_FEATURES), REPORT_FEATURES
    )
    # Deduplicating to at most one report per day bounds the number of reports per symbol.
    deduplicated = latest_rows(prepared, ["symbol", "period_ending"], ["report_id"])
    sort_keys = ("date", "price_id"), ("period_ending", "report_id")
    return asof_join(prices, deduplicated, "symbol", *sort_keys, reach=max_offset)
