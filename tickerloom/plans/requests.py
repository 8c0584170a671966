"""Ticker request analysis: symbol lookup, point-in-time replay and frequent unknown symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    isnull,
    lit,
    try_divide,
    upper,
    when,
)

from tickerloom.functions.dates import calendar_day
from tickerloom.functions.text import normalize_ticker
from tickerloom.operators.joins import asof_join, lookup_join
from tickerloom.plans.prices import PRICE_ORDER, select_valid_bars
from tickerloom.sources.scratch import materialize


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return distinct requests with the raw ticker normalised to ``symbol``."""
    symbol = normalize_ticker("ticker").alias("symbol")
    return requests.select("request_id", "requested_at", symbol).distinct()


def get_known_symbols(prices: DataFrame) -> DataFrame:
    """Materialise and return the distinct upper-cased symbols in the price history."""
    raw_symbols = prices.select("symbol").filter("symbol IS NOT NULL").distinct()
    return materialize(raw_symbols.select(upper("symbol").alias("symbol")).distinct())


def with_status(requests: DataFrame, known_symbols: DataFrame) -> DataFrame:
    """Left join ``known_symbols`` and add ``status`` ('blank', 'unknown' or 'known')."""
    joined = lookup_join(
        requests, known_symbols.withColumn("status", lit("known")), "symbol"
    )
    unmatched_status = when(isnull("symbol"), "blank").otherwise("unknown")
    return joined.withColumn("status", coalesce("status", unmatched_status))


def replay_requests(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """As-of join each request to the latest bar with a close, and add that bar's age in days."""
    bars = (
        select_valid_bars(prices)
        .dropna(subset=["close"])
        .withColumn("symbol", upper("symbol"))
    )
    unique_requests = materialize(deduplicate_requests(requests))
    joined = asof_join(
        unique_requests, bars, "symbol", ("requested_at", "request_id"), PRICE_ORDER
    ).rows
    age_days = datediff(calendar_day("requested_at"), calendar_day("date")).alias(
        "age_days"
    )
    return joined.select("request_id", "symbol", "price_id", "date", "close", age_days)


def count_requests_by_symbol(requests: DataFrame) -> DataFrame:
    """Count distinct requests per non-null symbol as ``n_requests``."""
    unique_requests = deduplicate_requests(requests).filter("symbol IS NOT NULL")
    return unique_requests.groupBy("symbol").agg(count("*").alias("n_requests"))


def get_most_requested_symbol(
    requests: DataFrame, known_symbols: DataFrame
) -> str | None:
    """Return the most requested known symbol, if any, breaking ties alphabetically."""
    counts = count_requests_by_symbol(requests).join(
        known_symbols.select("symbol").distinct(), "symbol"
    )
    top_row = counts.orderBy(desc("n_requests"), "symbol").first()
    return top_row["symbol"] if top_row else None


def find_frequent_unknown_symbols(
    requests: DataFrame, known_symbols: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return unknown symbols that account for at least ``min_share`` of unknown-symbol requests.

    Deduplicating requests already requires a shuffle, after which exact counts cost no more
    than a sketch would, so ``est_requests`` is exact.
    """
    unknown_counts = materialize(
        count_requests_by_symbol(requests).join(known_symbols, "symbol", "left_anti")
    )
    total = unknown_counts.agg(F.sum("n_requests")).first()[0] or 0
    return unknown_counts.filter(
        try_divide("n_requests", lit(total)) >= min_share
    ).select(
        "symbol",
        col("n_requests").alias("est_requests"),
        lit(total).cast("long").alias("n_unknown"),
    )
