"""Audit the effects of joining and scaling: dropped price rows and changed labels."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tickerloom.operators.cleaning import fill_text
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.labels import LabelRule
from tickerloom.operators.segments import spread
from tickerloom.plans.cleaning import MarketTables, clean_market, fit_cleaners
from tickerloom.plans.companies import (
    prepare_ratings_for_join,
    prepare_reports_for_join,
)
from tickerloom.plans.features import build_merged_features, build_training_set
from tickerloom.plans.prices import label_bars
from tickerloom.session import create_local_df

# SQL condition for each price row outcome. The first matching condition applies.
_ATTRITION_CONDITIONS = {
    "outlier": "is_outlier",
    "no_report": "n_reports IS NULL",
    "no_rating": "n_ratings IS NULL",
    "incomplete": "n_labelled IS NULL",
    "unlabelled": "n_labelled = 0",
    "trained": "true",
}


def row_attrition(market: MarketTables, rule: LabelRule = LabelRule()) -> DataFrame:
    """Count prices, symbols and merged rows per outcome: used in training, or why dropped."""
    cleaners = fit_cleaners(market)
    cleaned = {
        name: cleaners[name].transform(source) for name, source in market.items()
    }
    reports = prepare_reports_for_join(cleaned["fundamentals"]).groupBy("symbol")
    ratings = prepare_ratings_for_join(cleaned["esg_ratings"]).groupBy("symbol")
    match_counts = reports.agg(count("*").alias("n_reports")).join(
        ratings.agg(count("*").alias("n_ratings")), "symbol", "full"
    )
    partition_by_price = partial(
        spread, key=["price_id"], load=market["prices"].count()
    )
    features_by_price = partition_by_price(
        build_merged_features(cleaned, rule)
    ).groupBy("price_id")

    prices = market["prices"].withColumn("written_symbol", col("symbol"))
    prices = cleaners["prices"].flag(fill_text(prices, cleaners["prices"].modes))
    prices = partition_by_price(lookup_join(prices, match_counts, "symbol")).join(
        features_by_price.agg(count("label").alias("n_labelled")), "price_id", "left"
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, condition in _ATTRITION_CONDITIONS.items()
    )
    merged_row_count = expr(
        "IF(is_outlier, 0, coalesce(n_reports, 1) * coalesce(n_ratings, 1))"
    )
    totals = prices.groupBy(expr(f"CASE {when_clauses} END").alias("fate")).agg(
        count("*").alias("n_prices"),
        count_distinct("written_symbol").alias("n_symbols"),
        F.sum(merged_row_count).alias("n_merged"),
    )
    outcomes = create_local_df(
        prices.sparkSession, zip(_ATTRITION_CONDITIONS), "fate string"
    )
    return outcomes.join(totals, "fate", "left").fillna(0)


def label_distortion(market: MarketTables, rule: LabelRule = LabelRule()) -> DataFrame:
    """Measure, per symbol, how often training labels differ from labels based on raw returns."""
    label_counts = (
        build_training_set(clean_market(market), rule)
        .groupBy("price_id", "symbol")
        .agg(count("*").alias("n_copies"), F.sum("label").alias("n_action"))
    )
    joined = label_counts.join(
        label_bars(market["prices"], rule).drop("symbol"), "price_id"
    )
    return (
        joined.groupBy("symbol")
        .agg(
            F.sum("n_copies").alias("n_pairs"),
            count("*").alias("n_prices"),
            expr("sum(IF(label = 0, n_action, 0))").alias("false_action"),
            expr("sum(IF(label = 1, n_copies - n_action, 0))").alias("false_hold"),
        )
        .withColumn("disagreement", expr("(false_action + false_hold) / n_pairs"))
    )
