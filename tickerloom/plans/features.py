"""Build feature tables and training sets.

The same 16 features are computed in two ways. The *merged* tables start from the cleaned,
standardised sources and join each price to every report and rating of its symbol; each row of
this fan-out counts towards window offsets. The *point-in-time* tables keep raw units and one row
per price, and use only data known on that price's date.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, upper, xxhash64

from tickerloom.functions.numbers import relative_change
from tickerloom.functions.sqltext import quoted
from tickerloom.operators.cleaning import fill_numbers
from tickerloom.operators.columns import extra_price_columns
from tickerloom.operators.indicators import WINDOW, mean_and_stddev, with_indicators
from tickerloom.operators.joins import lookup_join, estimate_size_bytes
from tickerloom.operators.labels import LabelRule
from tickerloom.operators.ordering import ascending, latest_rows
from tickerloom.operators.quantiles import exact_medians
from tickerloom.operators.segments import sort_with_reference_bounds
from tickerloom.operators.series import KeyedSeries
from tickerloom.plans.cleaning import MarketTables
from tickerloom.plans.companies import (
    get_latest_ratings,
    prepare_ratings_for_join,
    prepare_reports_for_join,
    with_reports_asof,
)
from tickerloom.plans.prices import BAR_KEYS, PRICE_ORDER, select_valid_bars
from tickerloom.schemas import (
    FEATURES,
    LOGISTIC_FEATURES,
    LOGISTIC_INDICATORS,
    MERGED_IDS,
    REPORT_FEATURES,
    REPORT_MEASURES,
    RISK_FEATURES,
)
from tickerloom.session import BROADCAST_BYTES, run_concurrently, get_setting
from tickerloom.sources.scratch import materialize, materialized
from tickerloom.sources.table import Table

log = logging.getLogger(__name__)

ROW_KEYS = (*MERGED_IDS, "symbol", "date")
FEATURE_COLUMNS = (*ROW_KEYS, *FEATURES)

# Sort keys for merged rows that share a price, and for all merged rows of a symbol.
_TIEBREAK_ORDER = ("period_ending", "report_id", "rating_id")
_MERGED_ORDER = (*PRICE_ORDER, *_TIEBREAK_ORDER)

_DENSE_FEATURES = tuple(
    name for name in LOGISTIC_FEATURES if name not in REPORT_MEASURES
)


def merge_sources(cleaned: MarketTables) -> DataFrame:
    """Left join each price to every report and rating of its symbol."""
    reports = prepare_reports_for_join(cleaned["fundamentals"])
    ratings = prepare_ratings_for_join(cleaned["esg_ratings"])
    report_symbols = reports.select("symbol", lit(True).alias("_reported")).distinct()
    unmatched_ratings = lookup_join(ratings, report_symbols, "symbol").filter(
        "_reported IS NULL"
    )
    # Combine the two small tables first so that prices are joined only once.
    companies = lookup_join(reports, ratings, "symbol").unionByName(
        unmatched_ratings.drop("_reported"), allowMissingColumns=True
    )
    merged = lookup_join(cleaned["prices"], materialize(companies), "symbol")
    return merged.select(
        *ROW_KEYS, *(quoted(c) for c in merged.columns if c not in ROW_KEYS)
    )


def build_merged_features(
    cleaned: MarketTables, rule: LabelRule | None = None, ordered: bool = False
) -> DataFrame:
    """Return merged rows that have all 16 features, with a nullable label if ``rule`` is given.

    If ``ordered``, rows are sorted by symbol and date. In both cases prices are shuffled only
    before the join.
    """
    # Inner joins are safe: a symbol missing a report or a rating cannot have a complete row.
    companies = lookup_join(
        prepare_reports_for_join(cleaned["fundamentals"], REPORT_FEATURES),
        prepare_ratings_for_join(cleaned["esg_ratings"], RISK_FEATURES),
        "symbol",
        "inner",
    )
    prices = cleaned["prices"].select(*BAR_KEYS, "close", "volume")
    series = KeyedSeries.of(
        prices, "symbol", PRICE_ORDER, rule.horizon if rule else 0, companies
    )
    if ordered:
        series = series.ranged_by(upper("symbol"))
    df = _build_complete_features(
        series.join(companies, "inner", _TIEBREAK_ORDER), rule, has_gaps=False
    )
    return (
        df.sortWithinPartitions(*ascending(("symbol", *_MERGED_ORDER)))
        if ordered
        else df
    )


def build_training_set(
    cleaned: MarketTables, rule: LabelRule = LabelRule()
) -> DataFrame:
    """Return merged rows that have all 16 features and a label."""
    return _select_labelled_rows(build_merged_features(cleaned, rule))


def build_point_in_time_features(
    market: MarketTables, rule: LabelRule | None = None
) -> DataFrame:
    """Return raw prices that have all 16 features, with a nullable label if ``rule`` is given."""
    bars = select_valid_bars(market["prices"], ("close", "volume"))
    series = with_reports_asof(
        bars, market["fundamentals"], rule.horizon if rule else WINDOW
    )
    series = series.join(
        get_latest_ratings(market["esg_ratings"]).drop("sector"), "inner"
    )
    return _build_complete_features(series, rule, has_gaps=True)


def build_point_in_time_examples(
    market: MarketTables, rule: LabelRule = LabelRule()
) -> DataFrame:
    """Return labelled raw prices with all 16 features and the date each label becomes known."""
    labelled = build_point_in_time_features(market, rule).dropna(subset=["label"])
    return labelled.select(*BAR_KEYS, *FEATURES, "label_date", "label")


def build_logistic_set(cleaned: MarketTables, threshold: float = 0.01) -> DataFrame:
    """Build the logistic model's examples, labelled from the next row.

    A report joins only to prices dated at its period end. The many resulting nulls, and those of
    unrated symbols, are imputed with medians. Extra price columns are passed through.
    """
    reports = prepare_reports_for_join(cleaned["fundamentals"])
    examples = materialize(
        build_next_row_examples(cleaned, reports, LabelRule(1, threshold))
    )
    # Few prices match a report, so join the 22 report measures to those rows only.
    matched = materialize(
        lookup_join(
            examples.filter("report_id IS NOT NULL"),
            reports.select("report_id", *REPORT_MEASURES),
            "report_id",
        )
    )
    median_jobs = [
        partial(exact_medians, examples, _DENSE_FEATURES),
        partial(exact_medians, matched, REPORT_MEASURES),
    ]
    dense_medians, report_medians = run_concurrently(examples.sparkSession, median_jobs)
    combined = matched.unionByName(
        examples.filter("report_id IS NULL"), allowMissingColumns=True
    )
    imputed = fill_numbers(combined, dense_medians | report_medians)
    extra_cols = map(quoted, extra_price_columns(cleaned["prices"]))
    return imputed.select(*ROW_KEYS, *LOGISTIC_FEATURES, *extra_cols, "label")


def store_features(features: DataFrame, prices: DataFrame, path: str) -> DataFrame:
    """Overwrite the feature table for these prices, sorted for efficient single-symbol reads."""
    reference_keys = prices.select(upper("symbol").alias("symbol"), *PRICE_ORDER)
    df = features.select(*FEATURE_COLUMNS, "period_ending")
    sorted_df = sort_with_reference_bounds(
        df, ("symbol", *_MERGED_ORDER), reference_keys
    )
    return Table(df.sparkSession, path).replace(sorted_df).read()


def store_merged_features(
    cleaned: MarketTables, path: str, rule: LabelRule | None = None
) -> DataFrame:
    """Write merged features like :func:`store_features`, computing them in storage order.

    With ``rule``, labels are saved for :func:`stored_training_set` but hidden from other readers.
    """
    df = build_merged_features(cleaned, rule, ordered=True)
    table = Table(df.sparkSession, path)
    if not rule:
        return table.replace(df).read()
    labelled = df.drop("label_date").withColumnRenamed(
        "label", _label_column_name(rule)
    )
    return table.replace_with(labelled, _label_column_name(rule)).read()


@contextmanager
def stored_training_set(
    cleaned: MarketTables, features_path: str, rule: LabelRule = LabelRule()
) -> Iterator[DataFrame]:
    """Yield the result of :func:`build_training_set`, materialized on disk for the ``with`` block.

    Reuses the feature table of these sources if it was built with the same rule.
    """
    df = Table(cleaned["prices"].sparkSession, features_path).read_with(
        _label_column_name(rule)
    )
    if df is None:
        with materialized(build_training_set(cleaned, rule)) as examples:
            yield examples
    else:
        yield _select_labelled_rows(
            df.withColumnRenamed(_label_column_name(rule), "label")
        )


def build_feature_table(
    cleaned: MarketTables, path: str, rule: LabelRule | None = None
) -> tuple[int, int]:
    """Build the serving table from the cleaned tables; return its row and column counts."""
    stored = store_merged_features(cleaned, path, rule)
    shape = stored.count(), len(stored.columns)
    log.info("stored %d rows of %d columns at %s", *shape, path)
    return shape


def latest_features(features: DataFrame, single_pass: bool = False) -> DataFrame:
    """Return the latest feature row for each symbol, ignoring rows with a null date.

    A first pass finds each symbol's latest date so that only those rows are sorted. If the input is
    expensive to compute, ``single_pass`` is cheaper: it skips that pass and sorts all rows.
    """
    dated = features.filter("date IS NOT NULL")
    latest = latest_rows(
        dated if single_pass else _prefilter_latest_dates(dated),
        ["symbol"],
        _MERGED_ORDER,
    )
    return latest.select("symbol", "date", *MERGED_IDS, *FEATURES)


def build_next_row_examples(
    cleaned: MarketTables, reports: DataFrame, rule: LabelRule
) -> DataFrame:
    """Build the logistic examples before imputation, with ``report_id`` but no report measures."""
    period_ends = reports.selectExpr(
        "symbol", "CAST(period_ending AS timestamp_ntz) AS _end", "report_id"
    )
    ratings = prepare_ratings_for_join(cleaned["esg_ratings"], RISK_FEATURES)
    # An equality predicate would make the date a join key and force an extra shuffle.
    is_period_end = expr("date >= _end AND date <= _end")
    series = KeyedSeries.of(cleaned["prices"], "symbol", PRICE_ORDER, joined=ratings)
    series = series.join(period_ends, "left", ["report_id"], is_period_end)
    series = series.join(ratings, "left", ["rating_id"])
    lags = {f"_lag_{n}": ("close", n) for n in range(1, WINDOW)}
    df = series.shift(lags, rule.look_ahead()).rows
    returns = (relative_change("close", "_lag_1"), relative_change("close", "_lag_3"))
    indicators = dict(
        zip(LOGISTIC_INDICATORS, returns + mean_and_stddev(["close", *lags]))
    )
    examples = rule.apply(df).fillna({"label": 0}).withColumns(indicators)
    # std5 is non-null whenever ma5 is; checking it would inline its long expression in the filter.
    complete = examples.dropna(subset=["ret_1", "ret_3", "ma5"])
    extra_cols = map(quoted, extra_price_columns(cleaned["prices"]))
    return complete.select(*ROW_KEYS, *_DENSE_FEATURES, *extra_cols, "label")


def _select_labelled_rows(df: DataFrame) -> DataFrame:
    return df.dropna(subset=["label"]).select(*FEATURE_COLUMNS, "label")


def _label_column_name(rule: LabelRule) -> str:
    return f"label_{rule.horizon}_{rule.threshold}".replace(".", "_")


def _prefilter_latest_dates(df: DataFrame) -> DataFrame:
    """Prefilter to each symbol's latest date with a broadcast semi join on hashed keys.

    Hash collisions may keep extra rows. Returns all rows if the keys exceed the broadcast limit.
    """
    key_hash = xxhash64("symbol", "date")
    latest_dates = df.groupBy("symbol").agg(F.max("date").alias("date"))
    latest_hashes = materialize(latest_dates.select(key_hash.alias("_mark")))
    if estimate_size_bytes(latest_hashes) > get_setting(
        df.sparkSession, BROADCAST_BYTES
    ):
        return df
    return df.join(broadcast(latest_hashes), key_hash == col("_mark"), "left_semi")


def _build_complete_features(
    series: KeyedSeries, rule: LabelRule | None, has_gaps: bool
) -> DataFrame:
    """Compute indicators and optional labels, then drop rows with missing features.

    Incomplete rows count towards lag and lead offsets, so they must be dropped last.
    """
    df = with_indicators(series, rule.look_ahead() if rule else None, has_gaps).rows
    label_cols = ("label_date", "label") if rule else ()
    df = (rule.apply(df) if rule else df).dropna(subset=FEATURES)
    df = df.withColumn("symbol", upper("symbol"))
    return df.select(*FEATURE_COLUMNS, "period_ending", *label_cols)
