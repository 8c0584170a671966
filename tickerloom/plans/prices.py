"""Analyse the price history in raw, unscaled units."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    struct,
    year,
)

from tickerloom.functions.dates import calendar_day, month_start
from tickerloom.functions.numbers import (
    exceeds_threshold,
    relative_change,
    safe_ratio,
    replace_non_finite_columns,
)
from tickerloom.operators.custom import transform_series
from tickerloom.operators.indicators import with_returns
from tickerloom.operators.labels import LABELS, LabelRule, action_labels
from tickerloom.operators.ordering import sort_rows, top_k
from tickerloom.operators.profiling import approximate_box_stats
from tickerloom.operators.series import KeyedSeries
from tickerloom.plans.companies import get_latest_ratings
from tickerloom.schemas import OHLCV_COLUMNS
from tickerloom.session import create_local_df
from tickerloom.sources.scratch import materialize
from tickerloom.sources.table import Table
from tickerloom.sources.text_files import with_file_positions

# Sort order within a symbol. Duplicate bars are treated as separate rows.
PRICE_ORDER = ("date", "price_id")
BAR_KEYS = ("price_id", "symbol", "date")


def select_valid_bars(
    prices: DataFrame, numeric_cols: Sequence[str] = ("close",)
) -> DataFrame:
    """Select bars with a non-null symbol and date, replacing NaN and infinities with null."""
    return replace_non_finite_columns(
        prices.select(*BAR_KEYS, *numeric_cols), numeric_cols
    ).where("symbol IS NOT NULL AND date IS NOT NULL")


def build_price_series(prices: DataFrame, max_offset: int = 0) -> KeyedSeries:
    """Build a series of closing prices per symbol, without normalising symbols."""
    return KeyedSeries.of(select_valid_bars(prices), "symbol", PRICE_ORDER, max_offset)


def label_bars(prices: DataFrame, rule: LabelRule = LabelRule()) -> DataFrame:
    """Return the unscaled forward return, label date and label of each bar that has them."""
    labelled = action_labels(build_price_series(prices, rule.horizon), rule)
    return labelled.select(*BAR_KEYS, "label_date", "forward_return", "label")


def compute_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each bar's running ``peak`` and ``drawdown`` with a custom pandas transform."""

    def compute_peak_and_drawdown(series: pd.DataFrame) -> pd.DataFrame:
        close = series["close"].to_numpy()
        peak = np.fmax.accumulate(close)
        return pd.DataFrame(
            {"peak": peak, "drawdown": close / np.where(peak, peak, np.nan) - 1}
        )

    def get_peak_row(chunk: pd.DataFrame) -> pd.DataFrame:
        return chunk.nlargest(1, "close")

    output_schema = "peak double, drawdown double"
    bars = select_valid_bars(prices)
    return transform_series(
        bars,
        "symbol",
        PRICE_ORDER,
        compute_peak_and_drawdown,
        output_schema,
        memory=get_peak_row,
    )


def daily_movers(prices: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` symbols per day by the absolute return of their last bar that day."""
    series = build_price_series(prices).shift(later={"next_date": ("date", 1)})
    closing_bars = with_returns(series, periods=[1]).rows.where(
        ~calendar_day("date").eqNullSafe(calendar_day("next_date"))
        & isnotnull("ret_1d")
    )
    closing_bars = closing_bars.withColumn("trade_day", calendar_day("date"))
    ranked = top_k(
        closing_bars, ["trade_day"], [F.abs("ret_1d").desc(), asc("symbol")], k
    )
    return ranked.select("trade_day", "rank", "symbol", "price_id", "ret_1d")


def export_sorted(prices: DataFrame, path: str) -> DataFrame:
    """Write the history as sorted CSV files and read it back with each row's ``position``.

    Files hold a bounded number of rows and their names follow the sort order, so a position is
    the row's index within its file plus the row counts of all preceding files.
    """
    sorted_prices = sort_rows(
        replace_non_finite_columns(prices, OHLCV_COLUMNS), ("symbol", *PRICE_ORDER)
    )
    exported = Table(prices.sparkSession, path).replace(sorted_prices, "csv").read()
    return with_file_positions(exported, _parse_part_number).select(
        "position", *prices.columns
    )


def _parse_part_number(path: str) -> list[int]:
    """Parse the task's partition ID and its file counter from a Spark part file name."""
    return list(map(int, re.search(r"part-(\d+)-[^/]*-c(\d+)\.csv$", path).groups()))


def label_balance(
    prices: DataFrame,
    horizons: Sequence[int] = (1, 5, 21),
    threshold_pcts: Sequence[int] = (1, 5),
) -> DataFrame:
    """Compute class counts, shares and balanced weights per horizon and threshold in one pass."""
    leads = {f"_later_{horizon}": ("close", horizon) for horizon in horizons}
    label_structs = [
        struct(
            lit(horizon).alias("horizon"),
            lit(threshold_pct).alias("threshold_pct"),
            exceeds_threshold(
                relative_change(name, "close"), threshold_pct / 100
            ).alias("label"),
        )
        for (name, (_, horizon)), threshold_pct in product(
            leads.items(), threshold_pcts
        )
    ]
    group_cols = ["horizon", "threshold_pct", "label"]
    df = build_price_series(prices, max(horizons)).shift(later=leads).rows
    counts = (
        df.select(inline(array(*label_structs)))
        .groupBy(group_cols)
        .agg(count("*").alias("n"))
    )
    grid = create_local_df(
        prices.sparkSession,
        product(horizons, threshold_pcts, LABELS),
        "horizon int, threshold_pct int, label int",
    )
    total = F.sum("n").over(Window.partitionBy("horizon", "threshold_pct"))
    balance_cols = {
        "share": safe_ratio("n", total),
        "weight": safe_ratio(total, 2 * col("n")),
    }
    return (
        grid.join(counts, group_cols, "left").fillna({"n": 0}).withColumns(balance_cols)
    )


def baseline_predictions(prices: DataFrame, rule: LabelRule = LabelRule()) -> DataFrame:
    """Return labels with a naive ``prediction`` that the previous horizon's return repeats."""
    series = build_price_series(prices, rule.horizon)
    df = series.shift(
        {"_earlier_close": ("close", rule.horizon)}, rule.look_ahead()
    ).rows
    prediction = exceeds_threshold(
        relative_change("close", "_earlier_close"), rule.threshold
    )
    return (
        rule.apply(df)
        .select(*BAR_KEYS, "label", prediction.alias("prediction"))
        .dropna()
    )


def sector_action_rates(
    prices: DataFrame, ratings: DataFrame, rule: LabelRule = LabelRule()
) -> DataFrame:
    """Compute the Action label count and rate, and the mean risk score, per sector and month."""
    examples = action_labels(
        _with_sectors(build_price_series(prices, rule.horizon), ratings), rule
    )
    return examples.groupBy("sector", month_start("date").alias("month")).agg(
        count("*").alias("n"),
        count_distinct("symbol").alias("n_symbols"),
        F.sum("label").alias("n_action"),
        avg("label").alias("action_rate"),
        avg("total_esg").alias("mean_total_esg"),
    )


def sector_return_boxes(
    prices: DataFrame, ratings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate box plot statistics of one-bar returns per sector and year."""
    returns = with_returns(
        _with_sectors(build_price_series(prices), ratings), periods=[1]
    ).rows
    values = returns.select("price_id", "sector", year("date").alias("year"), "ret_1d")
    return approximate_box_stats(
        materialize(values), "ret_1d", ["sector", "year"], rank_error
    )


def _with_sectors(series: KeyedSeries, ratings: DataFrame) -> KeyedSeries:
    sectors = get_latest_ratings(ratings).select("symbol", "sector", "total_esg")
    sector_or_unknown = coalesce("sector", lit("unknown"))
    return series.join(sectors, "left").with_columns({"sector": sector_or_unknown})
