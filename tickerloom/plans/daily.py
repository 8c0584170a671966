"""Resample prices to daily bars, so that an offset of 21 rows equals 21 trading days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    sort_array,
    when,
)

from tickerloom.functions.dates import calendar_day
from tickerloom.functions.text import normalize_ticker
from tickerloom.operators.segments import sort_with_reference_bounds
from tickerloom.plans.history import winning_bars
from tickerloom.session import collect_to_local_df
from tickerloom.sources.scratch import materialized
from tickerloom.sources.table import Table

_DAILY_BAR_KEY = ["symbol", "trade_day"]


def build_daily_bars(prices: DataFrame, path: str) -> DataFrame:
    """Write one bar per normalised symbol and trading day, from its first day to its last.

    A trading day is one on which any symbol traded. Bars are deduplicated by symbol and timestamp,
    keeping the highest ID, then aggregated by day. Days without bars have ``n_bars`` 0. A missing
    close is forward-filled and flagged in ``close_filled``; no other column is filled.
    """
    with materialized(_aggregate_daily(prices)) as daily_bars:
        sorted_bars = sort_with_reference_bounds(
            _fill_gaps(daily_bars), _DAILY_BAR_KEY, daily_bars.select(*_DAILY_BAR_KEY)
        )
        return Table(prices.sparkSession, path).replace(sorted_bars).read()


def _aggregate_daily(prices: DataFrame) -> DataFrame:
    def timestamp_if_not_null(name: str) -> Column:
        return when(isnotnull(name), col("date"))

    bars = winning_bars(
        prices.withColumn("symbol", normalize_ticker("symbol")), "price_id"
    )
    return bars.groupBy("symbol", calendar_day("date").alias("trade_day")).agg(
        count("*").alias("n_bars"),
        min_by("open", timestamp_if_not_null("open")).alias("open"),
        max_by("close", timestamp_if_not_null("close")).alias("close"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("volume").alias("volume"),
    )


def _fill_gaps(daily_bars: DataFrame) -> DataFrame:
    """Add rows for missing trading days and forward-fill the close.

    The input has at most one row per symbol and day, so the calendar bounds each window partition.
    """
    days = daily_bars.agg(sort_array(collect_set("trade_day")).alias("days"))
    calendar = broadcast(
        collect_to_local_df(
            days.select(posexplode("days").alias("number", "trade_day"))
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("number")
    with_gap_lengths = daily_bars.join(calendar, "trade_day").withColumns(
        {
            "idle_days": coalesce(
                lead("number").over(symbol_window) - col("number") - 1, lit(0)
            ),
            "last_close": last("close", ignorenulls=True).over(symbol_window),
        }
    )
    exploded = with_gap_lengths.withColumn(
        "idle", explode(sequence(lit(0), "idle_days"))
    )
    exploded = exploded.withColumn("number", expr("number + idle")).drop("trade_day")
    return exploded.join(calendar, "number").selectExpr(
        *_DAILY_BAR_KEY,
        "IF(idle = 0, n_bars, 0) AS n_bars",
        "IF(idle = 0, open, NULL) AS open",
        "last_close AS close",
        *(
            f"IF(idle = 0, {name}, NULL) AS {name}"
            for name in ("low", "high", "volume")
        ),
        "last_close IS NOT NULL AND (idle > 0 OR close IS NULL) AS close_filled",
    )
