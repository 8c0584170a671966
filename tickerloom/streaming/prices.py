"""Streaming jobs over price bars: latest bars, indicators and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.numbers import replace_non_finite_columns
from tickerloom.operators.labels import LabelRule
from tickerloom.plans.history import IndicatorTable, MaturedLabels, PriceHistory
from tickerloom.plans.prices import PRICE_ORDER, select_valid_bars
from tickerloom.schemas import OHLCV_COLUMNS
from tickerloom.sources.table import BatchMarker, Table
from tickerloom.streaming.runtime import deduplicate_stream, start


def track_latest_bars(
    updates: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_bars``: the latest bar and distinct update count for each symbol."""
    table = Table(updates.sparkSession, f"{output_dir}/latest_bars", bucket_by="symbol")
    bar_cols = ("update_id", "date", *OHLCV_COLUMNS)

    def process_batch(batch_df: DataFrame, batch: BatchMarker) -> None:
        bars_df = replace_non_finite_columns(batch_df, OHLCV_COLUMNS).select(
            "symbol", *bar_cols, lit(1).alias("n_updates")
        )
        latest_df = (
            table.with_stored_rows(bars_df, ["symbol"])
            .groupBy("symbol")
            .agg(
                max_by(struct(*bar_cols), struct("date", "update_id")).alias("bar"),
                F.sum("n_updates").alias("n_updates"),
            )
        )
        table.upsert(
            latest_df.select("symbol", "bar.*", "n_updates"), ["symbol"], batch
        )

    valid_df = updates.select("symbol", *bar_cols).dropna(subset=["symbol", "date"])
    return start(
        deduplicate_stream(valid_df, "update_id"), process_batch, output_dir, every
    )


def indicator_table(spark: SparkSession, output_dir: str) -> IndicatorTable:
    """Return the table maintained by :func:`track_indicators`."""
    return IndicatorTable(
        Table(spark, f"{output_dir}/indicators", bucket_by="symbol"), PRICE_ORDER
    )


def track_indicators(
    prices: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``indicators`` for every bar, recomputing the rows after a late-arriving bar.

    Bars can arrive arbitrarily late, so the table itself serves as the state. Keeping each symbol's
    history in the state store instead would bottleneck a hot symbol on a single task.
    """
    table = indicator_table(prices.sparkSession, output_dir)
    return start(select_valid_bars(prices), table.apply, output_dir, every)


def label_table(
    spark: SparkSession, output_dir: str, rule: LabelRule = LabelRule()
) -> MaturedLabels:
    """Return the table maintained by :func:`track_labels`."""
    return MaturedLabels(Table(spark, f"{output_dir}/labels", bucket_by="symbol"), rule)


def track_labels(
    updates: DataFrame,
    prices: DataFrame,
    output_dir: str,
    rule: LabelRule = LabelRule(),
    every: str | None = None,
) -> StreamingQuery:
    """Merge updates into a copy of the price history and upsert matured or changed ``labels``."""
    history = PriceHistory(prices.sparkSession, output_dir)
    history.initialize(prices)
    labels = label_table(prices.sparkSession, output_dir, rule)

    def process_batch(batch_df: DataFrame, batch: BatchMarker) -> None:
        history.merge(batch_df, batch)
        labels.restate(history.bars, batch_df, batch)

    return start(updates, process_batch, output_dir, every)
