"""Exact and approximate quantiles of columns of any size.

Spark's exact ``percentile`` collects all distinct values in one task. This module instead finds
the target ranks by iteratively refining histograms: each pass is a map-side aggregation into a
bounded number of buckets, and two to four passes resolve all columns at once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, isnotnull

from tickerloom.functions.numbers import replace_non_finite_columns
from tickerloom.functions.sqltext import quoted
from tickerloom.operators.columns import unpivot_numeric_columns
from tickerloom.session import create_local_df

QUARTILES = (0.25, 0.5, 0.75)

# The range is unknown on the first pass, so use log-scale buckets, each 1% wider than the last.
_COARSE_BUCKET = (
    "IF(value < 0, -1, 1) * nvl(floor(100 * ln(abs(double(value)))) + 80000, 0)"
)
# Later passes split a bucket into equal-width buckets, or by distinct value once it is small.
_NUM_FINE_BUCKETS = 16_384
_FINE_BUCKET = f"IF(size <= {_NUM_FINE_BUCKETS}, value - low, floor((value - low) / (high - low) * {_NUM_FINE_BUCKETS}))"


class _Bucket(NamedTuple):
    """A column's histogram bucket from ``low`` to ``high``; ``below`` counts the smaller values."""

    column: int
    low: float
    high: float
    size: int
    below: int


def values_at_ranks(
    values_df: DataFrame,
    select_ranks: Callable[[dict[int, int]], Mapping[int, Iterable[int]]],
) -> tuple[dict[int, int], dict[tuple[int, int], float]]:
    """Find order statistics in ``(column, value)`` rows, ignoring null values.

    ``select_ranks`` maps the per-column value counts to the zero-based ranks to find per column.
    Returns those counts and the value at each ``(column, rank)``.
    """
    values_df = values_df.where(isnotnull("value"))
    histograms = _collect_histograms(values_df, "column", _COARSE_BUCKET)
    counts = {
        column: int(histogram["size"].sum()) for column, histogram in histograms.items()
    }
    pending = {
        (column, rank): _find_rank_bucket(histograms[column], column, rank, below=0)
        for column, ranks in select_ranks(counts).items()
        for rank in ranks
    }
    value_type = values_df.schema["value"].dataType.simpleString()
    schema = f"search int, column int, low {value_type}, high {value_type}, size long, below long"
    rank_values = {}
    while True:
        for (column, rank), bucket in list(pending.items()):
            if bucket.low == bucket.high or rank == bucket.below:
                rank_values[column, rank] = pending.pop((column, rank)).low
            elif rank == bucket.below + bucket.size - 1:
                rank_values[column, rank] = pending.pop((column, rank)).high
        if not pending:
            return counts, rank_values
        bucket_ids = {
            bucket: i for i, bucket in enumerate(sorted(set(pending.values())))
        }
        buckets_df = create_local_df(
            values_df.sparkSession, [(i, *b) for b, i in bucket_ids.items()], schema
        )
        candidates_df = values_df.join(broadcast(buckets_df), "column").where(
            "value BETWEEN low AND high"
        )
        histograms = _collect_histograms(candidates_df, "search", _FINE_BUCKET)
        pending = {
            (column, rank): _find_rank_bucket(
                histograms[bucket_ids[bucket]], column, rank, bucket.below
            )
            for (column, rank), bucket in pending.items()
        }


def exact_quantiles(
    rows: DataFrame, names: Sequence[str], levels: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute quantiles of each column's finite values, interpolated at ``level * (n - 1)``."""

    def get_bounding_ranks(level: float, n: int) -> tuple[int, int]:
        return math.floor(level * (n - 1)), math.ceil(level * (n - 1))

    counts, rank_values = values_at_ranks(
        unpivot_numeric_columns(rows, names),
        lambda counts: {
            column: {rank for level in levels for rank in get_bounding_ranks(level, n)}
            for column, n in counts.items()
        },
    )

    def interpolate_quantile(column: int, level: float) -> float | None:
        if column not in counts:
            return None
        low, high = (
            rank_values[column, rank]
            for rank in get_bounding_ranks(level, counts[column])
        )
        fraction = level * (counts[column] - 1) % 1
        return low if low == high else low * (1 - fraction) + high * fraction

    return {
        name: [interpolate_quantile(i, level) for level in levels]
        for i, name in enumerate(names)
    }


def exact_medians(rows: DataFrame, names: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each column's finite values, or ``None`` if it has none."""
    return {
        name: median for name, (median,) in exact_quantiles(rows, names, [0.5]).items()
    }


def approximate_quantiles(
    rows: DataFrame,
    names: Sequence[str],
    levels: Sequence[float],
    rank_error: float = 0.001,
) -> dict[str, list[float | None]]:
    """Estimate quantiles in one pass, with a rank error of at most ``rank_error * n``."""
    columns = [quoted(name) for name in names]
    finite_df = replace_non_finite_columns(rows.select(*columns), names)
    estimates = finite_df.approxQuantile(
        columns, list(levels), sketch_relative_error(rank_error)
    )
    return {
        name: quantiles or [None] * len(levels)
        for name, quantiles in zip(names, estimates)
    }


def sketch_relative_error(rank_error: float) -> float:
    """Return the relative error for Spark's quantile sketch, with a margin for merge error."""
    if not 0 < rank_error < 1:
        raise ValueError(f"the rank error must lie between 0 and 1, not {rank_error}")
    return rank_error / 2


def _collect_histograms(
    values_df: DataFrame, group_col: str, bucket_expr: str
) -> dict[int, pd.DataFrame]:
    buckets_df = values_df.groupBy(group_col, expr(bucket_expr)).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
    )
    buckets_pdf = (
        buckets_df.select(group_col, "low", "high", "size")
        .toArrow()
        .sort_by("low")
        .to_pandas()
    )
    return {
        int(group_id): histogram
        for group_id, histogram in buckets_pdf.groupby(group_col)
    }


def _find_rank_bucket(
    histogram: pd.DataFrame, column: int, rank: int, below: int
) -> _Bucket:
    cumulative_counts = below + histogram["size"].to_numpy().cumsum()
    index = np.searchsorted(cumulative_counts, rank, side="right")
    low, high, size = (
        histogram[name].to_numpy()[index].item() for name in ("low", "high", "size")
    )
    return _Bucket(column, low, high, size, int(cumulative_counts[index]) - size)
