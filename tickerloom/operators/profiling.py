"""Column distribution statistics: profiles, histograms and box plots."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickerloom.functions.numbers import replace_non_finite
from tickerloom.operators.cleaning import column_moments
from tickerloom.operators.columns import unpivot_numeric_columns
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
    sketch_relative_error,
)
from tickerloom.session import run_concurrently, create_local_df
from tickerloom.sources.scratch import materialize

# Values within this tolerance of a bin edge or outlier fence are treated as equal to it.
EDGE_TOLERANCE = 1e-9

_QUARTILE_NAMES = ("q1", "median", "q3")


def column_profile(
    rows: DataFrame, names: Sequence[str], rank_error: float | None = None
) -> DataFrame:
    """Compute counts, min, max, quartiles, mean and population standard deviation per column.

    Quartiles are exact unless ``rank_error`` is given.
    """
    if rank_error is None:
        compute_quartiles = partial(exact_quantiles, rows, names, QUARTILES)
    else:
        compute_quartiles = partial(
            approximate_quantiles, rows, names, QUARTILES, rank_error
        )
    spark = rows.sparkSession
    quartiles, moments = run_concurrently(
        spark, [compute_quartiles, partial(column_moments, rows, names)]
    )
    return create_local_df(
        spark,
        [
            (name, m.n, m.n_missing, m.low, *quartiles[name], m.high, m.mean, m.sd)
            for name, m in moments.items()
        ],
        "column_name string, n long, n_missing long, min_value double, q1 double, median double, "
        "q3 double, max_value double, mean double, sd double",
    )


def histogram(rows: DataFrame, name: str, bins: int = 50) -> DataFrame:
    """Return a column's equal-width histogram as ``(bin, lo, hi, n)``, including empty bins.

    The last bin includes its upper edge. A constant column's range is widened by 0.5 on each
    side, and a column with no finite values returns no rows.
    """
    values_df = _finite_values(rows, name)
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    bin_rows = []
    if low is not None:
        if low == high:
            low, high = low - 0.5, high + 0.5
        bin_index = floor(bins * (col("value") - low) / (high - low) + EDGE_TOLERANCE)
        counts = dict(
            values_df.groupBy(least(bin_index, lit(bins - 1))).count().collect()
        )
        edges = [low + (high - low) * index / bins for index in range(bins)] + [high]
        bin_rows = [(i, edges[i], edges[i + 1], counts.get(i, 0)) for i in range(bins)]
    return create_local_df(
        rows.sparkSession, bin_rows, "bin int, lo double, hi double, n long"
    )


def box_stats(rows: DataFrame, name: str) -> DataFrame:
    """Return one row of exact box plot statistics, or none if the column has no finite values."""
    quartiles = exact_quantiles(rows, [name], QUARTILES)[name]
    with_quartiles_df = _finite_values(rows, name).withColumns(
        {
            col_name: lit(value).cast("double")
            for col_name, value in zip(_QUARTILE_NAMES, quartiles)
        }
    )
    return _compute_whiskers(with_quartiles_df, [], EDGE_TOLERANCE)


def approximate_box_stats(
    rows: DataFrame, name: str, group_cols: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles per group, and exact whiskers for those estimates.

    ``rows`` is scanned twice. Any id column it has helps distribute a skewed group across tasks.
    """
    values_df = rows.withColumns(
        {"value": replace_non_finite(name), "_group": struct(*group_cols)}
    ).drop(*group_cols)
    values_df = values_df.dropna(subset=["value"])
    approx_quartiles = percentile_approx(
        "value", list(QUARTILES), round(1 / sketch_relative_error(rank_error))
    )
    quartiles_df = values_df.groupBy("_group").agg(
        *(
            approx_quartiles[index].alias(col_name)
            for index, col_name in enumerate(_QUARTILE_NAMES)
        )
    )
    with_quartiles_df = lookup_join(
        values_df, materialize(quartiles_df), "_group", "inner"
    )
    return _compute_whiskers(
        with_quartiles_df.select("_group.*", "value", *_QUARTILE_NAMES), group_cols, 0.0
    )


def profile_by_label(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's per-class count, mean and population stddev, and label correlation."""
    value, label = col("value"), col("label")
    hold_value = when(label == 0, value)
    action_value = when(label == 1, value)
    stddev_product = stddev_pop(value) * stddev_pop(label)
    stats_df = (
        unpivot_numeric_columns(examples, features, keep=["label"])
        .groupBy("column")
        .agg(
            count(hold_value).alias("n_hold"),
            count(action_value).alias("n_action"),
            avg(hold_value).alias("mean_hold"),
            stddev_pop(hold_value).alias("sd_hold"),
            avg(action_value).alias("mean_action"),
            stddev_pop(action_value).alias("sd_action"),
            try_divide(covar_pop(value, label), stddev_product).alias("correlation"),
        )
    )
    features_df = create_local_df(
        examples.sparkSession, enumerate(features), "column int, feature string"
    )
    return (
        features_df.join(stats_df, "column", "left")
        .drop("column")
        .fillna(0, ["n_hold", "n_action"])
    )


def _finite_values(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(replace_non_finite(name).cast("double").alias("value")).dropna()


def _compute_whiskers(
    df: DataFrame, group_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Compute whiskers at the most extreme values within 1.5 IQR of the box, never inside it."""
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = 1.5 * (q3 - q1)
    within_fences = value.between(
        q1 - fence_offset - tolerance, q3 + fence_offset + tolerance
    )
    stats_df = df.groupBy(*group_cols, *_QUARTILE_NAMES).agg(
        count("*").alias("n"),
        least(q1, F.min(when(within_fences, value))).alias("whisker_low"),
        greatest(q3, F.max(when(within_fences, value))).alias("whisker_high"),
        count_if(~within_fences).alias("n_outliers"),
    )
    return stats_df.select(
        *group_cols, "n", *_QUARTILE_NAMES, "whisker_low", "whisker_high", "n_outliers"
    )
