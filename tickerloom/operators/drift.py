"""Measure feature distribution drift relative to a baseline period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    broadcast,
    col,
    count,
    count_if,
    expr,
    first,
    lit,
    log,
    when,
    zip_with,
)

from tickerloom.functions.dates import timestamp_ntz_literal, month_start
from tickerloom.operators.columns import unpivot_numeric_columns
from tickerloom.operators.quantiles import values_at_ranks
from tickerloom.session import create_local_df

# A value must exceed a bin edge by this tolerance, so rounding cannot move a tie into the next bin.
_EPSILON = 1e-9


def monthly_drift(
    df: DataFrame, feature_cols: Sequence[str], baseline_end: datetime, n_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (``psi``) per ``feature`` and post-baseline ``month``.

    The baseline is the rows dated before ``baseline_end``; if there are none, the result is empty.
    Bin edges are exact baseline quantiles, and both histograms are smoothed by adding 0.5 per bin.
    As a rule of thumb, a PSI above 0.25 calls for retraining. Only bin counts are shuffled.
    """
    is_baseline = col("date") < timestamp_ntz_literal(baseline_end)

    def get_edge_ranks(n: int) -> list[int]:
        return [(k * n - 1) // n_bins for k in range(1, n_bins)]

    baseline_sizes, quantiles = values_at_ranks(
        unpivot_numeric_columns(df.filter(is_baseline), feature_cols),
        lambda counts: {c: get_edge_ranks(n) for c, n in counts.items()},
    )
    edges_df = create_local_df(
        df.sparkSession,
        [
            (c, feature_cols[c], [quantiles[c, rank] for rank in get_edge_ranks(n)])
            for c, n in baseline_sizes.items()
        ],
        "column int, feature string, edges array<double>",
    )
    dated_df = df.filter("date IS NOT NULL").withColumn(
        "month", when(~is_baseline, month_start("date"))
    )
    values_df = unpivot_numeric_columns(dated_df, feature_cols, ["month"]).filter(
        "value IS NOT NULL"
    )
    bin_index_sql = " + ".join(
        f"int(value - edges[{k}] > {_EPSILON})" for k in range(n_bins - 1)
    )
    binned_df = values_df.join(broadcast(edges_df), "column").withColumn(
        "bin", expr(bin_index_sql)
    )
    histograms_df = binned_df.groupBy("feature", "month").agg(
        count("*").alias("n"),
        array(*(count_if(col("bin") == k) for k in range(n_bins))).alias(
            "month_counts"
        ),
    )
    baseline_window = Window.partitionBy("feature").orderBy(asc_nulls_first("month"))
    comparison_df = histograms_df.select(
        "feature",
        "month",
        first("n").over(baseline_window).alias("n_base"),
        "n",
        first("month_counts").over(baseline_window).alias("base_counts"),
        "month_counts",
    )

    def compute_psi_term(baseline_count: Column, month_count: Column) -> Column:
        expected = (baseline_count + 0.5) / (col("n_base") + n_bins / 2)
        actual = (month_count + 0.5) / (col("n") + n_bins / 2)
        return (actual - expected) * log(actual / expected)

    psi = aggregate(
        zip_with("base_counts", "month_counts", compute_psi_term),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return comparison_df.filter("month IS NOT NULL").withColumn("psi", psi)
