"""Missing-value imputation, outlier removal and standardization.

Each step is an aggregation that computes a few statistics per column and a projection that applies
them. The table is never shuffled, and fitted statistics can be applied to new rows.
NaN and infinite values are treated as missing throughout.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    spark_partition_id,
    var_pop,
)

from tickerloom.functions.numbers import replace_non_finite, replace_non_finite_columns
from tickerloom.functions.sqltext import double, is_finite, quoted
from tickerloom.operators.columns import unpivot_numeric_columns
from tickerloom.operators.quantiles import exact_medians
from tickerloom.session import run_concurrently, create_local_df

# A row is an outlier if any of its values has an absolute z-score at or above this threshold.
Z_LIMIT = 3.5


class Moments(NamedTuple):
    """A column's counts, range, mean and population standard deviation."""

    n: int = 0
    n_missing: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    sd: float | None = None

    @property
    def n_rows(self) -> int:
        """Total row count, including missing values."""
        return self.n + self.n_missing

    def after_filling(self, fill_value: float | None) -> Moments:
        """Return the moments after imputing ``fill_value``, which must be in the column's range."""
        if fill_value is None or not self.n_missing:
            return self
        missing_ratio = self.n_missing / self.n_rows
        shift = fill_value - self.mean
        sd = math.sqrt(1 - missing_ratio) * math.hypot(
            self.sd, math.sqrt(missing_ratio) * shift
        )
        return Moments(
            self.n_rows, 0, self.low, self.high, self.mean + missing_ratio * shift, sd
        )


def column_moments(rows: DataFrame, names: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of the named columns in a single pass.

    Partial aggregates are merged in partition order, so results are bitwise reproducible regardless
    of task completion order, as are the models trained on the standardized values.
    """
    # The high-order bits sum without rounding error, which keeps the mean accurate to the last
    # digit. Ratios of standardized values near zero would amplify any error in the mean.
    high_bits = expr("IF(abs(value) > 1e38, 0D, double(float(value)))")
    partition_stats = (
        unpivot_numeric_columns(rows, names)
        .withColumn("part", spark_partition_id())
        .groupBy("column", "part")
        .agg(
            count("value").alias("n"),
            count("*").alias("n_rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (avg(high_bits) + avg(col("value") - high_bits)).alias("mean"),
            var_pop("value").alias("variance"),
        )
    )
    # Center on a nearby pivot value to keep the merged variance numerically stable.
    stats_with_pivot = partition_stats.withColumn(
        "pivot", expr("min(mean) OVER (PARTITION BY column)")
    )
    merged_stats = (
        stats_with_pivot.sortWithinPartitions("column", "part")
        .groupBy("column")
        .agg(
            expr("sum(n)"),
            expr("sum(n_rows - n)"),
            expr("min(low)"),
            expr("max(high)"),
            expr("min(pivot)"),
            expr("try_divide(sum(n * (mean - pivot)), sum(n))"),
            expr("try_divide(sum(n * (variance + pow(mean - pivot, 2))), sum(n))"),
        )
    )
    moments = dict.fromkeys(names, Moments())
    for (
        col_index,
        n,
        n_missing,
        low,
        high,
        pivot,
        shift,
        mean_square,
    ) in merged_stats.collect():
        if low == high:
            mean, sd = low, 0.0 if n else None
        else:
            mean = pivot + shift
            sd = math.sqrt(max(mean_square - shift * shift, 0.0))
        moments[names[col_index]] = Moments(n, n_missing, low, high, mean, sd)
    return moments


def most_frequent(rows: DataFrame, name: str) -> str | None:
    """Return a column's most frequent non-null value, breaking ties by smallest value."""
    counts = (
        rows.select(col(quoted(name)).alias("value")).dropna().groupBy("value").count()
    )
    mode_row = counts.orderBy(desc("count"), "value").first()
    return mode_row["value"] if mode_row else None


def fill_numbers(
    rows: DataFrame,
    fill_values: Mapping[str, float | None],
    count_as: str | None = None,
) -> DataFrame:
    """Impute missing numeric values; ``count_as`` names an optional per-row imputation count."""
    columns = {
        name: replace_non_finite(name, otherwise=value)
        for name, value in fill_values.items()
    }
    if count_as:
        missing_flags = (
            f"IF({is_finite(n)}, 0, 1)"
            for n, value in fill_values.items()
            if value is not None
        )
        columns[count_as] = expr(" + ".join(missing_flags) or "0")
    return rows.withColumns(columns)


def fill_text(rows: DataFrame, fill_values: Mapping[str, str | None]) -> DataFrame:
    """Replace nulls in each named string column with its fill value."""
    return rows.withColumns(
        {n: coalesce(quoted(n), lit(v)) for n, v in fill_values.items()}
    )


def z_scores(moments: Mapping[str, Moments]) -> dict[str, Column]:
    """Return ``(value - mean) / sd`` per column: 0 if it is constant, null if it had no values."""
    return {name: expr(_z_score(name, stats)) for name, stats in moments.items()}


def is_outlier(moments: Mapping[str, Moments], z_limit: float = Z_LIMIT) -> Column:
    """Check whether any non-constant column has an absolute z-score of at least ``z_limit``."""
    conditions = (
        f"abs({_z_score(name, stats)}) >= {double(z_limit)}"
        for name, stats in moments.items()
        if stats.sd
    )
    return expr(" OR ".join(conditions) or "false")


def impute_median(
    rows: DataFrame, names: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Impute missing values with exact medians, computed from ``fit_on`` if given."""
    return fill_numbers(rows, exact_medians(rows if fit_on is None else fit_on, names))


def impute_mode(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Impute null strings with each column's most frequent value."""
    return fill_text(rows, {name: most_frequent(rows, name) for name in names})


def drop_outliers(
    rows: DataFrame, names: Sequence[str], z_limit: float = Z_LIMIT
) -> DataFrame:
    """Keep rows whose absolute z-score is non-null and below ``z_limit`` in all varying columns."""
    return replace_non_finite_columns(rows, names).filter(
        ~is_outlier(column_moments(rows, names), z_limit)
    )


def standardize(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Scale columns to mean 0 and population standard deviation 1."""
    return replace_non_finite_columns(rows, names).withColumns(
        z_scores(column_moments(rows, names))
    )


@dataclass(frozen=True)
class Cleaner:
    """Imputation, outlier removal and scaling, each fitted on the previous step's full output."""

    medians: dict[str, float | None]
    modes: dict[str, str | None]
    raw: dict[str, Moments]
    kept: dict[str, Moments]
    z_limit: float

    _MOMENTS = "struct<n:long, n_missing:long, low:double, high:double, mean:double, sd:double>"
    _SCHEMA = (
        "column_name string, median double, mode string, z_limit double, "
        f"raw {_MOMENTS}, kept {_MOMENTS}"
    )

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        numeric_cols: Sequence[str],
        string_cols: Sequence[str] = (),
        z_limit: float = Z_LIMIT,
    ) -> Cleaner:
        """Fit medians, modes, outlier bounds and scaling statistics."""
        unscaled = cls.fit_unscaled(rows, numeric_cols, string_cols, z_limit)
        inliers_df = fill_numbers(rows, unscaled.medians).filter(~unscaled.is_outlier())
        return replace(unscaled, kept=column_moments(inliers_df, numeric_cols))

    @classmethod
    def fit_unscaled(
        cls,
        rows: DataFrame,
        numeric_cols: Sequence[str],
        string_cols: Sequence[str] = (),
        z_limit: float = Z_LIMIT,
    ) -> Cleaner:
        """Fit a cleaner that imputes missing values and drops outliers without scaling."""
        medians, raw_moments, *modes = run_concurrently(
            rows.sparkSession,
            [
                partial(exact_medians, rows, numeric_cols),
                partial(column_moments, rows, numeric_cols),
                *(partial(most_frequent, rows, name) for name in string_cols),
            ],
        )
        return cls(medians, dict(zip(string_cols, modes)), raw_moments, {}, z_limit)

    @property
    def filled(self) -> dict[str, Moments]:
        """The moments after imputation, used for outlier detection."""
        return {
            name: stats.after_filling(self.medians[name])
            for name, stats in self.raw.items()
        }

    def is_outlier(self) -> Column:
        """Check whether a row is an outlier after imputation."""
        return is_outlier(self.filled, self.z_limit)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Impute missing values, drop outlier rows and standardize."""
        imputed_df = fill_text(fill_numbers(rows, self.medians), self.modes)
        return imputed_df.filter(~self.is_outlier()).withColumns(z_scores(self.kept))

    def flag(self, rows: DataFrame) -> DataFrame:
        """Impute and standardize numeric columns only, and flag outliers without dropping them."""
        columns = z_scores(self.kept) | {"is_outlier": self.is_outlier()}
        return fill_numbers(rows, self.medians).withColumns(columns)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the fitted statistics to a DataFrame with one row per column."""
        numeric_rows = [
            (name, median, None, self.z_limit, self.raw[name], self.kept[name])
            for name, median in self.medians.items()
        ]
        string_rows = [
            (name, None, mode, self.z_limit, None, None)
            for name, mode in self.modes.items()
        ]
        return create_local_df(spark, numeric_rows + string_rows, self._SCHEMA)

    @classmethod
    def from_frame(cls, stats_df: DataFrame) -> Cleaner:
        """Restore a cleaner from the output of :meth:`to_frame`."""
        column_stats = {row["column_name"]: row for row in stats_df.collect()}
        numeric_stats = {
            name: row for name, row in column_stats.items() if row["raw"] is not None
        }
        return cls(
            medians={name: row["median"] for name, row in numeric_stats.items()},
            modes={
                name: row["mode"]
                for name, row in column_stats.items()
                if name not in numeric_stats
            },
            raw={name: Moments(*row["raw"]) for name, row in numeric_stats.items()},
            kept={name: Moments(*row["kept"]) for name, row in numeric_stats.items()},
            z_limit=next(iter(column_stats.values()))["z_limit"],
        )


def _z_score(name: str, moments: Moments) -> str:
    if moments.sd == 0:
        return f"IF(isnull({quoted(name)}), NULL, 0D)"
    return f"({quoted(name)} - {double(moments.mean)}) / {double(moments.sd)}"
