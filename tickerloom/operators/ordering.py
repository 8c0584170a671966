"""Sorting and top-k operators. Nulls sort last throughout the library."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, row_number


def ascending(names: Iterable[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the named columns."""
    return [asc_nulls_last(name) for name in names]


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort globally. End ``order_by`` with a unique column so a hot key can span partitions."""
    return df.orderBy(*ascending(order_by))


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit map-side, so a group of any size shuffles at most
    ``k`` rows per task.
    """
    return _filter_by_rank(df, partition_by, order_by, k).withColumnRenamed(
        "_rank", "rank"
    )


def latest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the last ``count`` rows per key in the given order. Scales like :func:`top_k`."""
    return _filter_by_rank(
        df, key, [desc_nulls_first(name) for name in order_by], count
    ).drop("_rank")


def _filter_by_rank(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") <= k)
