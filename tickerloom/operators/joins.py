"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tickerloom.functions.sqltext import quoted
from tickerloom.operators.segments import MIN_STRIDE, SegmentBoundaries
from tickerloom.operators.series import KeyedSeries
from tickerloom.operators.skew import hot_keys, tag_keys
from tickerloom.session import BROADCAST_BYTES, SEGMENT_ROWS, get_setting


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Left- or inner-join ``df``, whose rows should be distinct, to ``lookup_df``.

    The lookup table is scanned to estimate its size, so materialize it if it is costly to compute.
    A small table is broadcast. Otherwise each hot key is salted across as many tasks as it needs,
    and only the lookup rows for those keys are replicated.
    """
    spark, on = df.sparkSession, [on] if isinstance(on, str) else on
    if estimate_size_bytes(lookup_df) <= get_setting(spark, BROADCAST_BYTES):
        return df.join(broadcast(lookup_df), on, how)
    keyed_df, keyed_lookup_df = (
        side.withColumn("_key", xxhash64(*on)) for side in (df, lookup_df)
    )
    rows_per_task = get_setting(spark, SEGMENT_ROWS)
    skewed_keys = hot_keys(keyed_df, "_key", keyed_lookup_df)
    salt_counts = {
        key.value: math.ceil(key.load / rows_per_task) for key in skewed_keys
    }
    if not salt_counts:
        return df.join(lookup_df, on, how)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        tagged_df = tag_keys(side, "_key", salt_counts, "_salts", 1)
        return tagged_df.withColumn("_salt", salt).drop("_key", "_salts")

    row_salt = pmod(xxhash64(*map(quoted, df.columns)), "_salts")
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    joined_df = add_salt(keyed_df, row_salt).join(
        add_salt(keyed_lookup_df, all_salts), [*on, "_salt"], how
    )
    return joined_df.drop("_salt")


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    reach: int = 0,
) -> KeyedSeries:
    """Join each left row to the latest right row with the same key, at or before its timestamp.

    Each order is a (time column, unique id column) pair; right rows with equal times are resolved
    by highest id. Dates are treated as midnight. Null keys and times never match. Both sides are
    unioned into one series and right rows are forward-filled, which avoids a pairwise range join.

    If ``reach`` is set, the result can be shifted by that many rows without another shuffle. Hot
    keys are then split based on the left rows only, so no key may have many rows in ``right_df``.
    """
    (left_time, left_id), (right_time, right_id) = left_order, right_order
    right_cols = [name for name in right_df.columns if name != key]
    right_events = right_df.dropna(subset=[key, right_time]).select(
        key,
        col(right_time).cast("timestamp_ntz").alias("_time"),
        col(right_id).alias("_entry_id"),
        struct(*right_cols).alias("_entry"),
    )
    left_events = left_df.withColumn("_time", col(left_time).cast("timestamp_ntz"))
    union_df = left_events.unionByName(right_events, allowMissingColumns=True)
    # Left rows have a null entry id and nulls sort last, so they follow right rows of equal time.
    order_by = ("_time", "_entry_id", left_id)
    is_left_row = isnull("_entry_id")
    if reach:
        reach = max(reach, MIN_STRIDE)
        segments = SegmentBoundaries.plan(
            union_df.filter(is_left_row), key, order_by, reach
        )
    else:
        segments = SegmentBoundaries.plan(union_df, key, order_by)
    series = KeyedSeries(
        segments.assign(union_df) if segments else union_df,
        key,
        order_by,
        reach,
        segments,
    )
    filled_df = series.accumulate(filled=["_entry"]).frame.filter(is_left_row)
    matched_entry = when(isnotnull("_time"), col("_entry"))
    joined_df = filled_df.withColumns(
        {name: matched_entry[name] for name in right_cols}
    )
    return replace(series, frame=joined_df.drop("_entry"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size with one full scan."""
    size_exprs = [str(16 * len(df.columns))]
    for field in df.schema:
        name = quoted(field.name)
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif not isinstance(data_type, AtomicType):
            size_exprs.append(f"coalesce(4 * octet_length(to_json({name})), 0)")
    return df.selectExpr(f"sum(0L + {' + '.join(size_exprs)})").first()[0] or 0
