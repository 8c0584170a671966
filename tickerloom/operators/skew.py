"""Data skew detection: find hot keys that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tickerloom.functions.sqltext import quoted
from tickerloom.session import SEGMENT_ROWS, create_local_df, get_setting

# Any key ranked beyond this limit holds under 0.01% of the rows and is not split.
MAX_HOT_KEYS = 10_000
# Expected samples for a key at the hot-key threshold, enough to estimate its size within 10%.
_SAMPLES_AT_LIMIT = 500
_JOIN_FANOUT_EXPR = "greatest(count_if(_sampled = 0), 1)"


class HotKey(NamedTuple):
    """A hot key and its estimated row counts before and after a planned join."""

    value: Any
    rows: int
    load: int


def hot_keys(
    rows: DataFrame, key: str, joined: DataFrame | None = None, ids: Sequence[str] = ()
) -> list[HotKey]:
    """Return the keys with more than twice the target rows per segment, largest first.

    Sizes are estimated from a small sample, so this is a scan with minimal shuffle. The estimates
    only affect how work is divided. With ``ids``, the sample is independent of partitioning. With
    ``joined``, a row counts once for each row of that table with the same key.
    """
    threshold = 2 * get_setting(rows.sparkSession, SEGMENT_ROWS)
    keys_df, interval = _sample_keys(rows, key, joined, ids)
    # Round up to catch keys that the sample missed but that have a high join fan-out.
    row_count_expr = f"(sum(_sampled) * {interval} + {interval - 1})"
    sizes_df = keys_df.groupBy(key).agg(
        expr(row_count_expr), expr(f"{row_count_expr} * {_JOIN_FANOUT_EXPR} AS _load")
    )
    hot_keys_df = sizes_df.filter(col("_load") > threshold).orderBy(desc("_load"), key)
    return [HotKey(*row) for row in hot_keys_df.head(MAX_HOT_KEYS)]


def estimate_join_rows(
    rows: DataFrame, key: str, joined: DataFrame, ids: Sequence[str] = ()
) -> int:
    """Estimate the row count of a left join with ``joined``, sampling as in :func:`hot_keys`."""
    keys_df, interval = _sample_keys(rows, key, joined, ids)
    join_sizes_df = keys_df.groupBy(key).agg(
        expr(f"sum(_sampled) * {_JOIN_FANOUT_EXPR} AS _load")
    )
    return interval * (join_sizes_df.agg(F.sum("_load")).first()[0] or 0)


def find_high_fanout_keys(
    joined: DataFrame, key: str, avg_fanout: float
) -> dict[Any, int]:
    """Map keys with over twice ``avg_fanout`` rows in ``joined`` to their ratio to it, rounded up."""
    weights_df = joined.groupBy(key).agg(ceil(count("*") / avg_fanout).alias("_weight"))
    high_fanout_df = weights_df.filter("_weight > 2").orderBy(desc("_weight"), key)
    return dict(high_fanout_df.head(MAX_HOT_KEYS))


def tag_keys(
    rows: DataFrame, key: str, tags: dict[Any, int], output_col: str, default: int
) -> DataFrame:
    """Add ``output_col`` with each key's tag, or ``default``, using a null-safe join.

    The tags are broadcast, so there must be at most one per hot key, segment or task.
    """
    schema = StructType(
        [
            StructField("_tagged", rows.schema[key].dataType),
            StructField(output_col, LongType()),
        ]
    )
    lookup_df = broadcast(create_local_df(rows.sparkSession, tags.items(), schema))
    tagged_df = rows.join(lookup_df, col(key).eqNullSafe(col("_tagged")), "left").drop(
        "_tagged"
    )
    return tagged_df.withColumn(output_col, coalesce(output_col, lit(default)))


def _sample_keys(
    rows: DataFrame, key: str, joined: DataFrame | None, ids: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return sampled keys of ``rows`` unioned with all keys of ``joined``, and the sampling interval.

    ``_sampled`` is 1 for keys from ``rows`` and 0 for keys from ``joined``.
    """
    interval = max(
        2 * get_setting(rows.sparkSession, SEGMENT_ROWS) // _SAMPLES_AT_LIMIT, 1
    )
    sample_df = (
        rows.filter(xxhash64(*ids) % interval == 0)
        if ids
        else rows.sample(1 / interval, seed=0)
    )
    keys_df = sample_df.selectExpr(quoted(key), "1 AS _sampled")
    if joined is not None:
        keys_df = keys_df.unionByName(joined.selectExpr(quoted(key), "0 AS _sampled"))
    return keys_df, interval
