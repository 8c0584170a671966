"""Split long ordered sequences of rows into contiguous segments of roughly equal size.

Boundaries come from a hash sample of the full sort key, so they adapt to bursts and to many rows
sharing one date. They are fixed once chosen, so a retried task assigns every row to the same
segment. The sample only determines the boundaries; it never affects results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    try_mod,
    when,
    xxhash64,
)

from tickerloom.functions.sqltext import quoted
from tickerloom.operators.ordering import ascending
from tickerloom.operators.skew import HotKey, hot_keys, tag_keys
from tickerloom.session import SEGMENT_ROWS, collect_to_local_df, get_setting

SEGMENT_COL = "_segment"
FIRST_SEGMENT_COL = "_first_segment"
# Sentinel value in both columns for a key that is not split.
UNSPLIT_SEGMENT = -1

# Sampled rows per segment. Every segment except a key's last has at least this many rows.
MIN_STRIDE = 32
# Cap on the total sample size. Segments grow beyond their target size to stay within it, which
# bounds all per-segment state and broadcasts.
SAMPLE_ROWS = 2_000_000
# Target size of a sort task, in segments.
SEGMENTS_PER_TASK = 5
# Maximum number of chunks used to check line numbers for gaps.
_NUM_CHUNKS = 20_000


@dataclass(frozen=True)
class SegmentBoundaries:
    """Segment boundaries for a table's hot keys. Segments are numbered in key and row order."""

    key: str
    order: tuple[str, ...]
    cuts: DataFrame
    spans: dict[Any, range]

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        key: str,
        order: Sequence[str],
        stride: int = MIN_STRIDE,
        joined: DataFrame | None = None,
    ) -> SegmentBoundaries | None:
        """Choose boundaries at least ``stride`` rows apart; return ``None`` if no key needs any."""
        skewed_keys = hot_keys(rows, key, joined, ids=order)
        if not skewed_keys:
            return None
        intervals = _sampling_intervals(
            skewed_keys, get_setting(rows.sparkSession, SEGMENT_ROWS), stride
        )
        sample_df = tag_keys(
            rows.select(key, *order), key, intervals, "_gap", 0
        ).filter("_gap > 0")
        sample_df = sample_df.filter(try_mod(xxhash64(*order), "_gap") == 0)
        boundaries_df = _compute_boundaries(sample_df, col(key), (key, *order), stride)
        spans: dict[Any, range] = {}
        for index, value in enumerate(boundaries_df.select("points.v0").first()[0]):
            spans[value] = range(
                spans[value].start if value in spans else index, index + 1
            )
        return cls(key, tuple(order), boundaries_df, spans) if spans else None

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's segment id and the first segment id of its key."""
        rows = self._with_first(rows)
        sort_key = when(
            col(FIRST_SEGMENT_COL) != UNSPLIT_SEGMENT,
            _sort_key((self.key, *self.order)),
        )
        max_segments = max(map(len, self.spans.values()))
        return _bisect_segments(
            rows.withColumn(SEGMENT_COL, col(FIRST_SEGMENT_COL)),
            sort_key,
            self.cuts,
            max_segments,
        )

    def replicate(self, other: DataFrame) -> DataFrame:
        """Replicate each row of ``other`` to every segment of its key, ready for a join."""
        last_segments = {value: span[-1] for value, span in self.spans.items()}
        other = tag_keys(
            self._with_first(other),
            self.key,
            last_segments,
            "_last_segment",
            UNSPLIT_SEGMENT,
        )
        segment_id = explode(sequence(FIRST_SEGMENT_COL, "_last_segment"))
        return other.withColumn(SEGMENT_COL, segment_id).drop("_last_segment")

    def _with_first(self, rows: DataFrame) -> DataFrame:
        first_segments = {value: span.start for value, span in self.spans.items()}
        return tag_keys(
            rows, self.key, first_segments, FIRST_SEGMENT_COL, UNSPLIT_SEGMENT
        )


def with_positions(rows: DataFrame, order: Sequence[str], n_rows: int) -> DataFrame:
    """Add ``position``, a zero-based global row number under a total order.

    Rows are numbered within segments and offset by the sizes of earlier segments, so no task
    processes more than one segment at a time. ``n_rows`` is only used to size the segments.
    """
    rows, _ = partition_by_range(rows, order, rows, n_rows)
    sizes = dict(sorted(rows.groupBy(SEGMENT_COL).count().collect()))
    offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    local_index = (
        row_number().over(Window.partitionBy(SEGMENT_COL).orderBy(*ascending(order)))
        - 1
    )
    rows = tag_keys(
        rows.withColumn("position", local_index), SEGMENT_COL, offsets, "_offset", 0
    )
    return rows.withColumn("position", expr("position + _offset")).drop(
        SEGMENT_COL, "_offset"
    )


def reindex_contiguous(rows: DataFrame, index_col: str) -> DataFrame:
    """Renumber a column of distinct line numbers so that it is contiguous and starts at 0.

    Chunks without gaps just get a constant offset. Only chunks with gaps are shuffled and sorted.
    """
    max_index = rows.agg(F.max(index_col)).first()[0] or 0
    chunk_width = max(max_index // _NUM_CHUNKS + 1, MIN_STRIDE)
    chunked_df = rows.withColumn(
        SEGMENT_COL, expr(f"{quoted(index_col)} div {chunk_width}")
    )
    chunk_stats = (
        chunked_df.groupBy(SEGMENT_COL)
        .agg(F.min(index_col), F.max(index_col), count("*"))
        .collect()
    )
    shifts, starts, start = {}, {}, 0
    for chunk_id, low, high, size in sorted(chunk_stats):
        if high - low < size:
            shifts[chunk_id] = start - low
        else:
            starts[chunk_id] = start
        start += size
    chunked_df = tag_keys(chunked_df, SEGMENT_COL, starts, "_start", UNSPLIT_SEGMENT)
    contiguous_df = tag_keys(
        chunked_df.filter(col("_start") == UNSPLIT_SEGMENT),
        SEGMENT_COL,
        shifts,
        "_shift",
        0,
    )
    shifted_df = contiguous_df.withColumn(
        index_col, col(index_col) + col("_shift")
    ).drop("_shift")
    local_index = (
        row_number().over(Window.partitionBy(SEGMENT_COL).orderBy(index_col)) - 1
    )
    renumbered_df = chunked_df.filter(col("_start") != UNSPLIT_SEGMENT).withColumn(
        index_col, col("_start") + local_index
    )
    return shifted_df.union(renumbered_df).drop(SEGMENT_COL, "_start")


def sort_with_reference_bounds(
    rows: DataFrame, order: Sequence[str], reference_df: DataFrame
) -> DataFrame:
    """Sort a DataFrame that is expensive to compute, using range boundaries from a cheap one.

    ``orderBy`` evaluates its input twice, the first time only to sample it. ``reference_df`` must
    hold leading columns of ``order``, with roughly the same distribution as in ``rows``.
    """
    ranged_df, n_ranges = partition_by_range(
        rows, reference_df.columns, reference_df, reference_df.count()
    )
    partitioned_df = ranged_df.repartitionById(n_ranges, SEGMENT_COL).drop(SEGMENT_COL)
    return partitioned_df.sortWithinPartitions(*ascending(order))


def spread(rows: DataFrame, key: Sequence[str], load: int) -> DataFrame:
    """Repartition by key, with enough partitions for an expected output of ``load`` rows.

    By default, Spark sizes tasks by shuffle bytes and ignores the fan-out of a later join.
    """
    spark = rows.sparkSession
    n_tasks = math.ceil(load / (SEGMENTS_PER_TASK * get_setting(spark, SEGMENT_ROWS)))
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return rows.repartition(*key)
    # A join requires at least the session's configured number of shuffle partitions.
    return rows.repartition(
        max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *key
    )


def partition_by_range(
    rows: DataFrame,
    order: Sequence[str],
    reference_df: DataFrame,
    n_rows: int,
    load: int = 0,
    weight: Column | None = None,
) -> tuple[DataFrame, int]:
    """Assign all rows to segments that each cover an equal share of ``reference_df``.

    Segments are smaller if its ``n_rows`` rows will fan out to a larger ``load``. A reference row
    with ``weight`` times the average fan-out is sampled that much more often, so the boundaries
    are denser around it.
    """
    spark, load = rows.sparkSession, max(load, n_rows)
    rows_per_task = SEGMENTS_PER_TASK * get_setting(spark, SEGMENT_ROWS)
    segment_rows = min(rows_per_task, load // spark.sparkContext.defaultParallelism)
    interval = _sampling_intervals(
        [HotKey(None, n_rows, load)], segment_rows, MIN_STRIDE
    )[None]
    row_interval = lit(interval) if weight is None else ceil(interval / weight)
    remainder = pmod(xxhash64(*order), row_interval)
    boundaries_df = _compute_boundaries(
        reference_df.filter(remainder == 0), remainder, order, MIN_STRIDE
    )
    n_ranges = max(boundaries_df.select(F.size("points")).first()[0], 1)
    return (
        _bisect_segments(
            rows.withColumn(SEGMENT_COL, lit(0)),
            _sort_key(order),
            boundaries_df,
            n_ranges,
        ),
        n_ranges,
    )


def _sampling_intervals(
    keys: Sequence[HotKey], segment_rows: int, stride: int
) -> dict[Any, int]:
    """Return each key's sampling interval (1 row in N) for ``stride`` samples per segment."""
    load_per_sample = max(
        segment_rows / stride, sum(key.load for key in keys) / SAMPLE_ROWS
    )
    return {
        key.value: max(1, math.ceil(load_per_sample * key.rows / max(key.load, 1)))
        for key in keys
    }


def _sort_key(names: Sequence[str]) -> Column:
    """Build a struct that sorts by the named columns, with nulls last."""
    fields = (
        f"isnull({n}) AS n{i}, {n} AS v{i}" for i, n in enumerate(map(quoted, names))
    )
    return expr(f"struct({', '.join(fields)})")


def _compute_boundaries(
    sample_df: DataFrame, group_key: Column, names: Sequence[str], stride: int
) -> DataFrame:
    """Collect every ``stride``-th sort key per group of a bounded sample into sorted ``points``."""
    rank = (
        row_number().over(Window.partitionBy(group_key).orderBy(*ascending(names))) - 1
    )
    ranked_df = sample_df.select(_sort_key(names).alias("point"), rank.alias("rank"))
    points = sort_array(collect_list("point")).alias("points")
    return collect_to_local_df(ranked_df.filter(col("rank") % stride == 0).agg(points))


def _bisect_segments(
    rows: DataFrame, sort_key: Column, boundaries_df: DataFrame, max_segments: int
) -> DataFrame:
    """Advance each row's segment id to the last boundary at or before its sort key.

    Uses binary search; the target must be fewer than ``max_segments`` segments ahead.
    """
    rows = rows.withColumn("_place", sort_key)
    segment_id = col(SEGMENT_COL)
    for power in reversed(range(max(max_segments - 1, 1).bit_length())):
        should_advance = get(
            boundaries_df.scalar(), (segment_id + 2**power).cast("int")
        ) <= col("_place")
        rows = rows.withColumn(
            SEGMENT_COL, segment_id + when(should_advance, 2**power).otherwise(0)
        )
    return rows.drop("_place")
