"""Range partitioning that lets per-group processing and the final sort share one shuffle.

Sorting a result costs another shuffle, including all rows and columns added during processing.
This module range-partitions the input by the output sort order instead. A group that spans several
ranges is replicated in full to each of them, and each range keeps only its own rows at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, sequence, xxhash64

from tickerloom.operators.segments import SEGMENT_COL, partition_by_range
from tickerloom.operators.skew import find_high_fanout_keys, tag_keys
from tickerloom.sources.scratch import materialize

# The range that processes a replica of a row, and the range that the row's sort key falls in.
RANGE_COL = "_range"
_HOME_RANGE_COL = "_home"
# True for the rows in the first replica of each group.
FIRST_REPLICA_COL = "_first_copy"


@dataclass(frozen=True)
class RangePartitioning:
    """The number of ranges, and the first and last range that each group spans."""

    count: int
    group: tuple[str, ...]
    spans: DataFrame

    @classmethod
    def deal(
        cls,
        rows: DataFrame,
        group_cols: Sequence[str],
        order: Sequence[str],
        joined: DataFrame | None,
        load: int,
    ) -> tuple[RangePartitioning, DataFrame]:
        """Compute ranges over ``order`` and replicate each row to every range its group spans.

        ``load`` is the row count after joining ``joined`` on the first of ``group_cols``. The ranges
        are balanced by that output, even when one key has a much higher fan-out than the others.
        """
        key, n_rows = group_cols[0], rows.count()
        weights = (
            {}
            if joined is None
            else find_high_fanout_keys(joined, key, max(load / max(n_rows, 1), 1))
        )
        reference_df = tag_keys(rows, key, weights, "_weight", 1)
        renamed_df = rows.withColumnRenamed(SEGMENT_COL, "_aside")
        ranged_df, n_ranges = partition_by_range(
            renamed_df, order, reference_df, n_rows, load, col("_weight")
        )
        assigned_df = ranged_df.withColumnRenamed(
            SEGMENT_COL, _HOME_RANGE_COL
        ).withColumnRenamed("_aside", SEGMENT_COL)
        # Hash collisions between groups are harmless: they only cause extra replication.
        assigned_df = assigned_df.withColumn("_group", xxhash64(*group_cols))
        bounds = F.min(_HOME_RANGE_COL).alias("_from"), F.max(_HOME_RANGE_COL).alias(
            "_to"
        )
        spans_df = materialize(assigned_df.groupBy("_group").agg(*bounds))
        # Only a few groups cross each range boundary, so their spans can be broadcast.
        with_spans_df = assigned_df.join(
            broadcast(spans_df.filter("_from < _to")), "_group", "left"
        )
        first_range = coalesce("_from", _HOME_RANGE_COL)
        last_range = coalesce("_to", _HOME_RANGE_COL)
        replicas_df = with_spans_df.withColumn(
            RANGE_COL, explode(sequence(first_range, last_range))
        )
        replicas_df = replicas_df.withColumn(
            FIRST_REPLICA_COL, col(RANGE_COL) == first_range
        )
        return cls(n_ranges, tuple(group_cols), spans_df), replicas_df.drop(
            "_group", "_from", "_to"
        )

    def replicate(self, other: DataFrame) -> DataFrame:
        """Replicate each row of ``other`` to every range its group spans, ready for a join."""
        with_spans_df = other.withColumn("_group", xxhash64(*self.group)).join(
            self.spans, "_group"
        )
        range_id = explode(sequence("_from", "_to"))
        return with_spans_df.withColumn(RANGE_COL, range_id).drop(
            "_group", "_from", "_to"
        )

    def partition(self, rows: DataFrame) -> DataFrame:
        """Repartition into one partition per range, in range order."""
        return rows.repartitionById(self.count, RANGE_COL)

    @staticmethod
    def own_rows(rows: DataFrame) -> DataFrame:
        """Deduplicate replicas, keeping each row only in the range its sort key falls in."""
        return rows.filter(col(RANGE_COL) == col(_HOME_RANGE_COL)).drop(
            RANGE_COL, _HOME_RANGE_COL, FIRST_REPLICA_COL
        )
