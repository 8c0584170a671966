"""Order-dependent calculations per key, exact however long one key's history is.

A plain window sends all rows of a key to one task. :class:`Series` instead cuts hot keys into
segments and runs the windows per segment. What a segment needs from its neighbours, a few edge
rows or a running value, is worked out from per-segment summaries and broadcast. The table itself
is shuffled once, and without hot keys the plan is an ordinary window.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from tickerloom.functions.sqltext import quoted
from tickerloom.functions.windows import exponential_moving_average
from tickerloom.operators.ordering import ascending
from tickerloom.operators.ranges import FIRST_REPLICA_COL, RANGE_COL, RangePartitioning
from tickerloom.operators.segments import (
    FIRST_SEGMENT_COL,
    MIN_STRIDE,
    SEGMENT_COL,
    UNSPLIT_SEGMENT,
    SegmentBoundaries,
    spread,
)
from tickerloom.operators.skew import estimate_join_rows
from tickerloom.session import collect_to_local_df

# The name of a column and a distance in rows.
Offset = tuple[str, int]


@dataclass(frozen=True)
class KeyedSeries:
    """The rows of a table as one ordered series per key. ``order`` must leave no ties."""

    frame: DataFrame
    key: str
    order: tuple[str, ...]
    reach: int
    segments: SegmentBoundaries | None
    # The table of an announced join, and about how many rows that join gives.
    joined: DataFrame | None = None
    load: int = 0
    ranges: RangePartitioning | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        order: Sequence[str],
        reach: int = 0,
        joined: DataFrame | None = None,
    ) -> KeyedSeries:
        """Prepare ``rows``.

        Pass ``reach`` to look further than 32 rows back or ahead, and ``joined`` if a later
        :meth:`join` with that table will multiply the rows.
        """
        reach = max(reach, MIN_STRIDE)
        segments = SegmentBoundaries.plan(rows, key, order, reach, joined)
        load = 0 if joined is None else estimate_join_rows(rows, key, joined, order)
        frame = segments.assign(rows) if segments else rows
        return cls(frame, key, tuple(order), reach, segments, joined, load)

    @property
    def rows(self) -> DataFrame:
        """The rows with every column added so far."""
        frame = self.ranges.own_rows(self.frame) if self.ranges else self.frame
        return frame.drop(SEGMENT_COL, FIRST_SEGMENT_COL)

    def ranged_by(self, leading: Column) -> KeyedSeries:
        """Make the next :meth:`join` partition the rows into ranges of ``leading`` and the order.

        Sorting the final :attr:`rows` within their partitions then sorts the whole table.
        """
        frame = self.frame.withColumn("_leading", leading)
        order = ("_leading", *self.order)
        ranges, copies = RangePartitioning.deal(
            frame, self._groups(), order, self.joined, self.load
        )
        return replace(self, frame=copies.drop("_leading"), ranges=ranges)

    def with_columns(self, columns: Mapping[str, Column]) -> KeyedSeries:
        """Add columns that depend on their own row only."""
        return replace(self, frame=self.frame.withColumns(dict(columns)))

    def drop(self, *names: str) -> KeyedSeries:
        """Remove columns that are no longer needed."""
        return replace(self, frame=self.frame.drop(*names))

    def join(
        self,
        other: DataFrame,
        how: str,
        then_by: Sequence[str] = (),
        also: Column | None = None,
    ) -> KeyedSeries:
        """Left- or inner-join a table by key and ``also``; ``then_by`` orders a row's matches.

        The segment doubles as the join's salt, so one shuffle of the unmultiplied rows serves
        both the join and the windows, whether or not ``other`` is small.
        """
        if self.segments:
            other = self.segments.replicate(other)
        if self.ranges:
            frame, other = map(
                self.ranges.partition, (self.frame, self.ranges.replicate(other))
            )
        else:
            frame = spread(self.frame, self._groups(), self.load)
        theirs = {name: f"_other_{name}" for name in self._groups()}
        conditions = [col(own) == col(their) for own, their in theirs.items()]
        joined = frame.join(
            other.withColumnsRenamed(theirs),
            conditions + ([] if also is None else [also]),
            how,
        )
        return replace(
            self, frame=joined.drop(*theirs.values()), order=(*self.order, *then_by)
        )

    def shift(
        self,
        earlier: Mapping[str, Offset] | None = None,
        later: Mapping[str, Offset] | None = None,
    ) -> KeyedSeries:
        """Add columns holding another column's value a number of rows earlier or later."""
        earlier, later = dict(earlier or {}), dict(later or {})
        if any(not 0 < n <= self.reach for _, n in (earlier | later).values()):
            raise ValueError(
                f"offsets must lie between 1 and the series' reach, {self.reach}"
            )
        window = self._window()
        near = {name: lag(*offset).over(window) for name, offset in earlier.items()}
        near |= {name: lead(*offset).over(window) for name, offset in later.items()}
        if not self.segments:
            return self.with_columns(near)

        far = {
            name: f"IF(_row <= {n}, get(_before, {n} - _row).{quoted(source)}, {quoted(name)})"
            for name, (source, n) in earlier.items()
        } | {
            name: f"IF(_left < {n}, get(_after, {n - 1} - _left).{quoted(source)}, {quoted(name)})"
            for name, (source, n) in later.items()
        }
        frame = (
            self.frame.withColumns(near | {"_row": row_number().over(window)})
            .transform(_join_segment_summaries, self._edges(earlier, later))
            .withColumn("_left", expr("_size - _row"))
            .withColumns({name: expr(text) for name, text in far.items()})
        )
        return replace(
            self, frame=frame.drop("_row", "_left", "_size", "_before", "_after")
        )

    def accumulate(
        self,
        filled: Sequence[str] = (),
        smoothed: Sequence[str] = (),
        alpha: float = 1.0,
    ) -> KeyedSeries:
        """Replace columns by running values that may depend on the whole past.

        In a ``filled`` column, a null takes the last earlier value. A ``smoothed`` column, of
        doubles without nulls, keeps its first value and continues with
        ``(1 - alpha) * previous + alpha * value``.
        """
        if not 0 < alpha <= 1:
            raise ValueError(f"alpha must lie in (0, 1], not {alpha}")
        frame = self._within_segments(self.frame, filled, smoothed, alpha)
        if self.segments:
            frame = _join_segment_summaries(
                frame, self._carries(filled, smoothed, alpha)
            )
            frame = frame.withColumns(
                {name: coalesce(name, _carry_column_name(name)) for name in filled}
                | {
                    n: _add_decayed_carry(
                        col(n), col(_carry_column_name(n)), col("_fade")
                    )
                    for n in smoothed
                }
            )
        return replace(
            self,
            frame=frame.drop(
                "_row", "_fade", *map(_carry_column_name, (*filled, *smoothed))
            ),
        )

    def _groups(self) -> list[str]:
        # With the first segment among them, a filter for split keys is pushed below the windows.
        groups = (
            [self.key, FIRST_SEGMENT_COL, SEGMENT_COL] if self.segments else [self.key]
        )
        return [*groups, RANGE_COL] if self.ranges else groups

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._groups()).orderBy(*ascending(self.order))

    def _split_rows(self, names: Sequence[str]) -> DataFrame:
        wanted = dict.fromkeys((*self._groups(), *self.order, *names))
        frame = self.frame.filter(FIRST_REPLICA_COL) if self.ranges else self.frame
        return frame.filter(col(FIRST_SEGMENT_COL) != UNSPLIT_SEGMENT).select(*wanted)

    def _edges(
        self, earlier: Mapping[str, Offset], later: Mapping[str, Offset]
    ) -> DataFrame:
        """Per segment: its size and the nearest rows on either side, nearest first.

        A segment stands for ``reach`` sampled rows, so the sample's bound holds here too.
        """
        sources = list(
            dict.fromkeys(source for source, _ in {**earlier, **later}.values())
        )
        window = self._window()
        whole = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        placed = self._split_rows(sources).withColumns(
            {"_row": row_number().over(window), "_size": count("*").over(whole)}
        )

        def edge(depth: Column, offsets: Mapping[str, Offset]) -> Column:
            wanted = depth <= max((n for _, n in offsets.values()), default=0)
            row = struct(depth.alias("_depth"), *sources)
            return sort_array(collect_list(when(wanted, row)))

        edges = placed.groupBy(*self._groups()).agg(
            F.max("_row").alias("_rows"),
            edge(col("_row"), later).alias("_head"),
            edge(expr("_size - _row + 1"), earlier).alias("_tail"),
        )
        return edges.select(
            SEGMENT_COL,
            col("_rows").alias("_size"),
            lag("_tail").over(_cross_segment_window()).alias("_before"),
            lead("_head").over(_cross_segment_window()).alias("_after"),
        )

    def _within_segments(
        self,
        frame: DataFrame,
        filled: Sequence[str],
        smoothed: Sequence[str],
        alpha: float,
    ) -> DataFrame:
        """Running values as if later segments had no past, and ``_fade``, the weight of a past."""
        so_far = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        row = row_number().over(so_far)
        fade = exp(row * (math.log1p(-alpha) if alpha < 1 else -math.inf))
        begins = expr(
            f"{SEGMENT_COL} = {FIRST_SEGMENT_COL}" if self.segments else "true"
        )
        columns = {name: last(name, ignorenulls=True).over(so_far) for name in filled}
        for name in smoothed:
            mean = exponential_moving_average(name, alpha).over(so_far)
            start = when(begins, first(name).over(so_far)).otherwise(0.0)
            has_moved = bool_or(col(name) != 0).over(so_far)
            columns[name] = _guard_underflow(mean + fade * (start - mean), has_moved)
        return frame.withColumns(columns | {"_row": row, "_fade": fade})

    def _carries(
        self, filled: Sequence[str], smoothed: Sequence[str], alpha: float
    ) -> DataFrame:
        """Per segment: the running values at the end of the segment before it."""
        names = (*filled, *smoothed)
        ends = (
            self._within_segments(self._split_rows(names), filled, smoothed, alpha)
            .groupBy(*self._groups())
            .agg(
                F.min("_fade").alias("_fade"),
                *(max_by(n, "_row").alias(n) for n in names),
            )
        )
        earlier = _cross_segment_window().rowsBetween(Window.unboundedPreceding, -1)
        carries = {name: last(name, ignorenulls=True).over(earlier) for name in filled}
        # Segments further back than this have faded below the range of a double.
        n_recent = math.ceil(min(1500 / alpha / MIN_STRIDE, 2**30))
        recent = _cross_segment_window().rowsBetween(-n_recent, -1)
        for name in smoothed:
            carries[name] = aggregate(
                collect_list(struct(col(name).alias("own"), "_fade")).over(recent),
                lit(0.0),
                lambda past, end: _add_decayed_carry(end["own"], past, end["_fade"]),
            )
        return ends.select(
            SEGMENT_COL,
            *(carry.alias(_carry_column_name(n)) for n, carry in carries.items()),
        )


def _join_segment_summaries(frame: DataFrame, summaries: DataFrame) -> DataFrame:
    """Attach one row per segment. The number of segments is bounded, so they are broadcast."""
    return frame.join(broadcast(collect_to_local_df(summaries)), SEGMENT_COL, "left")


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"


def _cross_segment_window() -> WindowSpec:
    return Window.partitionBy(FIRST_SEGMENT_COL).orderBy(SEGMENT_COL)


def _add_decayed_carry(own: Column, past: Column, fade: Column) -> Column:
    """A segment's own smoothed value plus what remains of the value before it, if any."""
    return _guard_underflow(own + coalesce(fade * past, lit(0.0)), past != 0)


def _guard_underflow(value: Column, has_moved: Column) -> Column:
    """Add the smallest double, so that an underflow does not look like 'never moved'."""
    return value + when(has_moved, math.ulp(0)).otherwise(0.0)
