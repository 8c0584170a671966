"""Apply a user-defined pandas function to each ordered series."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.operators.segments import (
    FIRST_SEGMENT_COL,
    SEGMENT_COL,
    UNSPLIT_SEGMENT,
    SegmentBoundaries,
)

FrameFunction = Callable[[pd.DataFrame], pd.DataFrame]

# Position of a history row within its summary; null for input rows.
_HISTORY_FLAG = "_recalled"


def transform_series(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    func: FrameFunction,
    output_schema: StructType | str,
    memory: FrameFunction | None = None,
) -> DataFrame:
    """Apply ``func`` to each key's full, ordered series and append the ``output_schema`` columns.

    ``func`` must return one row per input row; any other length raises an error.

    ``memory`` lets a hot key be split across tasks without changing the result. It must summarize
    any contiguous slice of a series into rows that can replace it without affecting later results,
    e.g. the last 199 rows for a 200-row mean, or one synthetic total row for a running sum.
    It may return any number of rows, but must preserve their key. Without ``memory``, series are
    not split, so the longest one must fit in a single task's memory.
    """
    output_schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    schema = StructType(df.schema.fields + output_schema.fields)
    input_cols = df.columns
    result_fields = to_arrow_schema(output_schema)
    sort_keys = [(name, "ascending") for name in (_HISTORY_FLAG, *order_by)]

    def transform_group(group: pa.Table) -> pa.Table:
        series = group.sort_by(sort_keys)
        results = func(series.select(input_cols).to_pandas(use_threads=False))
        if len(results) != len(series):
            raise ValueError(
                f"the calculation turned {len(series)} rows into {len(results)}"
            )
        output = series.select(input_cols)
        for field in result_fields:
            output = output.append_column(
                field, pa.array(results[field.name], field.type)
            )
        return output.filter(series[_HISTORY_FLAG].is_null())

    input_df = df.withColumn(_HISTORY_FLAG, lit(None).cast("long"))
    segments = SegmentBoundaries.plan(df, key, order_by) if memory else None
    if segments is None:
        return input_df.groupBy(key).applyInArrow(transform_group, schema)
    segmented_df = segments.assign(input_df)
    with_history_df = segmented_df.unionByName(
        _build_segment_history(segmented_df, segments, input_cols, memory)
    )
    return with_history_df.groupBy(key, SEGMENT_COL).applyInArrow(
        transform_group, schema
    )


def _build_segment_history(
    segmented_df: DataFrame,
    segments: SegmentBoundaries,
    input_cols: Sequence[str],
    memory: FrameFunction,
) -> DataFrame:
    """Build each segment's history rows, which summarize all preceding segments of its key."""
    sort_keys = [(name, "ascending") for name in segments.order]
    last_segments = {span.start: span[-1] for span in segments.spans.values()}
    schema = segmented_df.select(
        *input_cols, FIRST_SEGMENT_COL, SEGMENT_COL, _HISTORY_FLAG
    ).schema.toNullable()

    def summarize_chunk(chunk: pa.Table, first_segment: int, segment: int) -> pa.Table:
        summary = chunk.select(input_cols)
        if len(summary):
            summary = pa.Table.from_pandas(
                memory(summary.to_pandas()), summary.schema, preserve_index=False
            )
        metadata_cols = (
            np.full(len(summary), first_segment),
            np.full(len(summary), segment),
            np.arange(len(summary)),
        )
        return pa.table([*summary.columns, *metadata_cols], schema.names)

    def summarize_segment(group: pa.Table) -> pa.Table:
        return summarize_chunk(
            group.sort_by(sort_keys),
            group[FIRST_SEGMENT_COL][0].as_py(),
            group[SEGMENT_COL][0].as_py(),
        )

    def accumulate_history(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(
            [(SEGMENT_COL, "ascending"), (_HISTORY_FLAG, "ascending")]
        )
        segment_ids = summaries[SEGMENT_COL].to_numpy()
        first_segment = summaries[FIRST_SEGMENT_COL][0].as_py()
        histories = [summaries.slice(0, 0)]
        for segment in range(first_segment, last_segments[first_segment]):
            start, end = segment_ids.searchsorted([segment, segment + 1])
            chunk = pa.concat_tables([histories[-1], summaries[start:end]])
            histories.append(summarize_chunk(chunk, first_segment, segment + 1))
        return pa.concat_tables(histories)

    hot_key_df = segmented_df.where(col(FIRST_SEGMENT_COL) != UNSPLIT_SEGMENT)
    summaries_df = hot_key_df.groupBy(SEGMENT_COL).applyInArrow(
        summarize_segment, schema
    )
    return summaries_df.groupBy(FIRST_SEGMENT_COL).applyInArrow(
        accumulate_history, schema
    )
