"""Read text files in parallel while preserving line order."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
)

from tickerloom.operators.joins import lookup_join
from tickerloom.session import SEGMENT_ROWS, create_local_df, get_setting
from tickerloom.sources.scratch import materialize


def with_file_positions(
    df: DataFrame, sort_key: Callable[[str], Any] = str
) -> DataFrame:
    """Add ``file_name`` and a zero-based ``position`` to a DataFrame read directly from files.

    Files are ordered by applying ``sort_key`` to their paths. Rows are numbered within each input
    split and offset by the row counts of earlier splits, which avoids sorting the rows.
    """
    indexed_df = materialize(
        df.select(
            "*",
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("_split"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    splits = (
        indexed_df.groupBy("file_name", "_split")
        .agg(F.min("_serial"), count("*"))
        .collect()
    )
    splits.sort(key=lambda split: (sort_key(unquote(split[0])), split[1]))
    starts = accumulate((row_count for *_, row_count in splits), initial=0)
    offsets = [
        (file, split, start - first_id)
        for (file, split, first_id, _), start in zip(splits, starts)
    ]
    offsets_df = create_local_df(
        df.sparkSession, offsets, "file_name string, _split long, _shift long"
    )
    joined_df = lookup_join(indexed_df, offsets_df, ["file_name", "_split"])
    numbered_df = joined_df.withColumn("position", expr("_serial + _shift"))
    return numbered_df.drop("_split", "_serial", "_shift")


def has_open_quote(line: Column) -> Column:
    """Check for an odd number of quotes, meaning the line opens or closes a multiline field."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def read_csv_lines(
    spark: SparkSession, path: str, max_record_lines: int = 100_000
) -> DataFrame:
    """Read all CSV records under ``path`` as ``line_id``, ``file_name`` and ``line``.

    IDs are ordered by file path, then by position in the file. Large files are split across tasks
    even if quoted fields contain line breaks. A quote that is not closed within
    ``max_record_lines`` is treated as unmatched, and the following lines as separate records.
    """
    text_df = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(path)
    lines_df = with_file_positions(text_df).selectExpr(
        "position AS line_id", "file_name", "value AS line"
    )
    line = col("line")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return _merge_multiline_records(lines_df, max_record_lines).withColumn(
        "line", stripped_line
    )


def _merge_multiline_records(lines_df: DataFrame, max_record_lines: int) -> DataFrame:
    """Merge multiline records, each running from one line with unbalanced quotes to the next.

    Those lines are counted per segment, and only segments containing such records are shuffled.
    """
    segment_rows = get_setting(lines_df.sparkSession, SEGMENT_ROWS)
    flagged_df = lines_df.withColumns(
        {
            "stretch": expr(f"line_id div {segment_rows}"),
            "open": has_open_quote(col("line")),
        }
    )
    counts_df = materialize(
        flagged_df.groupBy("file_name", "stretch").agg(count_if("open").alias("n"))
    )
    if counts_df.filter("n > 0").isEmpty():
        return lines_df
    prior_count = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("stretch")
    ) - col("n")
    affected_df = counts_df.withColumn("before", prior_count).filter(
        "n > 0 OR before % 2 = 1"
    )
    flagged_df = lookup_join(flagged_df, affected_df, ["file_name", "stretch"])

    segment_window = Window.partitionBy("file_name", "stretch").orderBy("line_id")
    running_count = col("before") + count_if("open").over(segment_window)
    record_id = when(col("open") | (running_count % 2 == 1), ceil(running_count / 2))
    candidates_df = materialize(
        flagged_df.filter("before IS NOT NULL").withColumn("record", record_id)
    )
    spans = candidates_df.filter("record IS NOT NULL").groupBy("file_name", "record")
    is_closed = (count_if("open") == 2) & (count("*") <= max_record_lines)
    spans = materialize(spans.agg(when(is_closed, F.min("line_id")).alias("first")))
    ordered_lines = sort_array(collect_list(struct("line_id", "line")))["line"]
    records_df = (
        lookup_join(candidates_df, spans, ["file_name", "record"])
        .groupBy(coalesce("first", "line_id").alias("first"), "file_name")
        .agg(array_join(ordered_lines, "\n"))
    )
    return (
        flagged_df.filter("before IS NULL").select(*lines_df.columns).union(records_df)
    )
