"""Byte-level exact substring deduplication: remove long passages that occur more than once.

:class:`~tickerloom.llm.suffix_index.SuffixIndex` yields groups of suffixes with a common prefix.
Inside a long match their contexts are identical, so comparing digests is enough. Contexts differ
only at match boundaries; those are fetched and compared bytewise to extend the match both ways.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline_outer,
    length,
    lit,
    pmod,
    sequence,
    sha1,
    struct,
    substr,
    transform,
    unhex,
    xxhash64,
)

from tickerloom.llm import arrays
from tickerloom.llm.corpus import document_key, text_or_empty
from tickerloom.llm.staging import Workspace, broadcast_if_small, checkpoint_table
from tickerloom.llm.suffix_index import SuffixIndex
from tickerloom.operators.joins import lookup_join

_SHARD_CONTEXTS = 4096
_CHUNK_BYTES = 8 * 1024 * 1024
_REMOVAL_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    batches: int = 3,
    max_group_size: int = 20_000,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including overlapping ones
    within a document, and matches never cross document boundaries. Documents are indexed in
    ``batches`` increments; neither that number nor ``max_group_size`` (see :func:`repeated_spans`)
    affects the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` with
    exclusive ends, and the ``kept`` bytes. A span boundary may split a multibyte character. Null
    and empty texts have zero bytes. Duplicate input rows count as repeats of each other.
    """
    with Workspace(docs.sparkSession) as workspace:
        index = SuffixIndex(workspace, min_bytes)
        for batch in range(batches):
            index.add(docs.filter(pmod(xxhash64("doc_id"), batches) == batch))
        spans = repeated_spans(index, docs, max_group_size)
        spans_by_doc = checkpoint_table(
            spans.groupBy("doc").agg(
                collect_list(struct("start", "end")).alias("spans")
            )
        )
    docs_with_spans = _as_bytes(docs).join(spans_by_doc, "doc", "left")
    return docs_with_spans.select("doc_id", "text", "spans").mapInArrow(
        _remove_spans, _REMOVAL_SCHEMA
    )


def repeated_spans(
    index: SuffixIndex, docs: DataFrame, max_group_size: int = 20_000
) -> DataFrame:
    """Return possibly overlapping ``(doc, start, end)`` spans of all repeats in indexed ``docs``.

    Prefix groups with up to ``max_group_size`` distinct contexts are extended within one task.
    Larger groups fall back to counting individual windows, distributed across all tasks.
    """
    workspace = index.work
    min_bytes = index.min_bytes
    depth = index.depth
    matched = workspace.store(index.matched_suffixes())
    contexts = workspace.store(
        matched.groupBy("prefix", "digest").agg(
            F.min(struct("doc", "start", "length", "lead")).alias("place"),
            (F.sum("copies") > 1).alias("repeated"),
        )
    )
    duplicate_keys = contexts.filter("repeated").select("prefix", "digest")
    full_matches = lookup_join(matched, duplicate_keys, ["prefix", "digest"], "inner")

    groups = contexts.groupBy("prefix").agg(
        count("*").alias("size"), F.min("repeated").alias("done")
    )
    groups = workspace.store(groups.filter("NOT done").drop("done"))
    n_contexts, largest_group_size = groups.agg(F.sum("size"), F.max("size")).first()
    spans = full_matches.selectExpr("doc", "start", "start + cover AS end")
    if not n_contexts:
        return spans
    candidates = lookup_join(contexts, groups, "prefix", "inner").select(
        "prefix", "size", "place.*"
    )
    shard_id = pmod("prefix", lit(math.ceil(n_contexts / _SHARD_CONTEXTS))).alias(
        "shard"
    )

    def extend_shard_matches(shard: pa.Table) -> pa.Table:
        return _extend_matches(shard, min_bytes, depth)

    small_groups = _fetch_contexts(
        candidates.filter(col("size") <= max_group_size), docs, workspace
    )
    small_groups = small_groups.select(shard_id, "doc", "start", "lead", "context")
    spans = spans.union(
        small_groups.groupBy("shard").applyInArrow(
            extend_shard_matches, "doc long, start long, end long"
        )
    )
    if largest_group_size > max_group_size:
        skewed_groups = _fetch_contexts(
            candidates.filter(col("size") > max_group_size), docs, workspace
        )
        spans = spans.union(
            _count_windows(workspace.store(skewed_groups), min_bytes, workspace)
        )
    return spans


def _as_bytes(docs: DataFrame) -> DataFrame:
    text = text_or_empty().cast("binary").alias("text")
    return docs.select(col("doc_id").cast("long"), document_key().alias("doc"), text)


def _fetch_contexts(
    locations: DataFrame, docs: DataFrame, workspace: Workspace
) -> DataFrame:
    """Fetch each location's ``context`` bytes, grouping by document to join each text only once."""
    location_list = collect_list(struct("prefix", "start", "lead", "length")).alias(
        "places"
    )
    contexts = transform(
        "places",
        lambda p: p.withField("context", substr("text", p["start"] + 1, p["length"])),
    )
    locations_by_doc = workspace.store(locations.groupBy("doc").agg(location_list))
    texts = _as_bytes(docs).join(
        broadcast_if_small(locations_by_doc.select("doc")), "doc", "left_semi"
    )
    return texts.join(locations_by_doc, "doc").select("doc", inline_outer(contexts))


def _count_windows(
    contexts: DataFrame, min_bytes: int, workspace: Workspace
) -> DataFrame:
    shifts = explode(sequence(lit(0), length("context") - min_bytes)).alias("shift")
    digest = unhex(sha1(substr("context", col("shift") + 1, lit(min_bytes))))
    windows = contexts.select("*", shifts).select(
        "doc", (col("start") + col("shift")).alias("start"), digest.alias("window")
    )
    duplicates = workspace.store(
        windows.groupBy("window").count().filter("count > 1").drop("count")
    )
    matches = lookup_join(windows, duplicates, "window", "inner")
    return matches.select("doc", "start", (col("start") + min_bytes).alias("end"))


def _sorted_with_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's lexicographic rank and the longest common prefix (LCP) array.

    The LCP array is indexed by rank and compares each row with its predecessor.
    """
    order = np.argsort(np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel())
    sorted_rows = rows[order]
    mismatches = sorted_rows[1:] != sorted_rows[:-1]
    lcp = np.where(mismatches.any(1), mismatches.argmax(1), rows.shape[1])
    return np.argsort(order), np.append(0, lcp)


def _extend_matches(shard: pa.Table, min_bytes: int, depth: int) -> pa.Table:
    """Return the span covered by each context's repeated windows, which always overlap.

    Contexts are sorted by suffix, and separately by the reversed bytes preceding the suffix. Two
    contexts share a window if their LCPs in the two orders cover its right and left parts.
    """
    data, offsets = arrays.flatten_bytes(shard["context"].combine_chunks())
    lead = shard["lead"].to_numpy()
    max_lead = min_bytes - depth
    suffix_lengths = np.diff(offsets) - lead
    columns = np.arange(-max_lead - 1, min_bytes)
    aligned = np.zeros((len(shard), len(columns)), np.uint8)
    aligned[(columns >= -lead[:, None]) & (columns < suffix_lengths[:, None])] = data
    left_rank, left_lcp = _sorted_with_lcp(aligned[:, max_lead::-1])
    right_rank, right_lcp = _sorted_with_lcp(aligned[:, max_lead + 1 :])

    def get_max_lcp(rank: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        return np.maximum(lcp, np.append(lcp[1:], 0))[rank]

    max_left = np.minimum(lead, get_max_lcp(left_rank, left_lcp))
    max_right = np.minimum(suffix_lengths, get_max_lcp(right_rank, right_lcp))
    left_extent, right_extent = np.zeros((2, len(shard)), np.int64)
    for left in range(max_lead + 1):
        right = min_bytes - left
        rows = np.flatnonzero((max_left >= left) & (max_right >= right))
        if len(rows) < 2:
            continue
        left_class = np.cumsum(left_lcp < left)[left_rank[rows]]
        right_class = np.cumsum(right_lcp < right)[right_rank[rows]]
        _, window_ids, counts = np.unique(
            left_class << 32 | right_class, return_inverse=True, return_counts=True
        )
        rows = rows[counts[window_ids] > 1]
        left_extent[rows], right_extent[rows] = left, np.maximum(
            right_extent[rows], right
        )
    suffix_pos = shard["start"].to_numpy() + lead
    return pa.table(
        {
            "doc": shard["doc"],
            "start": suffix_pos - left_extent,
            "end": suffix_pos + right_extent,
        }
    ).filter(right_extent > 0)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.text_chunks(batches, _CHUNK_BYTES):
        data, offsets = arrays.flatten_bytes(chunk["text"])
        doc_idx = np.repeat(
            np.arange(len(chunk)), chunk["spans"].value_lengths().fill_null(0)
        )
        # Leave a one-byte gap after each document so spans never merge across documents.
        shifts = offsets[:-1] + np.arange(len(chunk))
        starts, ends = (
            np.sort(a.to_numpy() + shifts[doc_idx])
            for a in chunk["spans"].flatten().flatten()
        )
        is_new_span = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
        doc_idx = doc_idx[is_new_span]
        starts = starts[is_new_span] - shifts[doc_idx]
        ends = ends[np.roll(is_new_span, -1)] - shifts[doc_idx]

        split_points = np.column_stack([starts, ends]) + offsets[doc_idx, None]
        retained_bytes = np.concatenate(np.split(data, split_points.ravel())[::2])
        n_removed = np.bincount(doc_idx, ends - starts, len(chunk)).astype(np.int64)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": arrays.to_list_array(
                    spans, np.bincount(doc_idx, minlength=len(chunk))
                ),
                "kept": arrays.to_binary_array(
                    retained_bytes,
                    arrays.lengths_to_offsets(np.diff(offsets) - n_removed),
                ),
            }
        )
