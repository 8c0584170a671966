"""An incremental index of sparse suffix arrays, maintained with the logarithmic method.

Each batch of documents gets a suffix array, which is merge-joined against the existing arrays to
find suffixes with a long common prefix. Arrays covering the same number of batches are then
merged, like carries in a binary counter. After n batches there are at most log2(n) + 1 arrays,
and each suffix has been rewritten at most log2(n) times.

The arrays are sparse but miss no matches. Each window of ``min_bytes`` selects one suffix, its
minimizer, based only on its content, so identical windows select the same one. Adjacent windows
usually share a minimizer, and their union is that suffix's *context*. Each array is a table of
the sampled suffixes, globally sorted by their first ``depth`` bytes:

``prefix``
    The first ``depth`` bytes of the suffix.
``doc``, ``start``, ``length``, ``lead``
    The location of the context, and the offset of the suffix within it.
``digest``
    A hash of the context.
``copies``, ``cover``
    Periodic text produces consecutive identical contexts, which are run-length encoded. One row
    represents ``copies`` contexts, spanning ``cover`` bytes from ``start``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tickerloom.llm import arrays
from tickerloom.llm.corpus import keyed_texts
from tickerloom.llm.staging import Workspace, write_table
from tickerloom.operators.joins import lookup_join
from tickerloom.session import create_local_df

_SUFFIXES_SCHEMA = (
    "prefix binary, digest long, doc long, start long, length long, lead long, "
    "copies long, cover long"
)
_SLICE_BYTES = 128 * 1024
_CHUNK_BYTES = 4 * 1024 * 1024


@dataclass
class SuffixIndex:
    """Suffix arrays keyed by batch count, plus the hashes of prefixes seen more than once."""

    work: Workspace
    min_bytes: int = 400
    levels: dict[int, DataFrame] = field(default_factory=dict)
    shared: list[DataFrame] = field(default_factory=list)

    def __post_init__(self) -> None:
        if self.min_bytes < 8:
            raise ValueError("min_bytes must be at least 8")

    @property
    def depth(self) -> int:
        """The number of leading bytes of a suffix used as its sort key."""
        return min(max(self.min_bytes // 2, 8), 64)

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record prefixes that repeat within it or occur in earlier batches."""
        sampler = partial(_sample_suffixes, self.min_bytes, self.depth)
        suffixes = self.work.store(
            keyed_texts(docs).mapInArrow(sampler, _SUFFIXES_SCHEMA)
        )
        suffix_array = self._merged([suffixes])
        self.shared.append(self.work.store(self._merge_scan(suffix_array)))
        n_batches, to_merge = 1, [suffix_array]
        while n_batches in self.levels:
            to_merge.append(self.levels.pop(n_batches))
            n_batches *= 2
        self.levels[n_batches] = (
            self._merged(to_merge) if n_batches > 1 else suffix_array
        )

    def matched_suffixes(self) -> DataFrame:
        """Return all indexed suffixes with a repeated prefix, replacing ``prefix`` with its hash."""
        prefixes = self.work.store(reduce(DataFrame.union, self.shared).distinct())
        suffixes = reduce(DataFrame.union, self.levels.values())
        hashed = suffixes.withColumn("prefix", xxhash64("prefix"))
        return lookup_join(hashed, prefixes, "prefix", "inner")

    def save(self, folder: str) -> None:
        """Write the index to a new folder for a later run to extend. Requires at least one batch."""
        for n_batches, suffix_array in self.levels.items():
            write_table(suffix_array, f"{folder}/level-{n_batches}")
        write_table(reduce(DataFrame.union, self.shared).distinct(), f"{folder}/shared")
        layout = [(self.min_bytes, list(self.levels))]
        write_table(
            create_local_df(
                self.work.spark, layout, "min_bytes int, levels array<long>"
            ),
            f"{folder}/layout",
        )

    @classmethod
    def open(cls, workspace: Workspace, folder: str) -> SuffixIndex:
        """Load an index written by :meth:`save`. The source folder is never modified."""
        read_parquet = workspace.spark.read.parquet
        min_bytes, batch_counts = read_parquet(f"{folder}/layout").first()
        levels = {n: read_parquet(f"{folder}/level-{n}") for n in batch_counts}
        return cls(workspace, min_bytes, levels, [read_parquet(f"{folder}/shared")])

    def _merged(self, tables: list[DataFrame]) -> DataFrame:
        # Include the document in the sort key so a skewed prefix is spread across many files.
        merged = self.work.store(
            reduce(DataFrame.union, tables).orderBy("prefix", "doc", "start")
        )
        self.work.discard(*tables)
        return merged

    def _merge_scan(self, suffix_array: DataFrame) -> DataFrame:
        """Return hashes of the prefixes that repeat in a new array or also occur in any level."""
        prefixes = suffix_array.groupBy("prefix").agg(F.sum("copies").alias("copies"))
        for level in self.levels.values():
            level_counts = (
                level.groupBy("prefix")
                .agg(F.sum("copies").alias("known"))
                .hint("merge")
            )
            prefixes = prefixes.join(level_counts, "prefix", "left")
            prefixes = prefixes.selectExpr(
                "prefix", "copies + coalesce(known, 0) AS copies"
            )
        return prefixes.filter("copies > 1").select(xxhash64("prefix").alias("prefix"))


def _sample_suffixes(
    min_bytes: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample suffixes from concatenated texts in slices, to bound memory for any text length."""
    for chunk in arrays.text_chunks(batches, _CHUNK_BYTES):
        data, offsets = arrays.flatten_bytes(chunk["text"])
        results = []
        for start in range(0, len(data) - min_bytes + 1, _SLICE_BYTES):
            data_slice = data[start : start + _SLICE_BYTES + min_bytes - 1]
            results.append(
                _suffix_rows(
                    data_slice, offsets - start, chunk["doc"], min_bytes, depth
                )
            )
        if results:
            yield pa.concat_batches(results)


def _suffix_rows(
    data: np.ndarray, offsets: np.ndarray, docs: pa.Array, min_bytes: int, depth: int
) -> pa.RecordBatch:
    """Build index rows for the minimizers in ``data``; ``offsets`` marks document boundaries."""
    windows, suffixes = _select_minimizers(data, min_bytes, depth)
    doc_idx = np.searchsorted(offsets, suffixes, "right") - 1
    # Exclude windows that cross a document boundary.
    starts = np.maximum(windows[:-1], offsets[doc_idx])
    ends = np.minimum(windows[1:] - 1 + min_bytes, offsets[doc_idx + 1])
    is_valid = ends - starts >= min_bytes
    doc_idx, suffixes, starts, ends = (
        a[is_valid] for a in (doc_idx, suffixes, starts, ends)
    )

    contexts = map(
        memoryview(data).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, contexts), np.uint64, len(starts)
    )
    runs = arrays.run_offsets(digests, doc_idx)
    first, last = runs[:-1], runs[1:] - 1
    prefixes = sliding_window_view(data, depth)[suffixes[first]]
    return pa.record_batch(
        {
            "prefix": arrays.to_binary_array(prefixes, depth * np.arange(len(runs))),
            "digest": digests[first].view(np.int64),
            "doc": docs.take(doc_idx[first]),
            "start": (starts - offsets[doc_idx])[first],
            "length": (ends - starts)[first],
            "lead": (suffixes - starts)[first],
            "copies": np.diff(runs),
            "cover": ends[last] - starts[first],
        }
    )


def _select_minimizers(
    data: np.ndarray, min_bytes: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the run offsets of windows that share a minimizer, and each minimizer's position.

    Among a window's suffixes of at least ``depth`` bytes, the minimizer is the one whose first
    eight bytes have the smallest hash. Ties go to the leftmost suffix.
    """
    ngrams = np.ndarray(len(data) - depth + 1, "<u8", data, strides=1)
    minima = (ngrams * arrays.GOLDEN_RATIO_64 >> 32 << 32) | np.arange(
        len(ngrams), dtype=np.uint64
    )
    n_candidates, width = min_bytes - depth + 1, 1
    while width < n_candidates:
        shift = min(width, n_candidates - width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        width = width + shift
    windows = arrays.run_offsets(minima)
    return windows, (minima[windows[:-1]] & 0xFFFFFFFF).view(np.int64)
