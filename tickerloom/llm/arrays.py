"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: flat ``codes`` into ``distinct``, and each text's word count."""

    codes: np.ndarray
    distinct: pa.Array
    lengths: np.ndarray


def cuts(sizes: np.ndarray, max_size: int, max_rows: int) -> Iterator[slice]:
    """Yield consecutive slices within both limits. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop_by_size = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries to bound the memory needed to process their ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in cuts(sizes, max_bytes, max_rows):
            yield batch[row_slice]
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    non_empty = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    return EncodedWords(
        codes[non_empty],
        words.dictionary,
        np.diff(lengths_to_offsets(non_empty)[offsets]),
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split the raw bytes of ``values`` into rows. ``offsets`` are in elements, not bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Like :func:`lengths_to_offsets`, for runs of rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection that decorrelates nearby inputs."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def extend_hash(prefix_hash: np.ndarray, item_hash: np.ndarray) -> np.ndarray:
    """Hash a sequence by combining the hashes of its prefix and its last item."""
    return mix64(prefix_hash * GOLDEN_RATIO_64 + item_hash)
