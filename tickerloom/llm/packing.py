"""Pack documents into fixed-length rows of token ids using best-fit-decreasing bin packing.

A document is split only if it is longer than a row, and no tokens are dropped. Segments are
assigned to shards by a seeded hash, which also shuffles the corpus. One task packs each shard.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
import tiktoken
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from tickerloom.llm import arrays
from tickerloom.llm.corpus import text_or_empty
from tickerloom.llm.vocabulary import read_ranks

_DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenisation pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CHUNK_BYTES = 1024 * 1024
# BPE merging is quadratic in the length of an unbroken run, so texts are encoded in slices.
_TEXT_SLICE_CHARS = 4096
_UP_TO_LAST_WORD_END = re.compile(r".*\S(?=[ \n])", re.DOTALL)
_SEGMENTS_SCHEMA = "shard long, lot long, doc_id long, offset long, ids binary"
_PACKED_ROWS_SCHEMA = (
    "shard long, row int, n_tokens int, doc_ids array<long>, doc_offsets array<long>, "
    "cu_seqlens array<int>, position_resets binary, input_ids binary, file_stem string"
)


@dataclass(frozen=True)
class PackingSettings:
    """Tokenisation and sequence packing settings.

    Each row holds ``row_tokens`` token ids, and each shard covers about ``shard_bytes`` of text.
    ``vocabulary_path`` is a ``.tiktoken`` rank file. The id after its highest rank is both the
    end-of-document and the padding token. Ids are little-endian uint16, or uint32 if needed.
    """

    row_tokens: int = 2048
    shard_bytes: int = 8 * 1024 * 1024
    vocabulary_path: str | None = None
    split_pattern: str = SPLIT_PATTERN
    seed: int = 0


class _FreeSpaceTree:
    """A max segment tree that indexes open rows by their remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, free_space: int) -> None:
        self._rows[free_space].append(row)
        self._refresh(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit ``(row, free_space)`` for ``size``, or return None if no row fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        self._refresh(free_space)
        return row, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_space = free_space if self._rows[free_space] else 0
        while node and self._largest[node] != max_space:
            self._largest[node] = max_space
            node, max_space = node // 2, max(max_space, self._largest[node ^ 1])


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's row index, placing items largest first into the best-fitting row."""
    tree = _FreeSpaceTree(capacity)
    rows = np.empty(len(sizes), np.int64)
    n_rows = 0
    largest_first = np.argsort(-sizes, kind="stable")
    for item, size in zip(largest_first.tolist(), sizes[largest_first].tolist()):
        row, free_space = tree.take_tightest(size) or (n_rows, capacity)
        n_rows += row == n_rows
        rows[item] = row
        tree.add(row, free_space - size)
    return rows


def pack_documents(
    docs: DataFrame,
    packing: PackingSettings = PackingSettings(),
    folder: str | None = None,
) -> DataFrame:
    """Tokenise and pack documents without truncation. Returns one row per packed sequence:

    ``shard``, ``row``
        The shard id and the row index within that shard.
    ``input_ids``, ``n_tokens``
        The token ids as bytes, and the number of non-padding tokens.
    ``cu_seqlens``
        Cumulative segment lengths, starting at 0.
    ``position_resets``
        One bit per token, in ``numpy.packbits`` order, set at segment starts where positions reset.
    ``doc_ids``, ``doc_offsets``
        Each segment's document id and starting token offset within that document.
    ``file_stem``
        If ``folder`` is set, each shard also writes ``<file_stem>.input_ids.npy``,
        ``.position_resets.npy`` and ``.cu_seqlens.npy`` there: two matrices and the concatenated
        per-row lists. Each file is written atomically and named by content hash, so retries are
        idempotent. The folder must be a path or URI that PyArrow can write to on every executor.

    A null or empty text yields only the end token. Special-token strings are encoded as plain text.
    Duplicate rows are each packed once: duplicates within an input partition are placed
    independently, while duplicates across partitions may share a shard. Otherwise the output does
    not depend on partitioning.
    """
    ranks = read_ranks(packing.vocabulary_path, _DEFAULT_VOCABULARY)
    end_token_id = max(ranks.values()) + 1
    end_token = np.array([end_token_id], "<u2" if end_token_id < 2**16 else "<u4")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    text_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    shards = math.ceil(text_bytes / packing.shard_bytes)
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    tokenize = partial(_tokenize_segments, vocabulary, end_token, packing, shards)

    def pack(segments: pa.Table) -> pa.Table:
        return _pack_shard(segments, end_token, packing.row_tokens, folder)

    hashed = texts.withColumn("lot", xxhash64(lit(packing.seed), "doc_id", "text"))
    return (
        hashed.mapInArrow(tokenize, _SEGMENTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(pack, _PACKED_ROWS_SCHEMA)
    )


def position_ids(position_resets: np.ndarray, row_tokens: int) -> np.ndarray:
    """Decode reset bits into per-segment position ids. Positions keep increasing over padding."""
    indices = np.arange(row_tokens)
    resets = np.unpackbits(position_resets, axis=-1, count=row_tokens)
    return indices - np.maximum.accumulate(resets * indices, axis=-1)


def _split_at_word_boundaries(text: str) -> Iterator[str]:
    """Slice text at word ends to preserve tokenisation. Only oversized runs are split mid-word."""
    start = 0
    while len(text) - start > _TEXT_SLICE_CHARS:
        match = _UP_TO_LAST_WORD_END.match(text, start, start + _TEXT_SLICE_CHARS)
        end = match.end() if match else start + _TEXT_SLICE_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


def _tokenize_segments(
    vocabulary: Broadcast,
    end_token: np.ndarray,
    packing: PackingSettings,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoding = tiktoken.Encoding(
        "packing",
        pat_str=packing.split_pattern,
        mergeable_ranks=vocabulary.value,
        special_tokens={},
    )
    encode = partial(encoding.encode_to_numpy, disallowed_special=())
    seen_counts: Counter[int] = Counter()
    for chunk in arrays.text_chunks(batches, _CHUNK_BYTES):
        doc_tokens, occurrences = [], []
        for text, doc_hash in zip(chunk["text"].to_pylist(), chunk["lot"].to_pylist()):
            encoded = [*map(encode, _split_at_word_boundaries(text)), end_token]
            doc_tokens.append(np.concatenate(encoded, dtype=end_token.dtype))
            occurrences.append(seen_counts[doc_hash])
            seen_counts[doc_hash] += 1
        lengths = np.array(list(map(len, doc_tokens)))
        segment_counts = -(-lengths // packing.row_tokens)
        doc_indices = np.repeat(np.arange(len(chunk)), segment_counts)
        offsets = arrays.positions_within_runs(segment_counts) * packing.row_tokens
        hashes = arrays.extend_hash(
            chunk["lot"].to_numpy().view(np.uint64), np.uint64(occurrences)
        )
        hashes = (
            arrays.extend_hash(hashes[doc_indices], offsets.view(np.uint64)) >> 1
        ).view(np.int64)
        sizes = np.minimum(lengths[doc_indices] - offsets, packing.row_tokens)
        yield pa.record_batch(
            {
                "shard": hashes % shards,
                "lot": hashes,
                "doc_id": chunk["doc_id"].take(doc_indices),
                "offset": offsets,
                "ids": arrays.to_binary_array(
                    np.concatenate(doc_tokens), arrays.lengths_to_offsets(sizes)
                ),
            }
        )


def _pack_shard(
    segments: pa.Table, end_token: np.ndarray, row_tokens: int, folder: str | None
) -> pa.Table:
    def flatten_token_ids(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.flatten_bytes(table["ids"].combine_chunks())
        return data.view(end_token.dtype), offsets // end_token.itemsize

    segments = segments.sort_by("lot")
    rows = best_fit_decreasing(np.diff(flatten_token_ids(segments)[1]), row_tokens)
    sort_order = np.argsort(rows, kind="stable")
    segments, rows, n_segments = (
        segments.take(sort_order),
        rows[sort_order],
        np.bincount(rows),
    )
    token_ids, offsets = flatten_token_ids(segments)
    row_bounds = arrays.lengths_to_offsets(n_segments)
    n_tokens = np.diff(offsets[row_bounds])
    row_starts = offsets[row_bounds][rows]

    input_ids = np.full((len(n_segments), row_tokens), end_token[0])
    input_ids[np.arange(row_tokens) < n_tokens[:, None]] = token_ids
    is_segment_start = np.zeros(input_ids.shape, bool)
    is_segment_start[rows, offsets[:-1] - row_starts] = True
    resets = np.packbits(is_segment_start, axis=1)
    cu_seqlens = np.insert(offsets[1:] - row_starts, row_bounds[:-1], 0).astype(
        np.int32
    )

    shard, stem = segments["shard"][0], None
    if folder:
        tensors = {
            "input_ids": input_ids,
            "position_resets": resets,
            "cu_seqlens": cu_seqlens,
        }
        stem = _write_tensors(folder, shard.as_py(), tensors)
    row_indices = np.arange(len(input_ids) + 1)
    return pa.table(
        {
            "shard": pa.repeat(shard, len(input_ids)),
            "row": row_indices[:-1].astype(np.int32),
            "n_tokens": n_tokens.astype(np.int32),
            "doc_ids": arrays.to_list_array(
                segments["doc_id"].combine_chunks(), n_segments
            ),
            "doc_offsets": arrays.to_list_array(
                segments["offset"].combine_chunks(), n_segments
            ),
            "cu_seqlens": arrays.to_list_array(cu_seqlens, n_segments + 1),
            "position_resets": arrays.to_binary_array(
                resets, row_indices * resets.shape[1]
            ),
            "input_ids": arrays.to_binary_array(input_ids, row_indices * row_tokens),
            "file_stem": pa.repeat(pa.scalar(stem, pa.string()), len(input_ids)),
        }
    )


def _write_tensors(folder: str, shard: int, tensors: Mapping[str, np.ndarray]) -> str:
    """Save each array as ``<stem>.<name>.npy`` and return the stem."""
    content_hash = xxhash.xxh3_64()
    for tensor in tensors.values():
        content_hash.update(tensor)
    basename = f"shard-{shard:06d}-{content_hash.hexdigest()}"
    filesystem, path = pyarrow.fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    for tensor_name, tensor in tensors.items():
        temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as stream:
            np.save(stream, tensor)
        filesystem.move(temp_path, f"{path}/{basename}.{tensor_name}.npy")
    return f"{folder}/{basename}"
