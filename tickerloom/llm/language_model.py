"""Score documents with an unpruned n-gram model trained on the same corpus.

The model grows with the corpus, so it is never collected or broadcast. Texts are tokenized once,
into blocks of a few megabytes. For each order, every block's distinct n-grams and training counts
are hash-partitioned into shards and summed, and the totals are shuffled back to the blocks. Each
block then compiles and traverses the part of the backoff automaton reachable from its texts.

An n-gram is shuffled once per block regardless of its frequency, which avoids skewed shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from tickerloom.llm import arrays
from tickerloom.llm.backoff_automaton import END_TOKEN, Automaton, Smoothing, ngram_keys
from tickerloom.llm.corpus import text_or_empty
from tickerloom.llm.staging import Workspace, checkpoint_table

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, lengths array<long>, "
    "n_tokens long, train_tokens long, words binary, codes binary"
)
_PARTIAL_COUNTS_SCHEMA = "shard long, block long, keys binary, counts binary"
_TOTAL_COUNTS_SCHEMA = "shard long, block long, n int, n_distinct long, counts binary"
_SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    train_on: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Count n-grams in the rows where ``train_on`` is true, and score every row.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token, so a
    null or empty text has one token. N-grams are identified by 64-bit hashes. Duplicate rows are
    counted and scored once per occurrence. Task memory scales with ``block_bytes``, or with the
    longest text if that is larger; results do not depend on ``block_bytes``.

    Returns ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` and ``score`` (log10 probabilities under add-half unigrams and under the full
    model), and the corpus's ``train_tokens``. With no training data, both scores are 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    is_train = coalesce(train_on, lit(False)).alias("trains")
    texts = docs.select(
        col("doc_id").cast("long"), is_train, text_or_empty().alias("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        blocks = texts.mapInArrow(partial(_tokenize, block_bytes), _BLOCKS_SCHEMA)
        blocks = workspace.store(
            blocks.withColumn("block", monotonically_increasing_id())
        )
        n_tokens, train_tokens = _sum_columns(blocks, "n_tokens", "train_tokens")
        n_shards = max(math.ceil(4 * n_tokens / block_bytes), 1)
        # The highest order has the largest shuffle, so run it first, while disk usage is lowest.
        totals = [
            workspace.store(_count_ngrams(blocks, n, n_shards))
            for n in range(order, 0, -1)
        ]
        (vocab_size,) = _sum_columns(totals[-1], "n_distinct")
        unigram_mass = train_tokens + 0.5 * (vocab_size + 1)

        def score(block: pa.Table, ngram_counts: pa.Table) -> pa.Table:
            return _score_block(block, ngram_counts, order, unigram_mass, smoothing)

        counts_by_block = reduce(DataFrame.unionByName, totals).groupBy("block")
        scores = checkpoint_table(
            blocks.groupBy("block")
            .cogroup(counts_by_block)
            .applyInArrow(score, _SCORES_SCHEMA)
        )
    return scores.withColumn("train_tokens", lit(train_tokens).cast("long"))


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _count_dtype(n: int) -> type:
    """Use float64 for unigram counts, which are reported and must be exact; otherwise float32."""
    return np.float64 if n == 1 else np.float32


def _tokenize(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.text_chunks(batches, block_bytes):
        words = arrays.split_words(pc.ascii_lower(chunk["text"]))
        codes = np.insert(words.codes, np.cumsum(words.lengths), len(words.distinct))
        # Split the codes into byte planes, which compress far better than whole integers.
        planes = codes.astype("<u4").view(np.uint8).reshape(-1, 4).T
        lengths = words.lengths + 1
        is_train = chunk["trains"].to_numpy(zero_copy_only=False)
        list_lengths = np.array([len(chunk)])
        yield pa.record_batch(
            {
                "doc_ids": arrays.to_list_array(chunk["doc_id"], list_lengths),
                "trains": arrays.to_list_array(is_train, list_lengths),
                "lengths": arrays.to_list_array(lengths, list_lengths),
                "n_tokens": [lengths.sum()],
                "train_tokens": [lengths[is_train].sum()],
                "words": [
                    np.append(arrays.hash_strings(words.distinct), END_TOKEN).tobytes()
                ],
                "codes": [zstandard.compress(planes.tobytes(), 1)],
            }
        )


def _decode_token_hashes(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(block["codes"][0].as_py()), np.uint8)
    codes = planes.reshape(4, -1).T.copy().view("<u4").ravel()
    return np.frombuffer(block["words"][0].as_py(), np.uint64)[codes]


def _count_ngrams(blocks: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Return corpus counts of each block's distinct n-grams, in key order when sorted by shard."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            *_, (hashes, is_valid) = ngram_keys(_decode_token_hashes(block), n)
            is_train = block["trains"][0].values.to_numpy(zero_copy_only=False)
            train_mask = np.repeat(is_train, block["lengths"][0].values.to_numpy())[
                is_valid
            ]
            keys, inverse = np.unique(hashes[is_valid], return_inverse=True)
            counts = np.bincount(inverse[train_mask], minlength=len(keys)).astype(
                _count_dtype(n)
            )
            shard = (((keys >> 32) * n_shards) >> 32).astype(np.int64)
            offsets = arrays.run_offsets(shard)
            yield pa.record_batch(
                {
                    "shard": shard[offsets[:-1]],
                    "block": pa.repeat(block["block"][0], len(offsets) - 1),
                    "keys": arrays.to_binary_array(keys, offsets),
                    "counts": arrays.to_binary_array(counts, offsets),
                }
            )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        keys, offsets = arrays.flatten_bytes(partial_counts["keys"].combine_chunks())
        counts, _ = arrays.flatten_bytes(partial_counts["counts"].combine_chunks())
        _, inverse = np.unique(keys.view(np.uint64), return_inverse=True)
        totals = np.bincount(inverse, counts.view(_count_dtype(n))).astype(
            _count_dtype(n)
        )
        n_distinct = np.zeros(len(partial_counts), np.int64)
        n_distinct[0] = np.count_nonzero(totals)
        return pa.table(
            {
                "shard": partial_counts["shard"],
                "block": partial_counts["block"],
                "n": np.full(len(partial_counts), n, np.int32),
                "n_distinct": n_distinct,
                "counts": arrays.to_binary_array(totals[inverse], offsets // 8),
            }
        )

    projected = blocks.select("block", "trains", "lengths", "words", "codes")
    return (
        projected.mapInArrow(count_per_block, _PARTIAL_COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_counts, _TOTAL_COUNTS_SCHEMA)
    )


def _score_block(
    block: pa.Table,
    ngram_counts: pa.Table,
    order: int,
    unigram_mass: float,
    smoothing: Smoothing,
) -> pa.Table:
    def get_counts(n: int) -> np.ndarray:
        parts = (
            ngram_counts.filter(pc.field("n") == n)
            .sort_by("shard")["counts"]
            .combine_chunks()
        )
        return arrays.flatten_bytes(parts)[0].view(_count_dtype(n))

    tokens = _decode_token_hashes(block)
    counts = [get_counts(n) for n in range(1, order + 1)]
    unigram_probs = (counts[0] + 0.5) / unigram_mass
    log_probs = Automaton.compile(tokens, counts, unigram_probs, smoothing).traverse(
        tokens
    )
    _, word_ids = np.unique(tokens, return_inverse=True)
    lengths = block["lengths"][0].values.to_numpy()
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "trained": block["trains"][0].values,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(
                (counts[0] > 0)[word_ids], starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(np.log10(unigram_probs)[word_ids], starts),
            "score": np.add.reduceat(log_probs, starts),
        }
    )
