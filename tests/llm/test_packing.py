"""Test packing against a naive best-fit reference, and that packed ids decode to the input."""

from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from tests.llm.support import documents, sorted_tuples, random_text
from tickerloom.llm.packing import (
    SPLIT_PATTERN,
    PackingSettings,
    best_fit_decreasing,
    pack_documents,
    position_ids,
)
from tickerloom.llm.vocabulary import read_ranks

END_TOKEN_ID = 50256
SMALL_PACKING_SETTINGS = PackingSettings(row_tokens=60, shard_bytes=20_000)
TEXTS = [
    None,
    "",
    " \n\n ",
    "<|endoftext|>",
    "héllo 株式 😀\0",
    random_text(0, 5000),
    *(random_text(n, n % 25) for n in range(300)),
]


@pytest.mark.parametrize("seed, capacity", list(enumerate([1, 2, 7, 64, 100])))
def test_best_fit_free_space_matches_linear_scan(seed, capacity):
    sizes = np.random.default_rng(seed).integers(1, capacity + 1, 300)
    free_space = []
    for size in sorted(sizes, reverse=True):
        if max(free_space, default=0) < size:
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= size))
        ] -= size
    used_space = np.bincount(best_fit_decreasing(sizes, capacity), sizes)
    assert sorted(capacity - used_space) == sorted(free_space)


@pytest.fixture(scope="module")
def packed(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("packed"))
    return sorted(
        pack_documents(
            documents(spark, enumerate(TEXTS)), SMALL_PACKING_SETTINGS, output_dir
        ).collect()
    )


def test_texts_round_trip_and_only_oversized_documents_are_split(packed):
    segments = defaultdict(dict)
    for row in packed:
        ids = np.frombuffer(row.input_ids, "<u2")
        assert (
            len(ids) == 60
            and row.cu_seqlens[-1] == row.n_tokens
            and all(ids[row.n_tokens :] == END_TOKEN_ID)
        )
        for doc_id, offset, segment in zip(
            row.doc_ids, row.doc_offsets, np.split(ids, row.cu_seqlens[1:])
        ):
            segments[doc_id][offset] = segment.tolist()
    ranks = read_ranks(None, "byte_bpe_50k.tiktoken")
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for doc_id, text in enumerate(TEXTS):
        *ids, last_id = (
            token
            for _, segment in sorted(segments[doc_id].items())
            for token in segment
        )
        assert (encoding.decode(ids), last_id) == (text or "", END_TOKEN_ID)
        assert " " not in (text or "") or ids == encoding.encode_ordinary(text)
        assert sorted(segments[doc_id]) == list(range(0, len(ids) + 1, 60))
    assert sum(row.n_tokens for row in packed) > 0.95 * 60 * len(packed)


def test_shard_files_match_rows_and_position_ids_reset_per_segment(packed):
    stems = {row.file_stem for row in packed}
    assert len(stems) > 1
    for stem in stems:
        rows = [row for row in packed if row.file_stem == stem]
        assert [ids.tobytes() for ids in np.load(f"{stem}.input_ids.npy")] == [
            r.input_ids for r in rows
        ]
        assert np.load(f"{stem}.cu_seqlens.npy").tolist() == [
            n for row in rows for n in row.cu_seqlens
        ]
        for row, positions in zip(
            rows, position_ids(np.load(f"{stem}.position_resets.npy"), 60)
        ):
            expected = [
                pos for length in np.diff(row.cu_seqlens) for pos in range(length)
            ]
            assert positions[: row.n_tokens].tolist() == expected


def test_packing_is_independent_of_partitioning(spark, packed):
    repacked_df = pack_documents(
        documents(spark, list(enumerate(TEXTS))[::-1], partitions=5),
        SMALL_PACKING_SETTINGS,
    )
    assert [row[:-1] for row in sorted(repacked_df.collect())] == [
        row[:-1] for row in packed
    ]


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    rows = [(1, "the same text " * 5)] * 1000 + [(None, "no id")]
    assignments_df = pack_documents(
        documents(spark, rows), SMALL_PACKING_SETTINGS
    ).selectExpr("shard", "explode(doc_ids) AS id")
    assert sorted_tuples(assignments_df.groupBy("id").count().collect()) == [
        (1, 1000),
        (None, 1),
    ]
    assert (
        max(count for _, count in assignments_df.groupBy("shard").count().collect())
        < 350
    )


def test_long_character_runs_are_packed_without_truncation(spark):
    rows = [(1, "a" * 400_000), (2, "\t" * 1_100_000)]
    total_tokens = (
        pack_documents(documents(spark, rows)).agg({"n_tokens": "sum"}).first()[0]
    )
    # The vocabulary has a token for "aaaa" but none for two consecutive tabs.
    assert total_tokens == 100_000 + 1_100_000 + 2
