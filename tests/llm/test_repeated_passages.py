"""Test repeated passage removal against a brute-force count of all sliding byte windows."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.support import documents, sorted_tuples, random_text
from tickerloom.llm.queries import read_table, repeated_passage_removal
from tickerloom.llm.repeated_passages import remove_repeats, repeated_spans
from tickerloom.llm.staging import Workspace
from tickerloom.llm.suffix_index import SuffixIndex


def reference_remove_repeats(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        t[i : i + width] for _, t in texts for i in range(len(t) - width + 1)
    )
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, masked in zip(text, mask) if not masked
        )


def assert_matches_reference(result_df, rows, width):
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept))
        for r in result_df.collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(reference_remove_repeats(rows, width))


def test_removal_matches_reference_on_sample_documents(spark, small_data):
    passage = random_text(0, 200)
    boundary_cases = [
        passage[:400],
        f"<{passage[:400]}>",
        passage[500:899] + "!",
        passage[500:899] + "?",
    ]
    rows = [
        *read_table(spark, small_data).select("doc_id", "text").collect(),
        *enumerate(boundary_cases, 900),
    ]
    rows += [
        (997, random_text(1, 30_000) + " " + random_text(1, 100)),
        (998, "ab" * 150_000),
    ]
    rows += [(1000, random_text(2, 30_000)), (1001, random_text(2, 29_000))]
    assert_matches_reference(remove_repeats(documents(spark, rows)), rows, 400)


@pytest.mark.parametrize(
    "batches, max_group, scale", [(4, 20_000, None), (1, 3, "at_scale")]
)
def test_removal_matches_reference_on_edge_cases_and_periodic_texts(
    spark, request, batches, max_group, scale
):
    if scale:
        request.getfixturevalue(scale)
    rng = random.Random(1)
    shared_passage = random_text(2, 12)
    texts = [
        *(
            "".join(rng.choices("ab\0", [8, 3, 1], k=rng.randrange(200)))
            for _ in range(60)
        ),
        *(
            f"{random_text(n, n % 5, 3)}{shared_passage[n % 7 :]}{random_text(-n, n % 4, 3)}"
            for n in range(100, 200)
        ),
        *[
            None,
            "",
            "z" * 23,
            "y" * 24,
            "x" * 25,
            "né " * 300,
            "0123456789AB",
            "CDEFGHIJKLMN",
        ],
        *["0123456789ABCDEFGHIJKLMN", "é" + "ü€" * 5 + "1", "©" + "ü€" * 5 + "2"],
    ]
    rows = [
        *enumerate(texts),
        (500, random_text(3, 20)),
        (500, random_text(3, 20)),
        (None, shared_passage),
        (None, random_text(4, 9)),
    ]
    assert_matches_reference(
        remove_repeats(documents(spark, rows), 24, batches, max_group), rows, 24
    )


def test_index_levels_follow_binary_counter_and_saved_index_supports_appends(
    spark, tmp_path
):
    rows = [
        (0, random_text(0, 40)),
        (1, random_text(1, 40)),
        (2, random_text(2, 40)),
        (3, "-" + random_text(0, 40)),
    ]
    with Workspace(spark) as workspace:
        index, level_history = SuffixIndex(workspace, 50), []
        for row in rows[:3]:
            index.add(documents(spark, [row]))
            level_history.append(sorted(index.levels))
        assert level_history == [[1], [2], [1, 2]]
        index.save(str(tmp_path))
    with Workspace(spark) as workspace:
        index = SuffixIndex.open(workspace, str(tmp_path))
        index.add(documents(spark, rows[3:]))
        suffixes_df = index.levels[4].selectExpr(
            "_metadata.file_name", "_metadata.row_index", "*"
        )
        suffix_rows = sorted(suffixes_df.collect())
        assert [row.prefix for row in suffix_rows] == sorted(
            row.prefix for row in suffix_rows
        )
        assert all(
            rows[r.doc][1].encode().startswith(r.prefix, r.start + r.lead)
            for r in suffix_rows
        )
        assert {
            span.doc for span in repeated_spans(index, documents(spark, rows)).collect()
        } == {0, 3}
    assert (tmp_path / "level-2").exists()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, []), batches=1).collect() == []


def test_report_returns_input_lengths_and_thresholds_on_bytes_not_words(
    spark, tmp_path
):
    many_words = " ".join(f"w{n:03}" for n in range(80))
    few_words = " ".join(f"é{n:037}" for n in range(10)) + "."
    assert [len(passage.encode()) for passage in (many_words, few_words)] == [399, 400]
    texts = [
        f"<{many_words}>",
        f"[{many_words}]",
        f"<{few_words}>",
        f"[{few_words}]",
        None,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = repeated_passage_removal(spark, str(tmp_path))
    actual = report_df.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ).collect()
    assert sorted_tuples(actual) == [
        (0, 401, 0, 0, sha256(texts[0].encode()).hexdigest()),
        (1, 401, 0, 0, sha256(texts[1].encode()).hexdigest()),
        (2, 402, 400, 1, sha256(b"<>").hexdigest()),
        (3, 402, 400, 1, sha256(b"[]").hexdigest()),
        (4, 0, 0, 0, sha256(b"").hexdigest()),
    ]
