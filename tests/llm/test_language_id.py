"""Test the lattice against brute-force segmentation, and language ID on held-out documents."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import rows_by_doc_id, documents
from tickerloom.llm.language_id import fit_languages, filter_by_language_score
from tickerloom.llm.piece_lattice import PieceTrie, expected_counts, log_likelihoods
from tickerloom.llm.queries import predicted_languages, read_table

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aba",
    b"abab",
    b" a",
    "é".encode(),
]
WORDS = [" a", "b", "ababab", " abéba", "zzz", "bababa", "é"]
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


@pytest.fixture(scope="module")
def probabilities():
    return np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 3).T


def test_forward_pass_sums_over_all_segmentations(probabilities):
    actual = log_likelihoods(
        PieceTrie.of(PIECES), pa.array(WORDS), np.log(probabilities)
    )
    for word, log_probs in zip(WORDS, actual):
        expected = sum(
            probabilities[path].prod(0) for path in segmentations(word.encode())
        )
        assert log_probs == pytest.approx(np.log(expected))


def test_expected_counts_weight_segmentations_by_probability(probabilities):
    model = probabilities[:, 0]
    word_counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECES))
    for word, count in zip(WORDS, word_counts):
        paths = list(segmentations(word.encode()))
        for path in paths:
            np.add.at(
                expected,
                path,
                count * model[path].prod() / sum(model[p].prod() for p in paths),
            )
    actual = expected_counts(
        PieceTrie.of(PIECES), pa.array(WORDS), word_counts, np.log(model)
    )
    assert actual == pytest.approx(expected)


def test_long_word_does_not_underflow(probabilities):
    actual = log_likelihoods(
        PieceTrie.of(PIECES), pa.array(["z" * 5000]), np.log(probabilities)
    )
    assert actual[0, 0] == pytest.approx(5000 * math.log(probabilities[ord("z"), 0]))


def test_predicts_language_of_held_out_documents(spark, small_data):
    predictions_df = predicted_languages(spark, small_data).join(
        read_table(spark, small_data), "doc_id"
    )
    rows = predictions_df.filter("held_out").collect()
    assert len(rows) > 30 and sum(
        row.lang_pred == row.lang for row in rows
    ) >= 0.95 * len(rows)
    assert all(0.25 <= row.score <= 1 for row in rows)


def test_handles_edge_cases_and_scores_full_text(spark):
    english = "the house and the garden with their trees "
    german = "das haus und der garten mit bäumen "
    rows = [
        (1, english, "en"),
        (1, english, "en"),
        (2, german, "de"),
        (3, None, "fr"),
        (4, "", None),
        (5, "12 + 3!", "es"),
        (None, english.upper(), None),
        (6, english * 300 + german * 900, None),
    ]
    docs = documents(spark, rows, LABELLED_SCHEMA)
    models = fit_languages(docs)
    assert models.languages == ("de", "en")
    predictions = rows_by_doc_id(
        docs.select("doc_id", models.identify(col("text")).alias("found"))
    )
    languages = {doc_id: row.found.lang for doc_id, row in predictions.items()}
    assert languages == {
        1: "en",
        2: "de",
        3: "und",
        4: "und",
        5: "und",
        None: "en",
        6: "de",
    }
    filtered_df = filter_by_language_score(docs, models)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 5


def test_language_is_undetermined_without_labels(spark):
    docs = documents(spark, [(1, "some words", None)], LABELLED_SCHEMA)
    assert docs.select(fit_languages(docs).identify(col("text"))).first()[0] == (
        "und",
        0,
    )


def test_fits_and_scores_long_text_without_whitespace_in_full(spark):
    rows = [(1, "株式会社" * 200_000, "ja"), (2, "abcde" * 200_000, "en")]
    docs = documents(
        spark, [*rows, (3, "abcde" * 1000 + "株式会社" * 9000, None)], LABELLED_SCHEMA
    )
    predictions_df = docs.select(
        "doc_id", fit_languages(docs).identify(col("text"))["lang"]
    )
    assert dict(predictions_df.collect()) == {1: "ja", 2: "en", 3: "ja"}
