"""Test language model scores against a recursive reference built from raw n-gram counts."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.support import rows_by_doc_id, documents, random_text
from tickerloom.llm.backoff_automaton import Smoothing
from tickerloom.llm.language_model import score_documents
from tickerloom.llm.queries import language_model_scores

END_TOKEN = None


def tokens_of(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    return [
        END_TOKEN,
        *(re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in words),
        END_TOKEN,
    ]


def build_reference_scorer(texts, order):
    counts = Counter()
    for tokens in map(tokens_of, texts):
        for end in range(2, len(tokens) + 1):
            counts.update(
                tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)
            )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (
                sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
            )
        prior = Smoothing().prior(counts[ngram[:-1]])
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior
        )

    def score(text, n):
        tokens = tokens_of(text)
        ngrams = (
            tuple(tokens[max(end - n, 0) : end]) for end in range(2, len(tokens) + 1)
        )
        return sum(math.log10(probability(ngram)) for ngram in ngrams)

    return score, counts


@pytest.mark.parametrize("order, block_bytes", [(1, 2**22), (3, 900), (4, 2**22)])
def test_scores_match_reference_regardless_of_block_size(spark, order, block_bytes):
    edge_cases = [
        None,
        "",
        " \t\n",
        "W1",
        "É é\xa0x </s>\vw2\fW3\r",
        "w1 " * 700,
        random_text(0, 3000, 12),
    ]
    texts = (
        edge_cases + edge_cases + [random_text(seed, seed, 12) for seed in range(40)]
    )
    rows = [*enumerate(texts), (None, "w1 unseen w2"), (4, texts[4])]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    score, counts = build_reference_scorer(train_texts, order)

    train_filter = col("doc_id") % 3 > 0
    scored_rows = score_documents(
        documents(spark, rows), train_filter, order, block_bytes=block_bytes
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        text = dict(rows)[row.doc_id]
        tokens = tokens_of(text)[1:]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(counts[t,] > 0 for t in tokens),
        )
        assert row.train_tokens == sum(len(tokens_of(text)) - 1 for text in train_texts)
        assert (row.base_score, row.score) == pytest.approx(
            (score(text, 1), score(text, order))
        )


def test_text_probabilities_sum_to_nearly_one_for_single_word_vocabulary(spark):
    train_rows = [(-1, "a " * (i % 3)) for i in range(3000)]
    eval_rows = [(length, "a " * length) for length in range(40)]
    scores_df = score_documents(
        documents(spark, train_rows + eval_rows), col("doc_id") < 0
    )
    total = scores_df.filter("NOT trained").agg(F.sum(F.pow(10, "score"))).first()[0]
    assert 0.999 < total <= 1


def test_handles_empty_training_set_and_empty_input(spark):
    docs = documents(spark, [(1, "some words")])
    row = rows_by_doc_id(score_documents(docs, lit(False)))[1]
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert score_documents(docs.filter("false"), lit(True)).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_data):
    scores_df = language_model_scores(spark, medium_data)
    model_score, base_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < model_score < 0
