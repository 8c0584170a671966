"""Language identification using unigram models over a fixed, public subword vocabulary.

Each language has its own probability for every subword piece, fitted by expectation-maximization
(EM). A text's likelihood is the sum over all its segmentations. Texts are lowercased and split
into words, each prefixed with a space. No piece spans two words, so the sum factorizes over words
and a task runs the forward algorithm once per distinct word in a chunk. A run of more than 256
non-whitespace characters is split into several words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm import arrays
from tickerloom.llm.corpus import text_or_empty
from tickerloom.llm.piece_lattice import PieceTrie, expected_counts, log_likelihoods
from tickerloom.llm.staging import Workspace
from tickerloom.llm.vocabulary import read_ranks
from tickerloom.session import create_local_df

UNDETERMINED = "und"
_DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
_LETTER_PATTERN = r"\p{L}"
_WORD_CHARS = 256
_CHUNK_BYTES = 2 * 1024 * 1024
# Interpolation weights for the pooled (all-language) and uniform distributions.
# They give a piece unseen in training the same probability in every language.
_POOLED, _UNIFORM = 0.01, 0.001


@dataclass(frozen=True)
class LanguageModels:
    """The ``log_probs`` of pieces (rows) in ``languages`` (columns), and the language priors."""

    languages: tuple[str, ...]
    trie: PieceTrie
    log_probs: np.ndarray
    log_priors: np.ndarray

    def identify(self, text: Column) -> Column:
        """Return a struct of the most likely ``lang`` and its posterior probability, ``score``.

        Ties are broken by language name. Returns ``und`` with score 0 if the text is null or has
        no letters, or if no languages were fitted.
        """
        unknown = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        if not self.languages:
            return unknown

        @arrow_udf("lang string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            chunks = arrays.text_chunks(
                [pa.record_batch({"text": texts})], _CHUNK_BYTES
            )
            return pa.concat_arrays([self._predict(chunk["text"]) for chunk in chunks])

        return when(
            text.rlike(_LETTER_PATTERN), predict(coalesce(text, lit("")))
        ).otherwise(unknown)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        words = _pretokenize(texts)
        likelihoods = log_likelihoods(self.trie, words.distinct, self.log_probs)
        text_idx = np.repeat(np.arange(len(texts)), words.lengths)
        sums = [
            np.bincount(text_idx, column[words.codes], len(texts))
            for column in likelihoods.T
        ]
        log_joint = np.column_stack(sums) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(1, keepdims=True)).sum(1)
        predictions = pa.array(self.languages).take(log_joint.argmax(1))
        return pa.StructArray.from_arrays([predictions, posterior], ["lang", "score"])


def fit_languages(
    labelled_docs: DataFrame,
    vocabulary_path: str | None = None,
    max_docs_per_language: int | None = 3000,
    iterations: int = 4,
    max_languages: int = 500,
) -> LanguageModels:
    """Fit language models on rows with a ``lang`` label and at least one letter in ``text``.

    ``vocabulary_path`` is a ``.tiktoken`` rank file. Larger languages are downsampled by text hash
    to about ``max_docs_per_language`` rows; ``None`` disables sampling. The model has a parameter
    per piece and language, so more than ``max_languages`` labels raise ``ValueError``.
    """
    spark = labelled_docs.sparkSession
    trie = PieceTrie.of(list(read_ranks(vocabulary_path, _DEFAULT_VOCABULARY)))
    valid_docs = (
        labelled_docs.select("lang", "text")
        .dropna()
        .filter(col("text").rlike(_LETTER_PATTERN))
    )
    doc_counts = dict(
        valid_docs.groupBy("lang").count().orderBy("lang").head(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"there are more than max_languages={max_languages} labels")
    log_probs = np.full((trie.n_pieces, len(doc_counts)), -np.log(trie.n_pieces))
    if not doc_counts:
        return LanguageModels((), trie, log_probs, np.zeros(0))

    rates = [
        (lang_id, lang, (max_docs_per_language or n_docs) / n_docs)
        for lang_id, (lang, n_docs) in enumerate(doc_counts.items())
    ]
    rates_df = broadcast(
        create_local_df(spark, rates, "language int, lang string, rate double")
    )
    hash_fraction = pmod(xxhash64("text"), 2**40) / 2**40
    sample = (
        valid_docs.join(rates_df, "lang")
        .filter(hash_fraction < col("rate"))
        .select("language", "text")
    )
    partial_counts = sample.mapInArrow(
        _count_words, "language int, word string, n long"
    )
    # Broadcast the trie's fields, since executors may not have its class available to unpickle.
    trie_broadcast = spark.sparkContext.broadcast(vars(trie))
    with Workspace(spark) as workspace:
        word_counts = workspace.store(
            partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            log_probs = _smoothed_log_probs(
                _expected_counts(word_counts, trie_broadcast, log_probs)
            )
    trie_broadcast.destroy()
    counts = np.array(list(doc_counts.values()))
    return LanguageModels(
        tuple(doc_counts), trie, log_probs, np.log(counts / counts.sum())
    )


def filter_by_language_score(
    docs: DataFrame, models: LanguageModels, min_score: float = 0.5
) -> DataFrame:
    """Return documents, unchanged, with an identified language scoring at least ``min_score``."""
    prediction = models.identify(text_or_empty())
    scored_docs = docs.select(struct("*").alias("row"), inline(array(prediction)))
    is_confident = (col("lang") != UNDETERMINED) & (col("score") >= min_score)
    return scored_docs.filter(is_confident).select("row.*")


def _pretokenize(texts: pa.Array) -> arrays.EncodedWords:
    lowercased = pc.utf8_lower(texts)
    words = arrays.split_words(lowercased)
    if (pc.max(pc.binary_length(words.distinct)).as_py() or 0) > _WORD_CHARS:
        pattern = rf"[^ \t-\r]{{{_WORD_CHARS}}}"
        words = arrays.split_words(
            pc.replace_substring_regex(lowercased, pattern, r"\0 ")
        )
    return words._replace(distinct=pc.utf8_replace_slice(words.distinct, 0, 0, " "))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.text_chunks(batches, _CHUNK_BYTES):
        words = _pretokenize(chunk["text"])
        languages = np.repeat(
            chunk["language"].to_numpy().astype(np.int64), words.lengths
        )
        pairs, counts = np.unique(languages << 32 | words.codes, return_counts=True)
        decoded_words = words.distinct.take(pairs & 0xFFFFFFFF)
        yield pa.record_batch(
            [(pairs >> 32).astype(np.int32), decoded_words, counts],
            ["language", "word", "n"],
        )


def _expected_counts(
    word_counts: DataFrame, trie_broadcast: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    """Run one E-step over the word counts. The result has the same shape as ``log_probs``."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(**trie_broadcast.value)
        counts = np.zeros(log_probs.shape)
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                lang_batch = batch.filter(pc.equal(batch["language"], language))
                model = np.ascontiguousarray(log_probs[:, language])
                counts[:, language] += expected_counts(
                    trie, lang_batch["word"], lang_batch["n"].to_numpy(), model
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    totals = (
        word_counts.mapInArrow(run_e_step, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(log_probs.size)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts.reshape(log_probs.shape)


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    lang_probs = counts / np.maximum(counts.sum(0), 1)
    background = _POOLED * lang_probs.mean(1, keepdims=True) + _UNIFORM / len(
        lang_probs
    )
    smoothed = (1 - _POOLED - _UNIFORM) * lang_probs + background
    return np.log(smoothed / smoothed.sum(0))
