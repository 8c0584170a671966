"""A positional inverted index with phrase and proximity search. Uses no Python UDFs."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_first,
    col,
    collect_set,
    explode,
    expr,
    floor,
    lit,
    lower,
    octet_length,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    translate,
    when,
)

from tickerloom.llm.corpus import keyed_texts
from tickerloom.llm.staging import (
    Workspace,
    broadcast_if_small,
    checkpoint_table,
    write_table,
)
from tickerloom.operators.joins import lookup_join

# All non-alphanumeric ASCII characters, listed individually. Java's regex engine uses a lookup
# table for single characters but tests ranges sequentially, which is several times slower.
_SEPARATOR_CHARS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_CANDIDATE_COLUMNS = ["phrase_id", "doc", "start", "length"]
# Joining postings on position buckets limits fan-out when a term repeats throughout a document.
_POSITION_BUCKET_SIZE = 32


def split_words(text: Column) -> Column:
    """Tokenize text into runs of ASCII alphanumerics and non-ASCII characters, preserving case."""
    return array_remove(split(text, f"[{_SEPARATOR_CHARS}]+"), "")


def as_term(word: Column) -> Column:
    """Normalize a word to an index term by lowercasing ASCII letters only."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(F.length(word) == octet_length(word), lower(word)).otherwise(translated)


@dataclass(frozen=True)
class PositionalIndex:
    """A materialized table of postings ``(term, doc, position)``.

    Each file holds the postings of one input partition, clustered by term. Building the index
    needs no shuffle, and the posting list of a very frequent term is spread across all files.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, terms: DataFrame | None = None
    ) -> PositionalIndex:
        """Build a full-text index of ``docs`` in the new folder ``path``.

        If given, ``terms`` is a materialized table of the distinct ``term`` values to index.
        Searching for phrases made of those terms needs no other postings.
        """
        words = posexplode(split_words(col("text"))).alias("position", "word")
        occurrences = keyed_texts(docs).select("doc", words)
        postings = occurrences.select(
            as_term(col("word")).alias("term"), "doc", "position"
        )
        if terms is not None:
            postings = lookup_join(postings, terms, "term", "inner")
        return cls(write_table(postings.sortWithinPartitions(F.hash("term")), path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an index written by :meth:`build`."""
        return cls(spark.read.parquet(path))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, each a unique ``phrase_id`` and a ``terms`` array.

        Returns ``phrase_id``, ``doc``, ``start``, ``length`` and ``exact``. Candidate starts are
        the positions of a phrase's rarest term minus its offset in the phrase. A candidate matches
        if every other term is within ``slop`` of its expected position, and is exact if all terms
        are at their expected positions.
        """
        with Workspace(phrases.sparkSession) as workspace:
            frequencies = workspace.store(self.postings.groupBy("term").count())
            ranked = workspace.store(_rank_terms(phrases, frequencies))
            rarest_postings = lookup_join(
                self.postings, ranked.filter("rank = 1"), "term", "inner"
            )
            starts = rarest_postings.withColumn(
                "start", col("position") - col("offset")
            )
            candidates = workspace.store(
                starts.select(*_CANDIDATE_COLUMNS, lit(True).alias("exact"))
            )
            # The second-rarest term prunes nearly all false positives, so the long posting lists
            # of common terms only need to be joined for a few documents.
            pruned = _intersect_postings(
                candidates, ranked.filter("rank = 2"), self.postings, 1, slop
            )
            candidates = workspace.store(pruned)
            candidate_docs = broadcast_if_small(
                workspace.store(candidates.select("doc").distinct())
            )
            postings = self.postings.join(candidate_docs, "doc", "left_semi")
            return checkpoint_table(
                _intersect_postings(
                    candidates, ranked.filter("rank > 2"), postings, 2, slop
                )
            )


def _rank_terms(phrases: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Explode each phrase into one row per term, ranked by ascending corpus frequency."""
    length = size("terms")
    terms = posexplode("terms").alias("offset", "term")
    phrase_terms = phrases.select("phrase_id", length.alias("length"), terms)
    with_counts = lookup_join(phrase_terms, frequencies, "term")
    rank_window = Window.partitionBy("phrase_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    ranked = with_counts.withColumn("rank", row_number().over(rank_window)).drop(
        "count"
    )
    return ranked.withColumn("needed", expr("if(rank > 2, length - 2, 1)"))


def _intersect_postings(
    candidates: DataFrame,
    query_terms: DataFrame,
    postings: DataFrame,
    n_checked: int,
    slop: int,
) -> DataFrame:
    """Keep the candidates that match all their ``query_terms`` within ``slop`` positions.

    Phrases with at most ``n_checked`` terms are already verified and pass through unchanged.
    """
    term_postings = postings.join(
        broadcast_if_small(query_terms.select("term")), "term", "left_semi"
    )
    term_postings = term_postings.withColumn(
        "cell", floor(col("position") / _POSITION_BUCKET_SIZE)
    )
    expected_pos = col("start") + col("offset")
    buckets = sequence(
        floor((expected_pos - slop) / _POSITION_BUCKET_SIZE),
        floor((expected_pos + slop) / _POSITION_BUCKET_SIZE),
    )
    probes = lookup_join(
        candidates, query_terms.drop("length", "rank"), "phrase_id", "inner"
    )
    hits = probes.withColumn("cell", explode(buckets)).join(
        term_postings, ["doc", "term", "cell"]
    )

    def all_terms_match(condition: Column) -> Column:
        return size(collect_set(when(condition, col("offset")))) == F.max("needed")

    is_exact = col("exact") & (col("position") == expected_pos)
    match_flags = (
        hits.filter(F.abs(col("position") - expected_pos) <= slop)
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(
            all_terms_match(is_exact).alias("exact"),
            all_terms_match(lit(True)).alias("near"),
        )
    )
    already_verified = candidates.filter(col("length") <= n_checked)
    return match_flags.filter("near").drop("near").unionByName(already_verified)
