"""Detect benchmark contamination in training documents using a positional inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from tickerloom.llm.corpus import document_key, text_or_empty, exclude_documents
from tickerloom.llm.positional_index import PositionalIndex, as_term, split_words
from tickerloom.llm.staging import broadcast_if_small, checkpoint_table, write_table
from tickerloom.operators.joins import lookup_join
from tickerloom.sources.scratch import temporary_folder


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Find every occurrence in ``docs`` of a benchmark n-gram of ``window`` words.

    ``benchmark`` has ``item_id`` and ``text``. A shorter item yields one n-gram, and an item with
    no words yields none. Matching ignores ASCII case and ASCII punctuation.

    Returns ``doc`` (the document key), ``start`` and ``length`` in words, ``exact``, and the
    ``item_ids`` containing the n-gram; items with a null id are searched for but not listed. In
    non-exact matches, each word is within ``slop`` positions of its expected position.
    """
    ngrams = checkpoint_table(_benchmark_ngrams(benchmark, window))
    with temporary_folder(docs.sparkSession) as temp_dir:
        terms = ngrams.select(explode("terms").alias("term")).distinct()
        terms = write_table(terms, f"{temp_dir}/terms")
        matches = PositionalIndex.build(docs, f"{temp_dir}/index", terms).search(
            ngrams, slop
        )
    phrase_items = ngrams.select("phrase_id", "item_ids")
    return lookup_join(matches, phrase_items, "phrase_id").drop("phrase_id")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Aggregate :func:`find_benchmark_matches` into one row per input row.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any exact match), the sorted
    ``item_ids`` with exact matches, and the ``near_item_ids`` with only proximity matches.
    A null or empty text has no words and no items.
    """
    matches = find_benchmark_matches(docs, benchmark, window, slop)
    positions = explode(sequence("start", col("start") + col("length") - 1))
    hits = matches.filter("exact").select("doc", positions.alias("place"))
    items = matches.select("doc", "exact", explode("item_ids").alias("item_id"))
    # The collected sets are small: positions are bounded by document length, ids by benchmark size.
    summary = checkpoint_table(
        hits.unionByName(items, allowMissingColumns=True)
        .groupBy("doc")
        .agg(
            size(collect_set("place")).cast("long").alias("n_hit"),
            sort_array(collect_set(when(col("exact"), col("item_id")))).alias("exact"),
            sort_array(collect_set("item_id")).alias("any"),
        )
    )
    n_words = size(split_words(text_or_empty())).cast("long")
    word_counts = docs.select(
        "doc_id", document_key().alias("doc"), n_words.alias("n_words")
    )
    return word_counts.join(broadcast_if_small(summary), "doc", "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("exact", array()).alias("item_ids"),
        coalesce(array_except("any", "exact"), array()).alias("near_item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents with an exact benchmark n-gram match, leaving the others unchanged."""
    matches = find_benchmark_matches(docs, benchmark, window)
    return exclude_documents(docs, checkpoint_table(matches.select("doc").distinct()))


def _benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct n-grams as ``terms``, with their ``item_ids`` and a ``phrase_id``."""
    words = transform(split_words(text_or_empty()), as_term)
    items = benchmark.select("item_id", words.alias("words")).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    slices = transform(starts, lambda start: F.slice("words", start, window))
    ngrams = items.select("item_id", explode(slices).alias("terms"))
    distinct_ngrams = ngrams.groupBy("terms").agg(
        collect_set("item_id").alias("item_ids")
    )
    return distinct_ngrams.withColumn("phrase_id", monotonically_increasing_id())
