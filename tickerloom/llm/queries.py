"""Queries that run each operator with production settings on the tables of an input folder.

Each query takes a Spark session and the folder, and returns a report with large values replaced by
digests so that two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    transform,
)

from tickerloom.llm.decontamination import contamination_report
from tickerloom.llm.exact_duplicates import exact_duplicates
from tickerloom.llm.language_id import fit_languages
from tickerloom.llm.language_model import score_documents
from tickerloom.llm.mixing import MixSettings, fit_mix
from tickerloom.llm.near_duplicates import near_duplicate_clusters
from tickerloom.llm.packing import pack_documents
from tickerloom.llm.personal_data import RECOGNIZERS, find_personal_data
from tickerloom.llm.repeated_passages import remove_repeats
from tickerloom.sources.catalog import table_path
from tickerloom.sources.scratch import create_scratch_folder

PRODUCTION_MIX = MixSettings(weights=(5, 2, 1), budget=1.5, max_copies=2)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read all columns of a Parquet table from the input folder."""
    return spark.read.parquet(table_path(folder, name))


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model fit on 80% of the corpus."""
    scores = score_documents(read_table(spark, folder), train_on=~_in_fold(5, 1))
    return scores.select(
        "doc_id",
        (~col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with models trained on the labels of 75% of the corpus."""
    docs = read_table(spark, folder)
    held_out = _in_fold(4, 2)
    prediction = fit_languages(docs.filter(~held_out)).identify(col("text"))
    classified = docs.select(
        "doc_id", held_out.alias("held_out"), inline(array(prediction))
    )
    return classified.withColumnRenamed("lang", "lang_pred")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (5-word shingles, similarity >= 0.8)."""
    clusters = near_duplicate_clusters(read_table(spark, folder))
    return clusters.select("doc_id", "class_id", "class_size", "kept")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered, items matched."""
    report = contamination_report(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing all repeated passages of at least 400 bytes."""
    return remove_repeats(read_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical document and size of each document's exact-duplicate group."""
    groups = exact_duplicates(read_table(spark, folder))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest", "doc"
    )


def packed_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into 2,048-token rows, writing NumPy files to the shared scratch folder."""
    return pack_documents(
        read_table(spark, folder), folder=create_scratch_folder(spark)
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts for the four base entity types."""
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.always]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    return find_personal_data(read_table(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("max_score"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document for a mix 1.5 times the corpus size."""
    allocation = fit_mix(read_table(spark, folder), PRODUCTION_MIX).allocation()
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    return allocation.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "rate",
        "copies",
    )
