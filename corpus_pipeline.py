"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages
except the last return unmodified rows of ``documents``, preserving the input schema.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input> <output>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickerloom.llm.decontamination import drop_contaminated
from tickerloom.llm.language_id import fit_languages, filter_by_language_score
from tickerloom.llm.mixing import fit_mix
from tickerloom.llm.near_duplicates import drop_near_duplicates
from tickerloom.llm.packing import pack_documents
from tickerloom.llm.queries import PRODUCTION_MIX, read_table
from tickerloom.llm.staging import write_table
from tickerloom.session import build_session
from tickerloom.sources.scratch import create_scratch_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language ID models on the labelled rows and keep confidently classified documents.

    Drops texts that are null, empty or contain no letters. If no row is labelled, drops all rows.
    """
    return filter_by_language_score(docs, fit_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting zero, one or two copies of each row."""
    return fit_mix(docs, PRODUCTION_MIX).documents()


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including upsampled copies, and pack them into 2,048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage's result is written as Parquet under the stage name and read back by the next stage.
    Results go to ``output``, which must be a new directory, or to shared scratch space by default.
    """
    output_dir = output or create_scratch_folder(spark)
    df = read_table(spark, sf_dir)
    for name, stage in STAGES:
        df = write_table(stage(spark, df, sf_dir), f"{output_dir}/{name}")
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a text corpus for training.")
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
