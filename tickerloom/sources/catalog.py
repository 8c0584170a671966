"""Load source tables from an input folder, where each is stored as ``<name>.parquet``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.columns import (
    conform_to_schema,
    conform_source,
    normalize_headers,
)
from tickerloom.schemas import MARKET_SOURCES, TABLE_SCHEMAS
from tickerloom.session import run_concurrently


def table_path(folder: str, name: str) -> str:
    """Return the path of a source table, which may be a single file or a folder."""
    return f"{folder}/{name}.parquet"


def load_all_columns(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load all columns of a source table and normalise their names."""
    return normalize_headers(spark.read.parquet(table_path(folder, name)))


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a table's declared columns; raise ``SchemaError`` if any is missing or incompatible."""
    return conform_to_schema(
        load_all_columns(spark, folder, name), TABLE_SCHEMAS[name], name
    )


def load_market(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load prices (all columns), fundamentals and ESG ratings, and validate their schemas."""

    def load_source(name: str) -> DataFrame:
        return conform_source(load_all_columns(spark, folder, name), name)

    return dict(
        zip(
            MARKET_SOURCES,
            run_concurrently(
                spark, [partial(load_source, name) for name in MARKET_SOURCES]
            ),
        )
    )


def source_fingerprint(
    spark: SparkSession, folder: str, name: str
) -> tuple[int, int | None]:
    """Return a table's file count and a hash of its file paths, sizes and modification times."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(table_path(folder, name))
    hash_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    return tuple(files_df.selectExpr("count(*)", hash_expr).first())
