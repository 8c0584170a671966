"""Scratch space on shared cluster storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickerloom.schemas import INDICATORS
from tickerloom.sources.filesystem import ManagedFolder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``); it may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder that is deleted on application exit."""
    return ManagedFolder(spark, get_checkpoint_folder(spark)).path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new folder that is deleted when the ``with`` block exits."""
    folder = ManagedFolder(spark, get_checkpoint_folder(spark))
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to truncate its lineage; the files are deleted on application exit."""
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits."""
    with temporary_folder(rows.sparkSession) as folder:
        yield _write_and_read_back(rows, folder)


def parquet_options(rows: DataFrame) -> dict[str, str | int]:
    """Return the Parquet write options for a DataFrame.

    Prices repeat often and benefit from large dictionaries. Indicators have high cardinality, so
    their tables use small dictionary pages to fall back to plain encoding early, saving time and
    space.
    """
    has_indicators = set(INDICATORS) <= set(rows.columns)
    dictionary_options = (
        {"parquet.dictionary.page.size": 32 * 1024} if has_indicators else {}
    )
    return {"compression": "zstd", **dictionary_options}


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.options(**parquet_options(rows)).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
