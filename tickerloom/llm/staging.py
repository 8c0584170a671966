"""Intermediate tables staged on the cluster's shared storage, so they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tickerloom.operators.joins import estimate_size_bytes
from tickerloom.session import BROADCAST_BYTES, get_setting
from tickerloom.sources.filesystem import ManagedFolder
from tickerloom.sources.scratch import create_scratch_folder, get_checkpoint_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep row groups small: writers buffer a whole row group, and each read task gets at least one.
_ROW_GROUP_BYTES = 16 * 1024 * 1024


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table, clean up its shuffle files, and read the table back."""
    spark = df.sparkSession
    options = {
        "compression": "zstd",
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    with _enable_shuffle_cleanup(spark):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. The table lasts until the application ends."""
    return write_table(df, f"{create_scratch_folder(df.sparkSession)}/rows")


class Workspace:
    """Context manager that tracks a job's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in this workspace and truncate its lineage."""
        folder = ManagedFolder(self.spark, get_checkpoint_folder(self.spark))
        table = write_table(df, f"{folder.path}/rows")
        self._folders[table] = folder
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables that will not be read again, ignoring any not owned by this workspace."""
        for table in self._folders.keys() & tables:
            self._folders.pop(table).remove()


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table's estimated size is within the session limit."""
    can_broadcast = estimate_size_bytes(table) <= get_setting(
        table.sparkSession, BROADCAST_BYTES
    )
    return broadcast(table) if can_broadcast else table
