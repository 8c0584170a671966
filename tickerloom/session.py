"""SparkSession setup, library tuning settings and session helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SEGMENT_ROWS = "spark.tickerloom.segmentRows"
BROADCAST_BYTES = "spark.tickerloom.broadcastBytes"
FILE_ROWS = "spark.tickerloom.fileRows"
TABLE_BUCKETS = "spark.tickerloom.tableBuckets"

_DEFAULT_SETTINGS = {
    # Target rows per task for a single key. Skewed keys with over twice this many rows are split.
    SEGMENT_ROWS: 100_000,
    # Maximum measured size at which a lookup table is broadcast.
    BROADCAST_BYTES: 32 * 1024 * 1024,
    # Maximum rows per output CSV file.
    FILE_ROWS: 1_000_000,
    # Buckets per incrementally updated table. A batch reads only the buckets containing its keys.
    TABLE_BUCKETS: 8,
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile larger methods, which the 22 report measures would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended options; ``spark-submit`` may set the master."""
    builder = SparkSession.builder.appName("tickerloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_OPTIONS, **(options or {})}).getOrCreate()
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        _SHUFFLE_PARTITIONS, None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def get_setting(spark: SparkSession, name: str) -> int:
    """Read one of the library's tuning settings from the session."""
    return int(spark.conf.get(name, str(_DEFAULT_SETTINGS[name])))


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame, e.g. of fitted statistics, readable without a Spark job."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_to_local_df(df: DataFrame) -> DataFrame:
    """Collect a DataFrame of bounded size into a local copy readable without a Spark job."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema.toNullable())
