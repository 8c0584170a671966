"""Read source tables as streams, and write streams to tables with exactly-once semantics.

These jobs accept arbitrarily late data, so they use no watermarks. Redelivered rows are
deduplicated in Spark's state store, which is backed by RocksDB rather than the heap.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from tickerloom.schemas import TABLE_SCHEMAS
from tickerloom.sources.catalog import table_path
from tickerloom.sources.filesystem import HadoopPath
from tickerloom.sources.scratch import temporary_folder
from tickerloom.sources.table import BatchMarker

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a source table as a file stream, using its declared schema."""
    path = table_path(input_dir, name)
    if HadoopPath(spark, path).is_file():
        # The file source only monitors directories and globs, so express a single file as a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Emit one row per ID, in the micro-batch where it first appears. The state holds only IDs.

    Rows are first deduplicated per input partition, so a heavily duplicated row does not
    overload a single task.
    """
    partially_deduped_df = stream_df.withColumn(
        "_lane", spark_partition_id()
    ).dropDuplicates([id_col, "_lane"])
    return partially_deduped_df.drop("_lane").dropDuplicates([id_col])


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchMarker], None],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, storing the checkpoint next to the job's tables.

    The query stops once it has caught up, unless a ``trigger_interval`` such as '1 minute' is
    given. Each micro-batch is materialized first, so ``process_batch`` may read it repeatedly.
    After a restart, an interrupted batch is replayed with the same ``BatchMarker``, and tables
    that have already applied it skip it.
    """
    spark = stream_df.sparkSession

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(spark) as temp_dir:
            batch_df.write.parquet(f"{temp_dir}/rows")
            # The stream's session has adaptive execution disabled, so read with the job's session.
            process_batch(
                spark.read.schema(batch_df.schema).parquet(f"{temp_dir}/rows"),
                BatchMarker("stream", batch_id),
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(stage_and_process)
    )
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint")
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
