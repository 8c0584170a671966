"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

Every write goes to a new subdirectory and becomes visible only when a small versioned manifest
references it. Nothing is overwritten or deleted, so concurrent readers are unaffected.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, desc, expr, lit
from pyspark.sql.types import StructType

from tickerloom.functions.sqltext import quoted
from tickerloom.operators.columns import conform_to_schema
from tickerloom.operators.joins import lookup_join, estimate_size_bytes
from tickerloom.operators.ordering import latest_rows
from tickerloom.session import BROADCAST_BYTES, TABLE_BUCKETS, get_setting
from tickerloom.sources.csv_files import has_line_breaks, read_csv, write_csv
from tickerloom.sources.filesystem import HadoopPath
from tickerloom.sources.scratch import materialize, parquet_options

# Once upserts have created this many patches, the smaller half of them is compacted into one. They
# are merged into the base data only when their total size exceeds its size.
MAX_PATCHES = 16
# Tail patches add little read overhead beyond the scan, so they are merged into the base data only
# when their total size exceeds this multiple of its size.
MAX_TAIL_WEIGHT = 4
# Once appends have created this many parts, the smaller half of them is compacted into one.
MAX_PARTS = 64
# Row version column: 0 in the base data, increasing with each patch.
PATCH_COL = "_patch"
_BUCKET_COL = "_bucket"


class ManifestLog:
    """The versioned manifests of one output. The highest version is the current one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def current(self) -> dict[str, Any]:
        """Return the current manifest, or an empty dict if there is none."""
        name = HadoopPath(self.spark, f"{self.path}/_versions/*.json").last_match()
        if name is None:
            return {}
        return json.loads(
            HadoopPath(self.spark, f"{self.path}/_versions/{name}").read_text()
        )

    def required(self) -> dict[str, Any]:
        """Return the current manifest, raising ``FileNotFoundError`` if there is none."""
        manifest = self.current()
        if not manifest:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return manifest

    def publish(self, previous: dict[str, Any], **changes: Any) -> None:
        """Commit the version after ``previous``. Fails if another writer committed it first."""
        version = previous.get("version", 0) + 1
        text = json.dumps({**previous, **changes, "version": version})
        HadoopPath(
            self.spark, f"{self.path}/_versions/{version:010d}.json"
        ).publish_text(text)

    @staticmethod
    def new_part() -> str:
        """Generate a unique subdirectory name for a write."""
        return f"data-{uuid.uuid4().hex}"


class BatchMarker(NamedTuple):
    """A batch's offset in a feed. Tables skip batches at or before the feed's committed offset."""

    feed: str
    number: int


class Table:
    """A table with atomic replace, append and upsert. Supports one writer at a time.

    ``bucket_by`` is a SQL expression over the key, such as ``symbol``. If set, the table is
    partitioned by its hash, and reads given ``touched_by`` scan only the partitions of those rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, bucket_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._bucket_by = bucket_by
        self._versions = ManifestLog(spark, path)

    def exists(self) -> bool:
        return bool(self._versions.current())

    def has(self, batch: BatchMarker) -> bool:
        """Return whether the batch has already been applied."""
        return _is_batch_applied(self._versions.current(), batch)

    def folders(self) -> list[str]:
        """Return the current snapshot's directories. Any others are superseded or uncommitted."""
        manifest = self._versions.required()
        return [
            f"{self.path}/{part}" for part in manifest["parts"] + manifest["patches"]
        ]

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        manifest = self._versions.required()
        return self._rows(manifest, _collect_buckets(touched_by, manifest))

    def read_versions(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read all stored row versions, for callers that select the latest themselves."""
        manifest = self._versions.required()
        buckets = _collect_buckets(touched_by, manifest)
        base_df = self._scan(manifest, manifest["parts"], buckets).withColumn(
            PATCH_COL, lit(0)
        )
        if not manifest["patches"]:
            return base_df
        return base_df.unionByName(
            self._scan(manifest, manifest["patches"], buckets, patched=True)
        )

    def with_stored_rows(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Union ``df`` with the table's existing rows for the same keys."""
        if not self.exists():
            return df
        keys_df = df.select(*key).distinct()
        return df.unionByName(
            self.read(touched_by=df).join(keys_df, list(key), "left_semi")
        )

    def read_with(self, hidden_col: str) -> DataFrame | None:
        """Read with the column hidden by :meth:`replace_with`; return None after a later write."""
        manifest = self._versions.required()
        metadata = manifest.get("aside", {})
        if (metadata.get("name"), metadata.get("version")) != (
            hidden_col,
            manifest["version"],
        ):
            return None
        return self._rows(manifest | {"schema": metadata["schema"]})

    def replace(self, df: DataFrame, file_format: str = "parquet") -> Table:
        """Replace the table with ``df``, stored as 'parquet' or 'csv' (CSV is replace-only)."""
        manifest = self._versions.current()
        self._versions.publish(manifest, **self._whole(df, file_format), batches={})
        return self

    def replace_with(self, df: DataFrame, hidden_col: str) -> Table:
        """Like :meth:`replace`, but expose ``hidden_col`` only through :meth:`read_with`."""
        manifest = self._versions.current()
        snapshot = self._whole(df)
        version = manifest.get("version", 0) + 1
        visible_schema = df.drop(hidden_col).schema.jsonValue()
        metadata = {
            "name": hidden_col,
            "version": version,
            "schema": snapshot["schema"],
        }
        self._versions.publish(
            manifest,
            **snapshot | {"schema": visible_schema},
            aside=metadata,
            batches={},
        )
        return self

    def append(self, df: DataFrame, batch: BatchMarker | None = None) -> None:
        """Append rows, at most once per batch."""
        manifest = self._versions.current()
        if _is_batch_applied(manifest, batch):
            return
        if manifest:
            parts = [
                *manifest["parts"],
                self._write(self._like(df, manifest), manifest),
            ]
            changes = {"parts": self._consolidated(manifest, parts, MAX_PARTS)}
        else:
            changes = self._whole(df)
        self._versions.publish(
            manifest, **changes, batches=_updated_batch_offsets(manifest, batch)
        )

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        batch: BatchMarker | None = None,
        tails: bool = False,
    ) -> None:
        """Insert rows, or replace those with the same non-null key, at most once per batch.

        Only ``df`` is written, as a patch that is merged with the base data on read.

        With ``tails``, the key must start with a series column and a time column, and ``df`` must
        hold every row of each of its series from some cutoff time onward. Readers then drop
        superseded rows by cutoff alone, without matching on the full key. The input is assumed to
        be grouped by series and is written without a shuffle.
        """
        manifest = self._versions.current()
        if _is_batch_applied(manifest, batch):
            return
        if manifest:
            patch_df = self._like(df, manifest).withColumn(
                PATCH_COL, lit(manifest["version"])
            )
            patches = [
                *manifest["patches"],
                self._write(patch_df, manifest, regroup=not tails),
            ]
            only_tails = tails and (
                not manifest["patches"] or manifest.get("tails", False)
            )
            changes = {"patches": patches, "key": list(key), "tails": only_tails}
            max_size_ratio = MAX_TAIL_WEIGHT if only_tails else 1
            if self._size(patches) > max_size_ratio * self._size(manifest["parts"]):
                changes = self._whole(self._rows(manifest | changes))
            else:
                changes["patches"] = self._consolidated(
                    manifest, patches, MAX_PATCHES, True
                )
        else:
            changes = self._whole(df, regroup=not tails)
        self._versions.publish(
            manifest, **changes, batches=_updated_batch_offsets(manifest, batch)
        )

    def _whole(
        self, df: DataFrame, file_format: str = "parquet", regroup: bool = True
    ) -> dict[str, Any]:
        layout = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "bucket": None,
        }
        if file_format == "csv":
            part = ManifestLog.new_part()
            write_csv(df, f"{self.path}/{part}")
            layout["line_breaks"] = has_line_breaks(self.spark, f"{self.path}/{part}")
        elif file_format == "parquet":
            if self._bucket_by:
                num_buckets = get_setting(self.spark, TABLE_BUCKETS)
                layout["bucket"] = f"pmod(hash({self._bucket_by}), {num_buckets})"
            part = self._write(df, layout, regroup)
        else:
            raise ValueError(
                f"a table is stored as 'parquet' or 'csv', not {file_format!r}"
            )
        return layout | {"parts": [part], "patches": []}

    def _consolidated(
        self,
        manifest: dict[str, Any],
        parts: list[str],
        limit: int,
        patched: bool = False,
    ) -> list[str]:
        if len(parts) < limit:
            return parts
        by_size = sorted(parts, key=lambda part: self._size([part]))
        count = max(limit // 2, 2)
        small_parts_df = self._scan(manifest, by_size[:count], patched=patched)
        return [*by_size[count:], self._write(small_parts_df, manifest)]

    def _like(self, df: DataFrame, manifest: dict[str, Any]) -> DataFrame:
        if manifest["format"] != "parquet":
            raise ValueError(
                f"{self.path} is stored as {manifest['format']} and can only be replaced"
            )
        return conform_to_schema(df, StructType.fromJson(manifest["schema"]), self.path)

    def _size(self, parts: Sequence[str]) -> int:
        return sum(
            HadoopPath(self.spark, f"{self.path}/{part}").size() for part in parts
        )

    def _write(
        self, df: DataFrame, layout: dict[str, Any], regroup: bool = True
    ) -> str:
        part, writer = ManifestLog.new_part(), df.write
        if layout.get("bucket"):
            # Use a partition-style directory name so that one scan can cover several parts.
            part = f"_part={part}"
            bucketed_df = df.withColumn(_BUCKET_COL, expr(layout["bucket"]))
            bucketed_df = (
                bucketed_df.hint("rebalance", _BUCKET_COL) if regroup else bucketed_df
            )
            writer = bucketed_df.write.partitionBy(_BUCKET_COL)
        writer.options(**parquet_options(df)).parquet(f"{self.path}/{part}")
        return part

    def _scan(
        self,
        manifest: dict[str, Any],
        parts: Sequence[str],
        buckets: list[int] | None = None,
        patched: bool = False,
    ) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        schema = schema.add(PATCH_COL, "integer") if patched else schema
        paths = [f"{self.path}/{part}" for part in parts]
        if manifest["format"] == "csv":
            return read_csv(self.spark, paths, schema, manifest.get("line_breaks"))
        if not manifest.get("bucket"):
            return self.spark.read.schema(schema).parquet(*paths)
        reader = self.spark.read.schema(schema.add(_BUCKET_COL, "integer"))
        df = reader.option("basePath", self.path).parquet(*paths)
        pruned_df = df if buckets is None else df.filter(col(_BUCKET_COL).isin(buckets))
        return pruned_df.drop("_part", _BUCKET_COL)

    def _rows(
        self, manifest: dict[str, Any], buckets: list[int] | None = None
    ) -> DataFrame:
        base_df = self._scan(manifest, manifest["parts"], buckets)
        if not manifest["patches"]:
            return base_df
        key = manifest["key"]
        patches_df = self._scan(manifest, manifest["patches"], buckets, True)
        if manifest.get("tails"):
            versions_df = base_df.withColumn(PATCH_COL, lit(0)).unionByName(patches_df)
            return _drop_superseded_rows(versions_df, *key[:2])
        latest_df = latest_rows(patches_df, key, [PATCH_COL]).drop(PATCH_COL)
        return latest_df.unionByName(
            base_df.join(patches_df.select(*key), key, "left_anti")
        )


def _drop_superseded_rows(df: DataFrame, series_col: str, time_col: str) -> DataFrame:
    """For each version of a series, keep only the rows before the start of any later version."""
    join_keys = [series_col, PATCH_COL]
    ranges_df = df.groupBy(*join_keys).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    window = Window.partitionBy(series_col).orderBy(desc(PATCH_COL))
    cutoff = F.min("_first").over(window.rowsBetween(Window.unboundedPreceding, -1))
    cutoffs_df = materialize(
        ranges_df.withColumn("_end", cutoff)
        .filter("_end <= _last")
        .select(*join_keys, "_end")
    )
    conditions = [lit(True)]
    if estimate_size_bytes(cutoffs_df) > get_setting(df.sparkSession, BROADCAST_BYTES):
        # A single version's cutoffs may still be small enough to broadcast, avoiding a shuffle.
        versions = sorted(cutoffs_df.agg(collect_set(PATCH_COL)).first()[0])
        groups = [
            versions[i::MAX_PATCHES] for i in range(min(len(versions), MAX_PATCHES))
        ]
        conditions = [~col(PATCH_COL).isin(versions), *map(col(PATCH_COL).isin, groups)]
    joined_dfs = (
        lookup_join(df.filter(cond), cutoffs_df.filter(cond), join_keys)
        for cond in conditions
    )
    combined_df = reduce(DataFrame.unionByName, joined_dfs)
    is_superseded = coalesce(col(time_col) >= col("_end"), lit(False))
    return (
        combined_df.filter(~is_superseded)
        .select(*map(quoted, df.columns))
        .drop(PATCH_COL)
    )


def _collect_buckets(
    df: DataFrame | None, manifest: dict[str, Any]
) -> list[int] | None:
    if df is None or not manifest.get("bucket"):
        return None
    return df.selectExpr(f"collect_set({manifest['bucket']})").first()[0]


def _is_batch_applied(manifest: dict[str, Any], batch: BatchMarker | None) -> bool:
    return (
        batch is not None
        and manifest.get("batches", {}).get(batch.feed, -1) >= batch.number
    )


def _updated_batch_offsets(
    manifest: dict[str, Any], batch: BatchMarker | None
) -> dict[str, int]:
    return manifest.get("batches", {}) | ({batch.feed: batch.number} if batch else {})
