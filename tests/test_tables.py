"""Tests for versioned tables and temporary storage."""

import os
import re

import pytest
from pyspark.errors import PySparkException

from tests.support import configured, get_physical_plan
from tickerloom.session import BROADCAST_BYTES, create_local_df
from tickerloom.sources.scratch import (
    materialized,
    get_checkpoint_folder,
    temporary_folder,
)
from tickerloom.sources.table import BatchMarker, Table, ManifestLog


def make_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "key int, value string")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(make_key_value_df(spark, (1, "old")))
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "string(assert_true(id < 7)) AS value"
    )
    for write in (table.replace, table.append, lambda df: table.upsert(df, ["key"])):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert table.read().collect() == [(1, "old")]


def test_reader_keeps_snapshot_after_overwrite(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    snapshot_df = table.replace(make_key_value_df(spark, (1, "old")), "csv").read()
    table.replace(make_key_value_df(spark, (2, "new")))
    assert (snapshot_df.collect(), table.read().collect()) == (
        [(1, "old")],
        [(2, "new")],
    )


def test_batch_append_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 0):
        table.append(
            make_key_value_df(spark, (batch_id, "x")), BatchMarker("feed", batch_id)
        )
    assert sorted(table.read().collect()) == [(0, "x"), (1, "x")]
    assert table.has(BatchMarker("feed", 1)) and not table.has(
        BatchMarker("other feed", 0)
    )


def test_appends_are_compacted_without_losing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tickerloom.sources.table.MAX_PARTS", 4)
    table = Table(spark, str(tmp_path))
    for key in range(6):
        table.append(make_key_value_df(spark, (key, "x")))
    assert sorted(row.key for row in table.read().collect()) == list(range(6))
    assert len(table.folders()) == 3


def test_read_returns_latest_upsert_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickerloom.sources.table.MAX_PATCHES", 3)
    expected = {key: str(key) for key in range(5000)}
    table = Table(spark, str(tmp_path)).replace(
        make_key_value_df(spark, *expected.items())
    )
    folder_counts = []
    for version in range(4):
        updates = {7: f"version {version}", 9000 + version: None}
        table.upsert(make_key_value_df(spark, *updates.items()), ["key"])
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())
        folder_counts.append(len(table.folders()))
    assert folder_counts == [2, 3, 3, 3]
    expected = {key: f"all new {key}" for key in range(10_000)}
    table.upsert(make_key_value_df(spark, *expected.items()), ["key"])
    assert dict(table.read().collect()) == expected and len(table.folders()) == 1


def test_small_batches_prune_partitions_and_do_not_rewrite_base_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), bucket_by="key")
    table.replace(
        spark.range(20_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    (base_dir,) = table.folders()
    for version in range(20):
        table.upsert(
            make_key_value_df(spark, (version % 3, f"version {version}")), ["key"]
        )
    table.upsert(make_key_value_df(spark), ["key"])
    assert table.folders()[0] == base_dir and len(table.folders()) < 17
    pruned_df = table.read(touched_by=make_key_value_df(spark, (1, None)))
    assert re.search(r"PartitionFilters: \[[^]]*_bucket", get_physical_plan(pruned_df))
    assert dict(pruned_df.collect())[1] == "version 19"
    assert pruned_df.count() < 4000 and table.read().count() == 20_000


def test_conflicting_commit_fails(spark, tmp_path):
    manifest_log = ManifestLog(spark, str(tmp_path))
    base_manifest = manifest_log.current()
    manifest_log.publish(base_manifest, writer="first")
    with pytest.raises(FileExistsError):
        manifest_log.publish(base_manifest, writer="second")
    assert manifest_log.current()["writer"] == "first"


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        Table(spark, f"{tmp_path}/nowhere").read()


def test_materialized_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = get_checkpoint_folder(spark).removeprefix("file:")
    with temporary_folder(spark) as sibling_dir:
        with materialized(spark.range(3)) as df:
            file = df.inputFiles()[0].removeprefix("file://")
            assert file.startswith(checkpoint_dir) and os.path.exists(file)
        assert not os.path.exists(file) and os.path.exists(
            sibling_dir.removeprefix("file:")
        )


@pytest.mark.parametrize(
    "limit", ["1000000", "150"], ids=["one lookup", "one per version"]
)
def test_rows_superseded_by_tail_upserts_are_filtered_without_shuffle(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr("tickerloom.sources.table.MAX_PATCHES", 3)
    table, expected = Table(spark, str(tmp_path), bucket_by="name"), {}
    for version, start_times in enumerate(
        [{"a": 0, "b": 0}, {"a": 90}, {"a": 40, "b": 7}, {"a": 95}]
    ):
        updates = {
            (n, t): version
            for n, start in start_times.items()
            for t in range(start, 100 + version)
        }
        rows = [(*key, value) for key, value in updates.items()]
        updates_df = create_local_df(
            spark, rows, "name string, time int, value int"
        ).coalesce(1)
        table.upsert(updates_df, ["name", "time"], tails=True)
        expected |= updates
    with configured(spark, {BROADCAST_BYTES: limit}):
        current_df = table.read()
    assert (
        not re.search(r"\bExchange", get_physical_plan(current_df))
        and len(table.folders()) == 3
    )
    assert sorted(current_df.collect()) == sorted(
        (*key, value) for key, value in expected.items()
    )

    table.upsert(
        create_local_df(spark, [("a", 1, 9)], updates_df.schema), ["name", "time"]
    )
    expected["a", 1] = 9
    assert sorted(table.read().collect()) == sorted(
        (*key, n) for key, n in expected.items()
    )


def test_tables_and_materialized_data_use_zstd_compression(spark, tmp_path):
    with materialized(spark.range(100)) as df:
        files = (
            df.inputFiles()
            + Table(spark, str(tmp_path)).replace(df).read().inputFiles()
        )
    assert {name.split(".")[-2] for name in files} == {"zstd"}


def test_hidden_column_is_readable_on_request_until_next_write(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace_with(
        spark.sql("SELECT 1 id, 7 note"), "note"
    )
    assert table.read().collect() == [(1,)] and table.read_with("note").collect() == [
        (1, 7)
    ]
    assert table.read_with("other") is None
    table.append(spark.sql("SELECT 2 id"))
    assert (
        sorted(table.read().collect()) == [(1,), (2,)]
        and table.read_with("note") is None
    )
