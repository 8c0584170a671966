"""Streaming jobs match the reference SQL after incremental input, a mid-batch crash and restart."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import arrow_table, generate_market_data
from tests.support import assert_same_rows, collect_records, run_sql
from tickerloom.queries import streams_sql
from tickerloom.queries.inputs import load_cleaned_market, write_feature_table
from tickerloom.sources.catalog import load
from tickerloom.sources.table import Table, ManifestLog
from tickerloom.streaming import prices, visitors
from tickerloom.streaming.runtime import read_stream


def crash_before_publishing(monkeypatch, table_name, allowed_commits=0):
    """Allow ``allowed_commits`` more table commits, then fail between data write and commit."""
    original_publish = ManifestLog.publish
    remaining_commits = iter(range(allowed_commits))

    def failing_publish(manifest_log, previous, **changes):
        if (
            manifest_log.path.endswith(table_name)
            and next(remaining_commits, None) is None
        ):
            raise OSError("simulated crash")
        original_publish(manifest_log, previous, **changes)

    monkeypatch.setattr(ManifestLog, "publish", failing_publish)


@pytest.fixture
def feed_in_pieces(spark, odd_data, tmp_path, monkeypatch):
    def run(source, start_query, table_name, sql, open_table=None):
        rows = generate_market_data()[source]
        source_dir = tmp_path / f"{source}.parquet"
        output_dir = f"{tmp_path}/out"
        source_dir.mkdir()

        def process_available_files():
            stream_df = read_stream(spark, str(tmp_path), source, files_per_batch=1)
            start_query(stream_df, output_dir).awaitTermination()

        pq.write_table(arrow_table(source, rows[0::3]), source_dir / "0.parquet")
        process_available_files()
        for file_index in (1, 2):
            pq.write_table(
                arrow_table(source, rows[file_index::3]),
                source_dir / f"{file_index}.parquet",
            )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            crash_before_publishing(patch, table_name)
            process_available_files()
        process_available_files()
        sink_table = (
            open_table(spark, output_dir)
            if open_table
            else Table(spark, f"{output_dir}/{table_name}")
        )
        assert_same_rows(
            collect_records(sink_table.read()), run_sql(sql, odd_data).to_pylist()
        )
        return output_dir

    return run


def test_latest_bars(feed_in_pieces):
    sql = streams_sql.STREAM_LATEST_PRICES
    feed_in_pieces("price_updates", prices.track_latest_bars, "latest_bars", sql)


@pytest.mark.usefixtures("at_scale")
def test_indicators(feed_in_pieces):
    sql = streams_sql.STREAM_INDICATORS
    feed_in_pieces(
        "prices", prices.track_indicators, "indicators", sql, prices.indicator_table
    )


def test_labels(spark, odd_data, feed_in_pieces):
    def start_query(updates_df, output_dir):
        return prices.track_labels(
            updates_df, load(spark, odd_data, "prices"), output_dir
        )

    sql = streams_sql.STREAM_MATURED_LABELS
    feed_in_pieces("price_updates", start_query, "labels", sql, prices.label_table)


def test_recommendations(spark, odd_data, feed_in_pieces):
    features_df = Table(
        spark, write_feature_table(load_cleaned_market(spark, odd_data))
    ).read()

    def start_query(requests_df, output_dir):
        models_df = load(spark, odd_data, "linear_models")
        return visitors.answer_stream(requests_df, features_df, models_df, output_dir)

    feed_in_pieces(
        "ticker_requests", start_query, "answers", streams_sql.STREAM_RECOMMENDATIONS
    )


def test_request_counts(spark, odd_data, feed_in_pieces):
    def start_query(requests_df, output_dir):
        return visitors.count_requests(
            requests_df, load(spark, odd_data, "prices"), output_dir
        )

    feed_in_pieces(
        "ticker_requests",
        start_query,
        "hourly_counts",
        streams_sql.STREAM_REQUEST_COUNTS,
    )


def test_form_routing(spark, feed_in_pieces):
    sql = streams_sql.STREAM_FORM_ERRORS
    output_dir = feed_in_pieces(
        "feature_forms", visitors.route_forms, "daily_counts", sql
    )
    valid_df, failed_df = (
        Table(spark, f"{output_dir}/{status}_forms").read()
        for status in ("valid", "failed")
    )
    assert sorted(
        row.form_id for row in valid_df.collect() + failed_df.collect()
    ) == list(range(90))
    assert (
        dict(valid_df.dtypes)["close"] == "double"
        and dict(failed_df.dtypes)["close"] == "string"
    )
