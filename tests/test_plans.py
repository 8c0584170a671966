"""Test that prices are shuffled only once, even when no table is small enough to broadcast."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, sin, spark_partition_id

from tests.support import (
    assert_same_rows,
    configured,
    get_physical_plan,
    collect_records,
)
from tickerloom.operators import segments
from tickerloom.operators.labels import LabelRule
from tickerloom.operators.ordering import latest_rows
from tickerloom.plans.audits import row_attrition
from tickerloom.plans.companies import prepare_reports_for_join
from tickerloom.plans.features import (
    FEATURE_COLUMNS,
    latest_features,
    merge_sources,
    build_merged_features,
    build_next_row_examples,
    store_merged_features,
    stored_training_set,
    build_training_set,
)
from tickerloom.session import BROADCAST_BYTES, SEGMENT_ROWS
from tickerloom.sources.catalog import load_market
from tickerloom.sources.scratch import materialize


def count_price_shuffles(df):
    """Count the shuffles between the single prices scan and the root of the physical plan."""
    lines = get_physical_plan(df).splitlines()
    (scan_index,) = [
        i for i, line in enumerate(lines) if "FileScan" in line and "price_id" in line
    ]
    count, depth = 0, len(lines[scan_index])
    for line in reversed(lines[: scan_index + 1]):
        node = line.lstrip(" :+-")
        if len(line) - len(node) < depth:
            count = count + node.startswith("Exchange")
            depth = len(line) - len(node)
    return count


@pytest.fixture(params=["1000000", "40"], ids=["even keys", "hot keys"])
def market(request, spark, odd_data):
    no_broadcast_conf = {
        BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, no_broadcast_conf | {SEGMENT_ROWS: request.param}):
        yield load_market(spark, odd_data)


def test_merge_sources_shuffles_prices_once(market):
    assert count_price_shuffles(merge_sources(market)) == 1


def test_logistic_set_samples_prices_before_join_and_shuffles_them_once(
    market, monkeypatch
):
    sampled_plans = []
    original_hot_keys = segments.hot_keys

    def spy(df, *args, **kwargs):
        sampled_plans.append(get_physical_plan(df))
        return original_hot_keys(df, *args, **kwargs)

    monkeypatch.setattr(segments, "hot_keys", spy)
    examples = build_next_row_examples(
        market, prepare_reports_for_join(market["fundamentals"]), LabelRule(1)
    )
    assert count_price_shuffles(examples) == 1
    assert len(sampled_plans) == 1 and "Join" not in sampled_plans[0]


@pytest.fixture
def multiplied(spark, odd_data):
    """Yield synthetic tables where each price joins five reports, far above the 500-row task target."""
    num_symbols = 100 * spark.sparkContext.defaultParallelism
    market = {name: df.limit(1) for name, df in load_market(spark, odd_data).items()}

    def replicate_rows(name, rows_per_symbol, join_key, **columns):
        df = spark.range(num_symbols * rows_per_symbol).crossJoin(market[name])
        columns = {c: "1d" for c, dtype in df.dtypes if dtype == "double"} | columns
        columns |= {
            market[name].columns[0]: "id",
            join_key: f"concat('S', id % {num_symbols})",
        }
        return df.withColumns({c: F.expr(expr) for c, expr in columns.items()}).drop(
            "id"
        )

    with configured(
        spark, {SEGMENT_ROWS: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield {
            "prices": replicate_rows("prices", 10, "symbol", close="2 + sin(id)"),
            "fundamentals": replicate_rows("fundamentals", 5, "ticker_symbol"),
            "esg_ratings": replicate_rows("esg_ratings", 1, "symbol"),
        }


def test_partitions_are_sized_by_post_join_row_count(multiplied):
    partition_sizes = (
        build_merged_features(multiplied)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 1500


def test_high_fanout_symbol_is_sorted_across_multiple_partitions(spark, multiplied):
    def append_rows(name, num_rows, **columns):
        df = multiplied[name]
        extra_df = spark.range(num_rows).crossJoin(df.filter(col(df.columns[0]) == 0))
        columns |= {df.columns[0]: -1 - col("id")}
        return materialize(df.union(extra_df.withColumns(columns).drop("id")))

    # One synthetic symbol has a small share of the prices but fans out to 60,000 joined rows.
    market = multiplied | {
        "prices": append_rows("prices", 590, close=2 + sin("id")),
        "fundamentals": append_rows("fundamentals", 95),
    }
    with configured(spark, {SEGMENT_ROWS: "1000"}):
        ordered_df = build_merged_features(market, ordered=True)
        rows = collect_records(ordered_df.withColumn("task", spark_partition_id()))
    assert max(Counter(row["task"] for row in rows).values()) < 15_000
    keys = [(row["symbol"], row["price_id"], row["report_id"]) for row in rows]
    assert len(keys) > 60_000 and keys == sorted(keys)
    assert_same_rows(rows, collect_records(build_merged_features(market)))


def test_attrition_join_partition_count_scales_with_price_count(spark, multiplied):
    counts = re.findall(
        r"partitioning\(price_id#\w+, (\d+)\)",
        get_physical_plan(row_attrition(multiplied)),
    )
    assert (
        list(map(int, counts))
        == [max(2 * spark.sparkContext.defaultParallelism, 8)] * 2
    )


def test_ordered_features_use_one_shuffle_with_mixed_case_symbols(market):
    def add_lowercase_copies(df, join_key):
        id_col = df.columns[0]
        return df.union(
            df.withColumns({join_key: lower(join_key), id_col: -1 - col(id_col)})
        )

    mixed_case_symbol = F.expr("IF(price_id % 9 = 0, lower(symbol), symbol)")
    market = {
        "prices": market["prices"]
        .dropna(subset=["date"])
        .filter("close BETWEEN 0 AND 1e9"),
        "fundamentals": add_lowercase_copies(market["fundamentals"], "ticker_symbol"),
        "esg_ratings": add_lowercase_copies(market["esg_ratings"], "symbol"),
    }
    market["prices"] = market["prices"].withColumn("symbol", mixed_case_symbol)
    ordered_df = build_merged_features(market, ordered=True)
    assert count_price_shuffles(ordered_df) == 1
    rows = collect_records(ordered_df)
    keys = [(row["symbol"], row["date"], row["price_id"]) for row in rows]
    assert keys and keys == sorted(keys)
    assert_same_rows(rows, collect_records(build_merged_features(market)))


def test_latest_features_sorts_only_rows_on_latest_date_per_symbol(
    spark, odd_data, monkeypatch
):
    features_df = materialize(build_merged_features(load_market(spark, odd_data)))
    expected = collect_records(latest_features(features_df, single_pass=True))
    symbol_date_counts = []

    def spy(df, *args):
        symbol_date_counts.append(df.select("symbol", "date").distinct().count())
        return latest_rows(df, *args)

    monkeypatch.setattr("tickerloom.plans.features.latest_rows", spy)
    assert_same_rows(collect_records(latest_features(features_df)), expected)
    assert expected and symbol_date_counts == [len(expected)]


@pytest.mark.parametrize(
    "kept", ["id NOT IN (0, 70, 71, 500)", "id % 3 = 1", "id > 900", "false"]
)
def test_reindex_produces_contiguous_ids(spark, kept):
    lines_df = (
        spark.range(1000).filter(kept).withColumn("line", col("id")).repartition(3)
    )
    rows = sorted(segments.reindex_contiguous(lines_df, "id").collect())
    assert rows == list(enumerate(sorted(row.line for row in lines_df.collect())))


def test_reindex_does_not_shuffle_rows_far_from_id_gap(spark):
    lines_df = spark.range(1000, numPartitions=4).filter("id != 500")
    rows = (
        segments.reindex_contiguous(lines_df, "id")
        .select("id", spark_partition_id())
        .collect()
    )
    assert sorted(Counter(partition_id for _, partition_id in rows).values()) == [
        31,
        230,
        238,
        250,
        250,
    ]


def test_training_set_reuses_feature_table_when_label_rule_matches(
    spark, market, tmp_path
):
    market = market | {"prices": market["prices"].filter("close BETWEEN 0 AND 1e9")}
    stored_df = store_merged_features(market, str(tmp_path), LabelRule())
    assert stored_df.columns == [*FEATURE_COLUMNS, "period_ending"]
    for rule, expect_reuse in ((LabelRule(), True), (LabelRule(threshold=0.05), False)):
        with stored_training_set(market, str(tmp_path), rule) as examples:
            assert (
                set(examples.inputFiles()) == set(stored_df.inputFiles())
            ) == expect_reuse
            expected = sorted(map(repr, build_training_set(market, rule).collect()))
            assert expected and sorted(map(repr, examples.collect())) == expected
