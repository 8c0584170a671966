"""Ordered series operations match a sequential reference, regardless of segmentation."""

import random

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support import (
    assert_same_rows,
    approx_equal,
    collect_column,
    collect_records,
)
from tickerloom.operators import indicators
from tickerloom.operators.custom import transform_series
from tickerloom.operators.labels import LabelRule, action_labels, next_row_labels
from tickerloom.operators.segments import SEGMENT_COL, with_positions
from tickerloom.operators.series import KeyedSeries
from tickerloom.session import SEGMENT_ROWS, create_local_df


def table(spark, **closes):
    rows = [
        (key, day, close)
        for key, series in closes.items()
        for day, close in enumerate(series)
    ]
    random.Random(1).shuffle(rows)
    return create_local_df(spark, rows, "symbol string, date int, close double")


def make_series(spark, closes, max_offset=0):
    return KeyedSeries.of(table(spark, only=closes), "symbol", ["date"], max_offset)


def random_walk_with_gaps(length):
    """Generate close prices with scattered nulls and one null run spanning several segments."""
    rng = random.Random(length)
    return [
        None if rng.random() < 0.1 or 200 < day < 390 else float(rng.randrange(0, 20))
        for day in range(length)
    ]


def test_indicators_match_worked_example(spark):
    df = indicators.with_indicators(
        make_series(spark, [10, 11, 12, 11, 13, 13, 12, 15])
    ).rows
    actual = {
        name: collect_column(df, name, "date")
        for name in ("ret_2d", "vol_5d", "accel", "rsi_14")
    }
    expected = {
        "ret_2d": [None, None, 0.2, 0, 0.083333, 0.181818, -0.076923, 0.153846],
        "vol_5d": [None, None, None, None, 1.140175, 1, 0.836660, 1.483240],
        "accel": [None, None, 0, -2, 3, -2, -1, 4],
        "rsi_14": [
            None,
            None,
            None,
            64.168190,
            79.776173,
            79.776173,
            63.688938,
            78.013278,
        ],
    }
    for name, values in expected.items():
        assert actual[name] == pytest.approx(values, abs=1e-6), name


@pytest.mark.parametrize(
    ("closes", "name", "expected"),
    [
        ([10, None, 12], "ret_1d", [None, 0, 0.2]),
        ([0, 5], "ret_1d", [None, None]),
        ([1, 2, 3], "rsi_14", [None, None, None]),
        ([3, 2, 1], "rsi_14", [None, 0, 0]),
        ([None, 1, 1, 1, 1, 2], "momentum_5d", [None] * 6),
    ],
)
def test_indicators_handle_nulls_zeros_and_monotonic_prices(
    spark, closes, name, expected
):
    df = indicators.with_indicators(make_series(spark, closes)).rows
    assert approx_equal(collect_column(df, name, "date"), expected)


def test_constant_prices_have_exactly_zero_volatility(spark):
    df = indicators.with_rolling_stats(make_series(spark, [0.1] * 6)).rows
    assert collect_column(df, "vol_5d", "date") == [None] * 4 + [0.0, 0.0]


def test_label_functions_share_float_rounding_and_differ_on_last_row(spark):
    series = make_series(spark, [100, 101, 101])
    assert collect_column(
        action_labels(series, LabelRule(horizon=1)), "label", "date"
    ) == [1, 0]
    assert collect_column(next_row_labels(series), "label", "date") == [1, 0, 0]


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("alpha", [1 / 14, 0.001, 1.0])
def test_shift_forward_fill_and_ema_match_sequential_reference(spark, alpha):
    closes = {
        "hot": random_walk_with_gaps(900),
        "warm": random_walk_with_gaps(150),
        "cold": random_walk_with_gaps(9),
    }
    result = (
        KeyedSeries.of(table(spark, **closes), "symbol", ["date"], reach=50)
        .shift(earlier={"back": ("close", 50)}, later={"ahead": ("close", 33)})
        .with_columns({"filled": col("close"), "smoothed": expr("nvl(close, -3D)")})
        .accumulate(filled=["filled"], smoothed=["smoothed"], alpha=alpha)
    )
    expected = []
    for symbol, values in closes.items():
        filled = smoothed = None
        for day, close in enumerate(values):
            filled, value = (filled, -3.0) if close is None else (close, close)
            smoothed = (
                value if smoothed is None else (1 - alpha) * smoothed + alpha * value
            )
            expected.append(
                {
                    "symbol": symbol,
                    "date": day,
                    "back": values[day - 50] if day >= 50 else None,
                    "ahead": values[day + 33] if day + 33 < len(values) else None,
                    "filled": filled,
                    "smoothed": smoothed,
                }
            )
    assert_same_rows(collect_records(result.rows), expected)


@pytest.mark.usefixtures("either_scale")
def test_rsi_stays_defined_over_long_constant_price_run(spark):
    df = indicators.with_rsi(make_series(spark, [5, 6] + [4] * 25_000)).rows
    assert df.where(
        "date > 1 AND (rsi_14 IS NULL OR rsi_14 NOT BETWEEN 0 AND 100)"
    ).isEmpty()


def test_shift_rejects_offset_above_maximum(spark):
    with pytest.raises(ValueError, match="reach"):
        make_series(spark, [1, 2]).shift(later={"far": ("close", 33)})


def test_skewed_key_with_single_date_is_segmented_evenly(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 500) AS key", "0 AS day", "id"
    )
    spark.conf.set(SEGMENT_ROWS, "1000")
    try:
        series = KeyedSeries.of(df, "key", ["day", "id"])
    finally:
        spark.conf.unset(SEGMENT_ROWS)
    segment_sizes_df = series.frame.groupBy("key", SEGMENT_COL).count()
    assert segment_sizes_df.agg(F.max("count")).first()[0] < 2000
    assert (
        series.shift(earlier={"before": ("id", 1)})
        .rows.where("key IS NULL AND NOT before <=> nullif(id - 3, -3)")
        .isEmpty()
    )


def test_short_series_is_segmented_for_join_fan_out(spark):
    left_df = spark.range(600).selectExpr("id % 2 AS key", "id")
    right_df = spark.range(2001).selectExpr("bigint(id = 0) AS key", "id AS copy")
    joined = KeyedSeries.of(left_df, "key", ["id"], joined=right_df).join(
        right_df, "inner", ["copy"]
    )
    assert (
        joined.frame.groupBy("key", SEGMENT_COL).count().agg(F.max("count")).first()[0]
        < 200_000
    )
    shifted_df = joined.shift(earlier={"before": ("copy", 1)}).rows.where(
        "key = 0 AND id > 0"
    )
    assert shifted_df.where("NOT before <=> IF(copy = 1, 2000, copy - 1)").isEmpty()


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("length", [0, 3, 700])
def test_positions_follow_sort_order_with_nulls_last(spark, length):
    rows = list(enumerate(random_walk_with_gaps(length)))
    indexed_df = with_positions(
        create_local_df(spark, rows, "id int, x double"), ["x", "id"], length
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, row[0]))
    expected = [
        {"id": row[0], "position": position} for position, row in enumerate(sorted_rows)
    ]
    assert_same_rows(collect_records(indexed_df), expected)


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "formula, memory",
    [
        (lambda close: close.rolling(200, 1).mean(), lambda pdf: pdf.tail(199)),
        (
            lambda close: close.cumsum(),
            lambda pdf: pdf.tail(1).assign(close=pdf.close.sum()),
        ),
        (lambda close: close.rank(), None),
    ],
    ids=["200-row mean", "running sum", "indivisible"],
)
def test_transform_series_on_skewed_key_matches_pandas(spark, formula, memory):
    def apply_formula(pdf):
        return pd.DataFrame({"result": formula(pdf["close"])})

    df = table(spark, hot=random_walk_with_gaps(600), cold=[1, 2, 3])
    sorted_pdf = df.toPandas().sort_values("date")
    expected = sorted_pdf.assign(
        result=sorted_pdf.groupby("symbol")["close"].transform(formula)
    )
    result_df = transform_series(
        df, "symbol", ["date"], apply_formula, "result double", memory
    )
    assert_same_rows(
        collect_records(result_df),
        pa.table(expected.reset_index(drop=True)).to_pylist(),
    )


def test_transform_series_rejects_changed_row_count(spark):
    def drop_first_row(pdf):
        return pd.DataFrame({"total": pdf["close"][1:]})

    df = table(spark, a=[1, 2, 3])
    result_df = transform_series(df, "symbol", ["date"], drop_first_row, "total double")
    with pytest.raises(PythonException, match="turned 3 rows into 2"):
        result_df.collect()
