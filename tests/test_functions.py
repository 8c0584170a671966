"""Edge-case tests for column expressions."""

import math
import sys
from datetime import datetime

from pyspark.sql.functions import lit

from tests.made_up import DST_GAP_TIMESTAMP
from tickerloom.functions import dates, numbers, text


def evaluate(spark, function, values):
    return list(
        spark.range(1).select(*(function(lit(value)) for value in values)).first()
    )


def test_whitespace_characters_match_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = (
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    )
    assert text.WHITE_SPACE == "".join(whitespace)


def test_normalize_ticker_trims_only_surrounding_whitespace(spark):
    raw_tickers = [
        text.WHITE_SPACE + "brk b" + text.WHITE_SPACE,
        text.WHITE_SPACE,
        "",
        "nan",
    ]
    assert evaluate(spark, text.normalize_ticker, raw_tickers) == [
        "BRK B",
        None,
        None,
        "NAN",
    ]


def test_parse_decimal_accepts_only_decimal_literals(spark):
    inputs = [".5", "5.", " +1E3 ", "1e999", "1.5d", "0x1p3", "nan", ".", "1\n", ""]
    assert (
        evaluate(spark, numbers.parse_decimal, inputs)
        == [0.5, 5, 1000, math.inf] + [None] * 6
    )


def test_exceeds_threshold_is_strict_and_uses_absolute_value(spark):
    actual = evaluate(
        spark, lambda x: numbers.exceeds_threshold(x, 0.01), [0.01, -0.011, None]
    )
    assert actual == [0, 1, None]


def test_hour_start_does_not_shift_timestamp_in_dst_gap(spark):
    df = spark.range(1).select(
        dates.timestamp_ntz_literal(DST_GAP_TIMESTAMP).alias("time")
    )
    assert df.select(dates.hour_start("time")).first()[0] == datetime(2019, 3, 10, 2)
