"""Tests on small synthetic datasets with hand-computed expected results."""

import math
import os
from datetime import date, datetime, timedelta

import pytest

from tests.made_up import write_market
from tests.support import collect_column
from tickerloom.operators.drift import monthly_drift
from tickerloom.queries import cleaning, features, prices
from tickerloom.schemas import REPORT_MEASURES, TABLE_SCHEMAS
from tickerloom.session import create_local_df
from tickerloom.sources.catalog import source_fingerprint


def make_timestamp(day_offset, hour=0):
    return datetime(2020, 1, 1, hour) + timedelta(day_offset)


def bars(*rows):
    """Build price rows with sequential IDs from ``(symbol, time, close)`` tuples."""
    return [
        (n, symbol, time, 1.0, close, 1.0, 1.0, 1.0)
        for n, (symbol, time, close) in enumerate(rows)
    ]


def make_price_rows(symbol, closes):
    return [
        (symbol, make_timestamp(day), float(close)) for day, close in enumerate(closes)
    ]


def make_fundamentals_rows(*symbols):
    return [
        (n, s, date(2019, 1, n + 1), *[1.0] * len(REPORT_MEASURES))
        for n, s in enumerate(symbols)
    ]


def make_rating_rows(*rows):
    return [
        (n, symbol, sector, None, *[score] * 5)
        for n, (symbol, sector, score) in enumerate(rows)
    ]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given tables, leaving all other tables empty."""

    def run_query(query, **tables):
        write_market(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, []) | tables)
        return query(spark, str(tmp_path))

    return run_query


@pytest.mark.parametrize("high", [15.28, 11.0, 17.3])
def test_outlier_audit_and_cleaning_agree_at_z_score_threshold(answer, high):
    # Four of the 53 rows have a z-score of sqrt(49 / 4) = 3.5, regardless of their value.
    price_rows = bars(*make_price_rows("A", [10] * 49 + [high] * 4))
    valid_ids = collect_column(
        answer(cleaning.clean_prices, prices=price_rows), "price_id", "price_id"
    )
    outlier_ids = collect_column(
        answer(cleaning.price_outlier_audit, prices=price_rows), "price_id", "price_id"
    )
    assert valid_ids + outlier_ids == list(range(53))


def test_outlier_audit_reports_outlier_column(answer):
    (row,) = answer(
        cleaning.price_outlier_audit,
        prices=bars(*make_price_rows("A", [10] * 16 + [27])),
    ).collect()
    assert (row.price_id, row.column_name, row.value, row.z) == (
        16,
        "close",
        27,
        pytest.approx(4),
    )


def test_daily_movers_rank_the_last_bar_of_each_day(answer):
    price_rows = bars(
        *make_price_rows("UP", [10, 20]),
        ("UP", make_timestamp(1, 15), 22.0),
        *make_price_rows("DOWN", [10, 5]),
    )
    rows = answer(prices.top_daily_movers, prices=price_rows).orderBy("rank").collect()
    assert [(r.symbol, r.ret_1d) for r in rows] == [
        ("DOWN", -0.5),
        ("UP", pytest.approx(0.1)),
    ]


def test_action_rate_by_sector_uses_latest_rating_and_counts_each_example_once(answer):
    price_rows = bars(
        *make_price_rows("A", [10] * 22 + [12]),
        *make_price_rows("B", [10] * 21 + [5]),
        *make_price_rows("C", [10] * 22),
    )
    rating_rows = make_rating_rows(
        ("A", "Old", 99.0),
        ("A ", "Fuels", 10.0),
        ("B", "Fuels", 40.0),
        ("c", "Food", 1.0),
    )
    result_df = answer(
        prices.action_rate_by_sector, prices=price_rows, esg_ratings=rating_rows
    )
    assert sorted(result_df.collect()) == [
        ("Fuels", date(2020, 1, 1), 3, 2, 2, 2 / 3, 20.0),
        ("unknown", date(2020, 1, 1), 1, 1, 0, 0.0, None),
    ]


def test_symbol_coverage_counts_ticker_variants_and_joined_rows(answer):
    tables = {
        "prices": bars(
            *make_price_rows("A", [1, 2]),
            *make_price_rows("a\t", [3]),
            *make_price_rows("B.B", [4]),
            *make_price_rows(" ", [5]),
        ),
        "fundamentals": make_fundamentals_rows("A", " A"),
        "esg_ratings": make_rating_rows(("A", None, 1.0), ("B-B", None, 1.0)),
    }
    assert sorted(answer(cleaning.symbol_coverage, **tables).collect()) == [
        ("A", 3, 2, 1, 3, 6, True),
        ("B-B", 0, 0, 1, 1, 0, False),
        ("B.B", 1, 0, 0, 1, 1, False),
    ]


def test_audits_report_row_attrition_and_label_distortion(answer):
    # Joining two reports fans A's 30 bars out to 60 rows. Rows 5 to 59 are complete and those up to
    # 38 are labelled (bars 2 to 19). The horizon spans 10 or 11 bars, so only the second duplicate
    # of each bar has a nonzero return. Raw returns are 0.5%, but standardised ones are large.
    alternating_prices = make_price_rows("A", [100.5, 100] * 15)
    tables = {
        "prices": bars(
            *alternating_prices,
            *make_price_rows("B", [100]),
            *make_price_rows("C", [100.5]),
            *make_price_rows("D", [9000]),
        ),
        "fundamentals": make_fundamentals_rows("A", "A", "B"),
        "esg_ratings": make_rating_rows(("A", None, 1.0)),
    }
    assert sorted(answer(features.feature_row_attrition, **tables).collect()) == [
        ("incomplete", 2, 1, 4),
        ("no_rating", 1, 1, 1),
        ("no_report", 1, 1, 1),
        ("outlier", 1, 1, 0),
        ("trained", 18, 1, 36),
        ("unlabelled", 10, 1, 20),
    ]
    # Bars 0 to 8 have a ground-truth label (Hold), so rows 5 to 17 are compared.
    assert answer(features.label_distortion_audit, **tables).collect() == [
        ("A", 13, 7, 7, 0, 7 / 13)
    ]


def test_daily_bars_deduplicate_aggregate_and_forward_fill(answer):
    price_rows = bars(
        *[
            ("a ", make_timestamp(0, 9), 10.0),
            ("A", make_timestamp(0, 16), 11.0),
            ("A", make_timestamp(0, 16), 12.0),
        ],
        *[
            ("A", make_timestamp(0, 17), math.nan),
            ("B", make_timestamp(2), None),
            ("A", make_timestamp(5), None),
            (" ", make_timestamp(3), 1.0),
        ],
    )
    result_df = answer(prices.daily_bars_build, prices=price_rows)
    columns = "symbol", "day(trade_day)", "n_bars", "close", "volume", "close_filled"
    assert sorted(result_df.selectExpr(*columns).collect()) == [
        ("A", 1, 3, 12.0, 3.0, False),
        ("A", 3, 0, 12.0, None, True),
        ("A", 6, 1, 12.0, 1.0, True),
        ("B", 3, 1, None, 1.0, False),
    ]


def test_monthly_drift_computes_psi_against_baseline_deciles(spark):
    rows = [(make_timestamp(-1), float(n)) for n in range(1, 11)] + [
        (make_timestamp(3), 1.0),
        (make_timestamp(4), 99.0),
        (None, 5.0),
    ]
    df = create_local_df(spark, rows, "date timestamp_ntz, x double")
    (row,) = monthly_drift(df, ["x"], make_timestamp(0)).collect()
    assert (row.base_counts, row.month_counts) == ([1] * 10, [1] + [0] * 8 + [1])
    psi_terms = [(p - 0.1) * math.log(p / 0.1) for p in [1.5 / 7] * 2 + [0.5 / 7] * 8]
    assert row.psi == pytest.approx(sum(psi_terms))
    assert monthly_drift(df, ["x"], make_timestamp(-9)).collect() == []


def test_source_fingerprint_detects_same_size_overwrite_of_nested_file(spark, tmp_path):
    file = tmp_path / "prices.parquet/year=2020/part.parquet"
    file.parent.mkdir(parents=True)
    file.write_text("old")
    os.utime(file, (0, 0))
    old_fingerprint = source_fingerprint(spark, str(tmp_path), "prices")
    file.write_text("new")
    assert source_fingerprint(spark, str(tmp_path), "prices") != old_fingerprint
