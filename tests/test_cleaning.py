"""Tests for quantiles, cleaning and profiling, using small examples and NumPy references."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.made_up import write_market
from tests.support import collect_column, collect_records
from tickerloom.operators import cleaning
from tickerloom.operators.columns import SchemaError
from tickerloom.operators.profiling import box_stats, histogram
from tickerloom.operators.quantiles import exact_quantiles
from tickerloom.plans.cleaning import (
    clean_sources,
    impute_prices_approximately,
    load_fill_values,
)
from tickerloom.plans.profiling import write_histograms
from tickerloom.queries.cleaning import approx_column_quartiles
from tickerloom.queries.prices import approx_sector_box_stats, price_returns
from tickerloom.schemas import OHLCV_COLUMNS
from tickerloom.session import create_local_df
from tickerloom.sources.catalog import load
from tickerloom.sources.table import Table


def make_numeric_df(spark, values):
    rows = [(index, value, 0.1) for index, value in enumerate(values)]
    return create_local_df(spark, rows, "id int, x double, constant double")


def finite_values(data_dir, table, column):
    values = pd.read_parquet(f"{data_dir}/{table}.parquet")[column]
    return values[np.isfinite(values)].to_numpy()


def assert_near_quantile(estimate, values, probability):
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng = np.random.default_rng(0)
    n = 70_000
    columns = {
        "heavy_tails": rng.standard_cauchy(n) ** 7,
        "narrow": 1e9 + rng.random(n) ** 9,
        "mostly_equal": np.where(rng.random(n) < 0.6, -0.0, rng.normal(size=n)),
        "extreme": rng.choice([-1.7e308, -5e-324, 5e-324, 1e-310, 1.7e308], n),
        "gappy": np.where(rng.random(n) < 0.5, np.inf, rng.integers(0, 9, n)),
    }
    df = spark.createDataFrame(pd.DataFrame(columns | {"empty": np.nan}))
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    actual = exact_quantiles(df, df.columns, probabilities)
    assert actual.pop("empty") == [None] * len(probabilities)
    for name, values in columns.items():
        expected = np.quantile(values[np.isfinite(values)], probabilities)
        assert actual[name] == pytest.approx(expected, rel=1e-14, abs=0), name


def test_impute_median_uses_interpolated_median_of_fitted_rows(spark):
    df = make_numeric_df(spark, [1, 2, 3, 10, None, math.nan, -math.inf])
    assert collect_column(cleaning.impute_median(df, ["x"]), "x", "id")[4:] == [2.5] * 3
    assert (
        collect_column(
            cleaning.impute_median(df, ["x"], df.where("id < 2")), "x", "id"
        )[4]
        == 1.5
    )


def test_impute_mode_breaks_ties_by_smallest_value(spark):
    df = create_local_df(
        spark, enumerate(["b", "a", "b", "a", None]), "id int, text string"
    )
    assert collect_column(cleaning.impute_mode(df, ["text"]), "text", "id")[-1] == "a"


@pytest.mark.parametrize(("zeros", "kept"), [(13, 13), (12, 13)])
def test_drop_outliers_uses_population_stddev_and_ignores_constant_columns(
    spark, zeros, kept
):
    df = make_numeric_df(spark, [0] * zeros + [100])
    assert cleaning.drop_outliers(df, ["x", "constant"]).count() == kept


def test_standardize_uses_population_stddev_and_zeroes_constant_columns(spark):
    scaled_df = cleaning.standardize(
        make_numeric_df(spark, [1, 2, 3, 10]), ["x", "constant"]
    )
    expected = [-0.848528, -0.565685, -0.282843, 1.697056]
    assert collect_column(scaled_df, "x", "id") == pytest.approx(expected, abs=1e-6)
    assert collect_column(scaled_df, "constant", "id") == [0.0] * 4


def test_moments_ignore_missing_values_and_are_numerically_stable(spark):
    values = 1e9 + np.random.default_rng(1).random(5000)
    moments = cleaning.column_moments(
        make_numeric_df(spark, [*values, None, math.nan]), ["x"]
    )["x"]
    assert (moments.n, moments.n_missing) == (5000, 2)
    assert moments.mean == pytest.approx(math.fsum(values) / len(values), rel=1e-15)
    assert moments.sd == pytest.approx(values.std(), rel=1e-6)


def test_fitted_cleaner_round_trips_through_dataframe(spark, odd_data):
    reports = load(spark, odd_data, "fundamentals")
    cleaner = cleaning.Cleaner.fit(
        reports, reports.columns[-4:], ["ticker_symbol"], z_limit=2.0
    )
    assert cleaning.Cleaner.from_frame(cleaner.to_frame(spark)) == cleaner


def test_nothing_is_written_if_source_column_is_missing(spark, tmp_path):
    write_market(tmp_path)
    ratings_path = tmp_path / "esg_ratings.parquet"
    pd.read_parquet(ratings_path).drop(columns="gov_risk").to_parquet(ratings_path)
    with pytest.raises(SchemaError, match="esg_ratings lacks the columns: gov_risk"):
        clean_sources(spark, str(tmp_path), f"{tmp_path}/cleaned")
    assert not (tmp_path / "cleaned").exists()


def test_histogram_keeps_empty_bins_includes_max_and_widens_constant_range(spark):
    df = make_numeric_df(spark, [1, 2, 3, 10, None])
    assert histogram(df, "x", bins=3).collect() == [
        (0, 1, 4, 3),
        (1, 4, 7, 0),
        (2, 7, 10, 1),
    ]
    assert collect_column(histogram(df, "constant", bins=2), "n", "bin") == [0, 5]
    assert histogram(df.where("id = 4"), "x").isEmpty()


def test_whiskers_never_end_inside_the_box(spark):
    assert box_stats(make_numeric_df(spark, [1, 2, 3, 10]), "x").collect() == [
        (4, 1.75, 2.5, 4.75, 1, 4.75, 1)
    ]


def test_missing_and_non_numeric_tables_are_logged_and_skipped(spark, tmp_path, caplog):
    Table(spark, f"{tmp_path}/prices").replace(
        make_numeric_df(spark, [1, 2]).drop("id")
    )
    Table(spark, f"{tmp_path}/esg_ratings").replace(
        spark.sql("SELECT 1 AS rating_id, 'a' AS text")
    )
    assert {
        row["source"] for row in collect_records(write_histograms(spark, str(tmp_path)))
    } == {"prices"}
    assert "fundamentals: there is no such table" in caplog.text
    assert "esg_ratings: it has no numeric column" in caplog.text


def test_approx_quartiles_are_within_rank_error_bound(spark, odd_data):
    profile = collect_records(approx_column_quartiles(spark, odd_data))
    assert len(profile) == 34
    for row in profile:
        values = finite_values(odd_data, row["source"], row["column_name"])
        assert row["n"] == len(values)
        if not len(values):
            assert row["median"] is None and row["min_value"] is None
            continue
        assert (row["min_value"], row["max_value"]) == (values.min(), values.max())
        for name, probability in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert_near_quantile(row[name], values, probability)


def test_approx_imputation_changes_only_missing_values(spark, odd_data, tmp_path):
    prices = load(spark, odd_data, "prices")
    imputed = {
        r["price_id"]: r
        for r in collect_records(impute_prices_approximately(prices, str(tmp_path)))
    }
    medians = load_fill_values(spark, f"{tmp_path}/price_medians")
    for name in OHLCV_COLUMNS:
        assert_near_quantile(
            medians[name], finite_values(odd_data, "prices", name), 0.5
        )
    for row in collect_records(prices):
        fill_values = {
            c: medians[c]
            for c in OHLCV_COLUMNS
            if row[c] is None or not math.isfinite(row[c])
        }
        assert imputed[row["price_id"]] == row | fill_values | {
            "n_filled": len(fill_values)
        }


@pytest.mark.usefixtures("either_scale")
def test_sector_box_stats_count_outliers_exactly_given_approx_quartiles(
    spark, odd_data
):
    ratings = sorted(
        load(spark, odd_data, "esg_ratings").dropna(subset=["symbol"]).collect()
    )
    sectors = {rating.symbol.strip(): rating.sector for rating in ratings}
    returns = (
        price_returns(spark, odd_data).toArrow().to_pandas().dropna(subset="ret_1d")
    )
    groups = returns.groupby(
        [returns.symbol.map(sectors).fillna("unknown"), returns.date.dt.year]
    )
    boxes = approx_sector_box_stats(spark, odd_data).collect()
    assert len(boxes) == groups.ngroups
    for box in boxes:
        values = groups.get_group((box.sector, box.year))["ret_1d"].to_numpy()
        for estimate, probability in (
            (box.q1, 0.25),
            (box.median, 0.5),
            (box.q3, 0.75),
        ):
            assert_near_quantile(estimate, values, probability)
        fence_margin = 1.5 * (box.q3 - box.q1)
        inliers = values[
            (values >= box.q1 - fence_margin) & (values <= box.q3 + fence_margin)
        ]
        assert (box.n, box.n_outliers) == (len(values), len(values) - len(inliers))
        assert (box.whisker_low, box.whisker_high) == (inliers.min(), inliers.max())
