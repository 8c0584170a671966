"""Test source mixing: per-source targets, sampling rates and rounding to copy counts."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import documents, sorted_tuples
from tickerloom.llm.mixing import MixSettings, capped_targets, fit_mix

SCHEMA = "doc_id long, text string, source string, quality double"
SETTINGS = MixSettings(weights=(5, 2, 1), budget=1.2)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["B", "a", "hot", "hot", "hot", "é", None]
    samples = (
        (rng.choice(sources), int(rng.lognormvariate(3, 1))) for _ in range(3000)
    )
    return [
        (
            n,
            "w " * (size * 2 if source == "a" else size),
            source,
            rng.random() + (source == "B"),
        )
        for n, (source, size) in enumerate(samples)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return fit_mix(documents(spark, rows, SCHEMA), SETTINGS, [col("quality")])


@pytest.fixture(scope="module")
def table(mix, rows):
    allocation_pdf = (
        mix.allocation().toPandas().sort_values("doc_id").fillna({"source": "null"})
    )
    return allocation_pdf.assign(
        quality=[row[3] for row in rows], length=np.log1p(allocation_pdf["size"])
    )


def test_excess_is_redistributed_until_no_source_exceeds_cap():
    sizes = np.array([10, 25, 100, 0])
    weights = np.array([5.0, 2.0, 1.0, 5.0])
    assert capped_targets(sizes, weights, 150, 2).tolist() == [20, 50, 80, 0]
    assert capped_targets(sizes, weights, 1000, 2).tolist() == [20, 50, 200, 0]


def test_rates_meet_targets_and_rounding_error_is_within_half_a_document(table):
    assert table.groupby("source").target.first().sum() == pytest.approx(
        1.2 * table["size"].sum()
    )
    for _, source_pdf in table.groupby("source"):
        target = source_pdf.target.iloc[0]
        sizes = source_pdf["size"]
        assert source_pdf.rate @ sizes == pytest.approx(target, rel=1e-6)
        assert abs(source_pdf.copies @ sizes - target) <= sizes.max() / 2
    assert ((table.copies - table.rate).abs() < 1).all() and table.copies.max() == 2


def test_rates_follow_single_exponential_tilt_that_limits_covariate_drift(table):
    uncapped_pdf = table[table.rate < 2]
    source_indicators = [
        uncapped_pdf.source == name for name in uncapped_pdf.source.unique()
    ]
    design_matrix = np.column_stack(
        [*source_indicators, uncapped_pdf.length, uncapped_pdf.quality]
    ).astype(float)
    assert np.linalg.lstsq(design_matrix, np.log(uncapped_pdf.rate))[
        1
    ] == pytest.approx(0, abs=1e-12)

    def compute_drift(rates):
        covariates = table[["length", "quality"]]
        means = [
            np.average(covariates, 0, table["size"] * weights) for weights in (rates, 1)
        ]
        return math.dist(*(mean / covariates.std() for mean in means))

    assert (
        compute_drift(table.rate) < compute_drift(table.target / table.source_size) / 5
    )


def test_mix_is_independent_of_partitioning_and_copies_rows_unmodified(
    spark, rows, table
):
    docs = documents(spark, rows[::-1], SCHEMA, partitions=7)
    mixed_df = fit_mix(docs, SETTINGS, [col("quality")]).documents()
    assert mixed_df.columns == docs.columns
    expected = [row for row, copies in zip(rows, table.copies) for _ in range(copies)]
    assert sorted_tuples(row[:4] for row in mixed_df.collect()) == sorted_tuples(
        expected
    )


def test_handles_edge_cases_with_weights_keyed_by_source(spark):
    rows = [(1, "a b", "x", None), (1, "a b", "x", None), (None, "c d e f", None, 1.0)]
    rows += [(2, None, "void", 1.0), (3, "", "void", 1.0), (4, "g h", "unwanted", 1.0)]
    settings = MixSettings({"x": 1, None: 9, "void": 5}, budget=1.2)
    allocation_df = fit_mix(
        documents(spark, rows, SCHEMA), settings, [col("quality")]
    ).allocation()
    expected = [
        (1, 4.0, 1),
        (1, 4.0, 1),
        (None, 8.0, 2),
        (2, 0.0, 0),
        (3, 0.0, 0),
        (4, 0.0, 0),
    ]
    assert sorted_tuples(
        allocation_df.select("doc_id", "target", "copies").collect()
    ) == sorted_tuples(expected)
