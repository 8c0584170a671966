"""Tests for plain CSV import and export: input splits, record order, extra columns and reruns."""

import csv
import io
import random

import pandas as pd
import pytest

from tests.support import collect_column, configured, collect_records
from tickerloom.plans.prices import export_sorted
from tickerloom.schemas import MARKET_SOURCES, TABLE_SCHEMAS, source_header
from tickerloom.session import FILE_ROWS
from tickerloom.sources.catalog import load, load_market
from tickerloom.sources.table import Table
from tickerloom.sources.text_files import read_csv_lines

HEADER = "date,symbol,open,close,low,high,volume"
SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.fixture(scope="module")
def raw_files(odd_data, tmp_path_factory):
    """Write the synthetic sources to CSV as an external tool would, with two extra price columns."""
    raw_dir = tmp_path_factory.mktemp("raw")
    for name in MARKET_SOURCES:
        pdf = pd.read_parquet(f"{odd_data}/{name}.parquet")[
            TABLE_SCHEMAS[name].names[1:]
        ]
        pdf = pdf.replace([float("inf"), -float("inf")], float("nan"))
        if name == "prices":
            pdf = pdf.assign(
                date=pdf.date.dt.floor("s"), Range=pdf.high - pdf.low, venue="X"
            )
        headers = [source_header(name, column) for column in pdf.columns]
        pdf.to_csv(raw_dir / f"{name}.csv", header=headers)
    return raw_dir


@pytest.mark.usefixtures("at_scale")
def test_multiline_records_preserve_order_across_splits(spark, tmp_path):
    rng = random.Random(0)
    fields = ["plain", 'say "hi"', "a,b", "two\nlines", "\r\n" * 60, ""]
    rows = [[str(row_id), *rng.choices(fields, k=2)] for row_id in range(300)]
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows(rows)
    with configured(spark, SMALL_SPLITS):
        lines = collect_column(read_csv_lines(spark, str(tmp_path)), "line", "line_id")
    assert [next(csv.reader(io.StringIO(line, newline=""))) for line in lines] == rows


def test_unbalanced_quote_affects_only_its_own_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a\n"b\nc\n')
    (tmp_path / "b.csv").write_text('"d\ne\nf\ng"\n')
    lines_df = read_csv_lines(spark, str(tmp_path), max_record_lines=3)
    assert collect_column(lines_df, "line", "line_id") == [
        "a",
        '"b',
        "c",
        '"d',
        "e",
        "f",
        'g"',
    ]


def test_export_limits_rows_per_file_and_assigns_global_row_numbers(
    spark, odd_data, tmp_path
):
    with configured(spark, SMALL_SPLITS | {FILE_ROWS: "200"}):
        exported_pdf = export_sorted(
            load(spark, odd_data, "prices"), str(tmp_path)
        ).toPandas()
    assert max(len(pd.read_csv(file)) for file in tmp_path.glob("*/*.csv")) == 200
    sorted_pdf = exported_pdf.sort_values(["symbol", "date", "price_id"])
    assert sorted_pdf["position"].tolist() == list(range(len(exported_pdf)))


def test_load_market_preserves_extra_price_columns(spark, odd_data, tmp_path):
    for name in MARKET_SOURCES:
        df = load(spark, odd_data, name).selectExpr("*", "3 AS Trades")
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    market = load_market(spark, str(tmp_path))
    assert collect_records(market["prices"])[0]["trades"] == 3.0
    assert "trades" not in market["fundamentals"].columns
