"""Tests for reading and writing CSV. All records, including malformed ones, are synthetic."""

import csv
import io
import math
import re
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.support import collect_records
from tickerloom.operators.columns import SchemaError, normalize_headers
from tickerloom.schemas import SOURCE_HEADERS
from tickerloom.session import create_local_df
from tickerloom.sources.catalog import load
from tickerloom.sources.csv_files import (
    MISSING_TOKENS,
    read_csv,
    read_raw_csv,
    write_csv,
)
from tickerloom.sources.table import Table

HEADER = "date,symbol,open,close,low,high,volume"
SCHEMA = (
    StructType().add("name", "string").add("period_ending", "date").add("eps", "double")
)


def make_csv_lines_df(spark, *lines):
    rows = [(line_id, "file", line) for line_id, line in enumerate(lines)]
    return create_local_df(spark, rows, "line_id long, file_name string, line string")


def reference_parse_record(header, line, dtypes):
    """Parse a record with ``csv.reader`` in strict mode and return its status and values."""
    names = [
        re.sub("[ -]", "_", n.strip().lower())
        for n in header.lstrip("\ufeff").split(",")
    ]
    required_headers = {
        n: re.sub("[ -]", "_", SOURCE_HEADERS.get(n, n).lower()) for n in dtypes
    }
    if any(names.count(name) != 1 for name in required_headers.values()):
        return "bad_header", {}
    try:
        (fields,) = csv.reader(io.StringIO(line, newline=""), strict=True)
        record = dict(zip(names, fields, strict=True))
    except (csv.Error, ValueError):
        return "bad_shape", {}
    parsers = {
        "string": str,
        "double": float,
        "timestamp_ntz": datetime.fromisoformat,
        "date": lambda text: datetime.fromisoformat(text).date(),
    }
    try:
        non_missing = {
            n: record[h]
            for n, h in required_headers.items()
            if record[h] not in MISSING_TOKENS
        }
        values = {
            name: parsers[dtypes[name]](text) for name, text in non_missing.items()
        }
    except ValueError:
        return "bad_value", {}
    all_finite = all(
        math.isfinite(value) for value in values.values() if isinstance(value, float)
    )
    return ("ok", values) if all_finite else ("bad_value", {})


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " a\t",
        "a\r\nb",
        "a\rb",
        'q"x',
        '\\"',
        "#c",
        "a,b",
        '""',
        "a\\",
        "NA",
        "株式",
    ]
    rows = [
        (
            text,
            index,
            (index - 3) / 7e300,
            datetime(2019, 3, 10, 2, 30, 0, 1000 * index),
        )
        for index, text in enumerate(texts)
    ]
    df = create_local_df(
        spark, rows, "text string, id long, x double, time timestamp_ntz"
    )
    write_csv(df, f"{tmp_path}/files")
    reloaded_df = read_csv(spark, f"{tmp_path}/files", df.schema)
    assert collect_records(reloaded_df.orderBy("id")) == collect_records(
        df.orderBy("id")
    )


def test_header_matching_ignores_case_order_and_padding(spark, tmp_path):
    header = " Earnings Per Share ,extra,NAME,Period Ending"
    (tmp_path / "a.csv").write_text(f"{header}\n2,?,x,2020-01-31\n")
    assert read_csv(spark, str(tmp_path), SCHEMA).collect() == [
        ("x", date(2020, 1, 31), 2.0)
    ]
    with pytest.raises(SchemaError, match="lacks the columns: other"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("other int"))


def test_normalize_headers_rejects_name_collisions(spark):
    with pytest.raises(SchemaError, match="net_income"):
        normalize_headers(spark.sql("SELECT 1 AS `Net Income`, 2 AS `net-income `"))


def test_schema_inference_ignores_missing_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Day,Count,Price,Note\n2020-01-02,1,N/A,7\nNA,null,2.5,seven\n"
    )
    df = read_raw_csv(spark, str(tmp_path), dates=["day"])
    assert [dtype for _, dtype in df.dtypes] == [
        "timestamp_ntz",
        "bigint",
        "double",
        "string",
    ]
    assert df.collect() == [
        (datetime(2020, 1, 2), 1, None, "7"),
        (None, None, 2.5, "seven"),
    ]
    with pytest.raises(PySparkException):
        read_raw_csv(spark, str(tmp_path), dates=["note"]).collect()
