"""Test helpers for comparing results and running SQL over a directory of source tables."""

import contextlib
import io
import math
import os

import duckdb

from tickerloom.schemas import TABLE_SCHEMAS
from tickerloom.session import BROADCAST_BYTES, SEGMENT_ROWS

_LARGE_DATA_CONF = {
    SEGMENT_ROWS: "40",
    BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextlib.contextmanager
def configured(spark, settings):
    """Set Spark session options for a ``with`` block and unset them on exit."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def simulate_large_data(spark):
    """Split keys with over 80 rows and disable broadcasting of tables that grow with the data."""
    return configured(spark, _LARGE_DATA_CONF)


def collect_records(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_column(df, column, order_by):
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [
        row[column]
        for row in sorted(collect_records(df), key=lambda row: row[order_by])
    ]


def approx_equal(actual, expected, tolerance=1e-9):
    """Compare values with floating-point tolerance, recursing into lists and tuples."""
    if isinstance(expected, (list, tuple)) and isinstance(actual, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            approx_equal(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=100 * tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match on the expected columns, ignoring row order."""
    assert len(actual) == len(expected)
    cols = list(expected[0]) if expected else []
    approx_cols = {
        c
        for row in actual + expected
        for c in cols
        if isinstance(row[c], (float, list))
    }

    def sort_key(row):
        return repr([row[c] for c in cols if c not in approx_cols])

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            c: (row[c], expected_row[c])
            for c in cols
            if not approx_equal(row[c], expected_row[c])
        }
        assert not mismatches, f"{mismatches} in row {sort_key(expected_row)}"


def run_sql(sql, data_dir):
    """Run a DuckDB query over the source tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame has the same columns and rows as the query result."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_records(df), expected.to_pylist())


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
