"""Test the corpus queries that have a SQL equivalent against that SQL run in DuckDB."""

import duckdb
import pytest

from tests.support import assert_same_rows, collect_records
from tickerloom.llm import queries, queries_sql


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.benchmark_contamination, queries_sql.EXACT_CONTAMINATION),
        (queries.language_model_scores, queries_sql.TOKEN_COUNTS),
        (queries.source_mix, queries_sql.SOURCE_SIZES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, small_data, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_data}/{name}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table().to_pylist()
    assert_same_rows(collect_records(query(spark, small_data)), expected)
