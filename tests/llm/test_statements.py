from __future__ import annotations

import duckdb
import pytest

from quoteloom.llm import queries
from tests.compare import assert_same_table

SQL_BY_QUERY = {
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_table(query(spark, sample_dir).toArrow(), expected)
