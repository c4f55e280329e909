"""Compare each catalogue query with its DuckDB reference SQL, where defined."""

import pytest

from fanpulse.queries import catalogue, sql_for

QUERIES_WITH_SQL = {
    name: query for name, query in catalogue().items() if sql_for(query)
}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
