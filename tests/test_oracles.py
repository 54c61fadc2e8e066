"""Each study query equals an independent DuckDB statement over the same tables."""

import pytest

from cohortspark.plans import catalog
from oracle import assert_same

CASES = [(name, q, sql) for name, (q, sql) in sorted(catalog.QUERIES.items()) if sql is not None]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf001, name, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd, name, query, sql):
    assert_same(query(spark, odd), odd, sql)
