"""Check that every query with a SQL equivalent returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadgate.cli import named_queries
from loadgate.plain_sql import get_query_sql
from tests.comparison import assert_tables_equal, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if get_query_sql(query)
}


@pytest.fixture(scope="module")
def results(spark, odd_data, request):
    """Yield a future per selected query, run concurrently because planning dominates runtime.

    Shuffle partition coalescing is disabled so groups span multiple partitions, as they do at scale.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def run_query(name):
        return QUERIES_WITH_SQL[name](session, odd_data).toArrow()

    query_names = (
        item.callspec.id
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, odd_data, name):
    assert_tables_equal(
        results[name].result(), run_sql(get_query_sql(QUERIES_WITH_SQL[name]), odd_data)
    )
