"""Test every named query expressible in SQL against its reference SQL in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import LARGE_RUN_CONF, assert_matches_sql, session_settings
from trendloom.plans.catalog import Query, discover_queries


def get_reference_sql(query: Query) -> str | None:
    module = f"{query.__module__}_sql"
    if not find_spec(module):
        return None
    return getattr(import_module(module), query.__name__.upper(), None)


QUERIES = [query for query in discover_queries().values() if get_reference_sql(query)]
parametrize_queries = pytest.mark.parametrize("query", QUERIES)


def compare_all_queries(spark, data_dir: str) -> dict[Query, Future]:
    """Return a future per query holding its comparison's row count or exception.

    Comparisons run concurrently because small jobs spend most of their time waiting.
    """

    def compare(query: Query) -> int:
        return assert_matches_sql(
            query(spark, data_dir), get_reference_sql(query), data_dir
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {query: pool.submit(compare, query) for query in QUERIES}


@pytest.fixture(scope="module")
def on_given_tables(spark, medium_market):
    return compare_all_queries(spark, medium_market)


@pytest.fixture(scope="module")
def on_dirty_tables(spark, awkward_market):
    with session_settings(
        spark, {**LARGE_RUN_CONF, "spark.sql.session.timeZone": "Pacific/Auckland"}
    ):
        return compare_all_queries(spark, awkward_market)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_market):
    return compare_all_queries(spark, empty_market)


@parametrize_queries
def test_matches_sql_on_sample_tables(on_given_tables, query):
    assert on_given_tables[query].result() > 0


@parametrize_queries
def test_matches_sql_on_dirty_skewed_tables(on_dirty_tables, query):
    assert on_dirty_tables[query].result() > 0


@parametrize_queries
def test_matches_sql_on_empty_tables(on_empty_tables, query):
    on_empty_tables[query].result()
