"""Test that results are unaffected by executor loss between and during jobs."""

import pytest

from tests.support import assert_same_rows, collect_sorted_tuples
from tests.test_lost_executors import simulate_executor_loss, losing_executors
from trendloom.llm import queries


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_groups, queries.shard_placements, queries.mixture_windows],
)
def test_results_are_unchanged_after_executor_loss(
    spark, small_market, as_if_large, query
):
    expected = collect_sorted_tuples(query(spark, small_market))
    with losing_executors(spark):
        result = query(spark, small_market)
        simulate_executor_loss(spark)
        assert_same_rows(result, expected)
