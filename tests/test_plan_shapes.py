"""Test the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from trendloom.market.training_rows import training_rows
from trendloom.operators.skew import SPLIT_ROWS_CONF
from trendloom.plans import evaluation, exploration, preparation, quotes, requests
from trendloom.sources.tables import read_training_inputs


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_prices_are_shuffled_once_for_both_joins_and_window(
    spark, small_market, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(training_rows(read_training_inputs(spark, small_market)))
    assert plan.count("Exchange") == plan.count("FileScan") == 3


def test_prices_are_shuffled_once_when_symbols_are_salted(
    spark, awkward_market, as_if_large, plan_of
):
    plan = plan_of(training_rows(read_training_inputs(spark, awkward_market)))
    assert len(re.findall(r"Exchange hashpartitioning\(ticker#\d+, _piece", plan)) == 3
    # The only other shuffle selects each ticker's first report.
    assert plan.count("Exchange hashpartitioning") == 4
    assert plan.count("SortMergeJoin") == 2 and plan.count("prices.parquet") == 1


def test_returns_scan_prunes_unused_columns(spark, small_market, plan_of):
    plan = plan_of(preparation.horizon_returns(spark, small_market))
    assert "close_price:double>" in plan and "volume" not in plan


def test_date_and_ticker_filters_are_pushed_down_to_quote_scan(
    spark, small_market, plan_of
):
    plan = plan_of(quotes.trailing_year_quotes(spark, small_market))
    assert "LessThan(quote_date,2024-01-17)" in plan
    assert "EqualTo(ticker,^NYA)" in plan_of(requests.index_close(spark, small_market))


def test_downloads_are_partially_aggregated_before_shuffle(
    spark, small_market, plan_of
):
    plan = plan_of(quotes.quote_indicators(spark, small_market))
    assert plan.rindex("Exchange") < plan.index("partial_max_by")


def test_join_is_salted_for_hot_ticker(spark, medium_market, configure, plan_of):
    configure({SPLIT_ROWS_CONF: "1000"})
    plan = plan_of(requests.generate_signals(spark, medium_market))
    assert re.search(r"SortMergeJoin \[ticker#\d+, _piece#\d+\]", plan)


def test_ensemble_members_are_scored_in_single_udf_call(spark, small_market, plan_of):
    plan = plan_of(evaluation.saved_model_probabilities(spark, small_market))
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "query",
    [
        preparation.point_in_time_fundamentals,
        preparation.balance_classes_smote,
        exploration.sector_top_returns,
        exploration.return_density,
        evaluation.confusion_matrix,
        requests.index_close,
        requests.basket_versus_index,
        requests.signal_records,
        requests.optimize_basket_weights,
        quotes.ticker_risk_report,
    ],
)
def test_plan_has_no_cross_join_or_single_partition_exchange(
    spark, small_market, as_if_large, plan_of, query
):
    plan = plan_of(query(spark, small_market))
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)
