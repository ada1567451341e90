"""Test the most error-prone business rules on small inputs with hand-computed expected results."""

import pytest
from pyspark.sql import functions as F

from tests.support import day, collect_sorted_tuples
from trendloom.market.answers import basket_series, requested_signals
from trendloom.market.prices import horizon_returns
from trendloom.market.quotes import with_indicators
from trendloom.market.training_rows import feature_names, training_rows
from trendloom.ml.saved_models import SIGNAL_MODEL, read_saved_model
from trendloom.sources.tables import read_training_inputs


def test_missing_close_is_forward_filled_before_lag(frame):
    closes = enumerate([10.0, 20.0, None, 40.0, 50.0])
    schema = "price_id bigint, symbol string, trade_date date, close_price double"
    prices_df = frame(schema, [(n, "A", day(n), close) for n, close in closes])
    returns = horizon_returns(prices_df, {"two_rows": 2}).orderBy("price_id").collect()
    assert [row.two_rows for row in returns] == [None, None, 1.0, 1.0, 1.5]


def test_missing_close_yields_null_return_without_forward_fill(frame, quotes_of):
    closes = {0: 10.0, 1: None, 2: 40.0, 3: 50.0}
    schema = "price_id bigint, symbol string, trade_date date, close_price double"
    prices_df = frame(schema, [(n, "A", day(n), close) for n, close in closes.items()])
    trailing_df = horizon_returns(prices_df, {"ret_1d": 1}, fill=False).orderBy(
        "trade_date"
    )
    daily_df = with_indicators(quotes_of(A=closes), fill=False).orderBy("quote_date")
    for returns_df in (trailing_df, daily_df):
        assert [row.ret_1d for row in returns_df.collect()] == [None, None, None, 0.25]


def test_missing_ratio_column_omits_feature_without_dropping_tickers(
    spark, awkward_market
):
    inputs = read_training_inputs(spark, awkward_market)
    without_pe_df = training_rows(
        inputs._replace(fundamentals=inputs.fundamentals.drop("pe"))
    )
    assert feature_names(without_pe_df) == ["ret_3m", "ret_6m", "ret_12m", "roe"]
    assert training_rows(inputs).filter("ticker = 'GAPPY'").isEmpty()
    assert not without_pe_df.filter("ticker = 'GAPPY'").isEmpty()


@pytest.mark.parametrize("n_tickers_listed", [100, 1])
def test_basket_uses_dates_of_first_ticker(
    quotes_of, requests_of, monkeypatch, n_tickers_listed
):
    monkeypatch.setattr(
        "trendloom.market.requests.MAX_BROADCAST_VALUES", n_tickers_listed
    )
    quotes_df = quotes_of(A={1: 10.0, 2: 11.0}, B={2: 20.0, 3: 21.0})
    totals_df = basket_series(
        requests_of("basket", ("A, B,", 0), ("A,A", 0)), quotes_df
    )
    expected = [
        (0, day(1), None),
        (0, day(2), 31.0),
        (1, day(1), 20.0),
        (1, day(2), 22.0),
    ]
    assert collect_sorted_tuples(totals_df.drop("n_entries")) == expected


def test_extreme_end_date_does_not_fail_other_requests(quotes_of, requests_of):
    requests_df = requests_of("basket", ("A", 0), ("A", 0))
    far_future = F.when(
        F.col("request_id") == 0, F.date_from_unix_date(F.lit(50_000_000))
    )
    totals_df = basket_series(
        requests_df.withColumn("end_date", far_future), quotes_of(A={1: 10.0})
    )
    assert collect_sorted_tuples(totals_df.select("request_id")) == [(0,), (1,)]


def test_signals_ignore_prices_before_start_date(
    spark, small_market, quotes_of, requests_of
):
    quotes_df = quotes_of(A={n: None if n == 1 else 100.0 + n for n in range(23)})
    requests_df = requests_of("signals", ("A", 0), ("A", 1), ("A", 2), ("A", 3))
    model = read_saved_model(spark, small_market, SIGNAL_MODEL)
    signal_dates_df = requested_signals(requests_df, quotes_df, model).select(
        "request_id", "quote_date"
    )
    assert collect_sorted_tuples(signal_dates_df) == [
        (0, day(21)),
        (0, day(22)),
        (1, day(22)),
        (2, day(22)),
    ]
