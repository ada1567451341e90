"""Test signal and basket analytics on small inputs against hand-computed results."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, day, collect_sorted_tuples
from trendloom.market import signals
from trendloom.market.answers import (
    basket_as_holding,
    basket_series,
    growth_against_index,
)
from trendloom.market.quotes import INDICATORS, MARKET_INDEX
from trendloom.ml.labels import LabelCodes
from trendloom.ml.members import Logistic
from trendloom.ml.model import VotingModel
from trendloom.ml.scaler import Scaler

LISTINGS_SCHEMA = "security_id bigint, ticker_symbol string, gics_sector string"
SIGNALS_SCHEMA = "ticker string, quote_date date, signal string"

# Buy after a rise, Sell after a fall, and otherwise Hold.
TREND_FOLLOWING_MODEL = VotingModel(
    "follower",
    Scaler(INDICATORS, means=(0.0, 100.0, 0.0), scales=(0.01, 1.0, 1.0)),
    LabelCodes(("Buy", "Hold", "Sell")),
    {
        "logistic": Logistic(
            np.array([0.0, 0.1, 0.0]), np.outer([1, 0, -1], [1.0, 0.0, 0.0])
        )
    },
)


def closes_after_warmup(*closes: float | None) -> dict[int, float | None]:
    """Return closes by day, preceded by 20 warm-up days at 100 to fill the rolling window."""
    return dict(enumerate([100.0] * 20 + list(closes)))


@pytest.mark.parametrize(
    ("closes", "earned"), [((100.0, 0.0, 101.0), 0.01), ((100.0, None, 110.0), 0.1)]
)
def test_position_is_held_until_next_valid_close(quotes_of, closes, earned):
    backtest_df = signals.backtest_signals(
        quotes_of(A=closes_after_warmup(*closes)), TREND_FOLLOWING_MODEL
    )
    assert_same_rows(backtest_df, [("Hold", day(22), 1, earned, 1 + earned)])


def test_backtest_averages_over_stocks_and_compounds_over_days(quotes_of):
    stocks = {
        "A": closes_after_warmup(200.0, 300.0, 330.0),
        "B": closes_after_warmup(200.0, 180.0, 90.0),
    }
    quotes = quotes_of(**stocks, **{MARKET_INDEX: closes_after_warmup(200.0, 900.0)})
    expected_buys = [("Buy", day(21), 2, 0.2, 1.2), ("Buy", day(22), 1, 0.1, 1.32)]
    assert_same_rows(
        signals.backtest_signals(quotes, TREND_FOLLOWING_MODEL),
        [*expected_buys, ("Sell", day(22), 1, -0.5, 0.5)],
    )


def test_monthly_outcomes_use_two_quote_horizon(quotes_of):
    quotes = quotes_of(A=closes_after_warmup(200.0, 400.0, 300.0, 300.0))
    assert_same_rows(
        signals.compute_monthly_outcomes(
            quotes, TREND_FOLLOWING_MODEL, rows_ahead=2
        ).drop("month_start"),
        [("Buy", 2, 2, 1, 0.125), ("Sell", 1, 0, 0, None), ("Hold", 1, 0, 0, None)],
    )


def test_consecutive_equal_signals_are_grouped_into_runs(frame):
    signals_df = frame(
        SIGNALS_SCHEMA,
        [
            ("A", day(2 * n), signal)
            for n, signal in enumerate(["Buy", "Buy", "Sell", "Buy"])
        ],
    )
    assert collect_sorted_tuples(signals.compute_signal_runs(signals_df)) == [
        ("A", day(0), day(2), "Buy", None, 2),
        ("A", day(4), day(4), "Sell", "Buy", 1),
        ("A", day(6), day(6), "Buy", "Sell", 1),
    ]


def test_breadth_counts_strong_signals_and_raises_on_unknown_signal(frame):
    signal_by_ticker = {
        "A": "StrongBuy",
        "B": "Buy",
        "C": "Hold",
        "D": "StrongSell",
        "UNLISTED": "Sell",
    }
    listings_df = frame(
        LISTINGS_SCHEMA, [(n, ticker, "Food") for n, ticker in enumerate("AABCD")]
    )
    signals_df = frame(
        SIGNALS_SCHEMA,
        [(ticker, day(0), signal) for ticker, signal in signal_by_ticker.items()],
    )
    assert collect_sorted_tuples(
        signals.compute_sector_breadth(signals_df, listings_df)
    ) == [("Food", day(0), 2, 1, 1, 0.25)]
    with pytest.raises(PySparkException, match="'Maybe' has no direction"):
        signals.compute_sector_breadth(
            frame(SIGNALS_SCHEMA, [("A", day(0), "Maybe")]), listings_df
        ).collect()


def test_screen_uses_latest_signal_and_snapshot_uses_latest_date(quotes_of, frame):
    quotes = quotes_of(A=closes_after_warmup(90.0, None), NEW={0: 1.0})
    fundamentals_df = frame(
        "fundamental_id bigint, ticker_symbol string, pe double",
        [(2, "A", 9.0), (1, "A", 7.0)],
    )
    listings_df = frame(LISTINGS_SCHEMA, [(2, "A", "Energy"), (1, "A", "Food")])
    assert collect_sorted_tuples(
        signals.build_market_screen(
            quotes, fundamentals_df, listings_df, TREND_FOLLOWING_MODEL
        ).drop("probability")
    ) == [
        ("A", day(21), day(20), "Sell", "Food", 7.0),
        ("NEW", day(0), None, None, None, None),
    ]
    snapshot_df = signals.build_latest_signal_snapshot(
        quotes, TREND_FOLLOWING_MODEL
    ).select("quote_date", "ret_1d", "signal")
    assert collect_sorted_tuples(snapshot_df) == [
        (day(0), None, None),
        (day(21), 0.0, None),
    ]


def test_monthly_drift_of_daily_return(quotes_of):
    drift_df = signals.compute_monthly_drift(
        quotes_of(A=closes_after_warmup(100.0, 108.0)), TREND_FOLLOWING_MODEL.scaler
    )
    assert_same_rows(
        drift_df.filter("feature = 'ret_1d'"), [(day(0), "ret_1d", 2, 4.0, 4.0, 1)]
    )


def test_basket_indicators_and_growth_relative_to_index(quotes_of, requests_of):
    stocks = {"A": closes_after_warmup(140.0), "B": closes_after_warmup(100.0)}
    quotes = quotes_of(**stocks, **{MARKET_INDEX: {18: 0.0, 19: 10.0, 20: 15.0}})
    baskets_df = basket_series(requests_of("basket", ("A,B", 0)), quotes)
    holding_df = basket_as_holding(baskets_df).filter("volatility IS NOT NULL")
    assert_same_rows(holding_df, [(0, day(20), 240.0, 0.2, 202.0, 0.2 / 20**0.5)])
    expected_growth = [(0, day(19), 1.0, 1.0, 1.0), (0, day(20), 1.2, 1.5, 0.8)]
    assert_same_rows(growth_against_index(baskets_df, quotes), expected_growth)
