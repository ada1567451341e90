"""Test risk metrics against hand-computed values and portfolios against optimality conditions."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.support import assert_same_rows, run_sql
from trendloom.market.quotes import MARKET_INDEX
from trendloom.market.risk import compute_min_variance_portfolios, compute_ticker_risk
from trendloom.operators.simplex import solve_min_variance_weights
from trendloom.plans import requests, requests_sql


def assert_minimum_variance(returns: np.ndarray, weights: np.ndarray) -> None:
    """Assert that the weights form a long-only minimum-variance portfolio.

    By convexity, the variance exceeds its minimum by at most the duality gap.
    """
    covariance = np.atleast_2d(np.cov(returns.T))
    duality_gap = 2 * (weights @ covariance @ weights - (covariance @ weights).min())
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert duality_gap <= 1e-6 * covariance.mean() + 1e-12 * covariance.max()


def test_ticker_risk_matches_hand_computed_values(quotes_of):
    index_closes = dict(enumerate([100.0, 110.0, 88.0, 88.0, 99.0]))
    quotes = quotes_of(
        A=dict(enumerate([10.0, 12.0, 7.2, 0.0, 9.0])), **{MARKET_INDEX: index_closes}
    )
    risk_df = compute_ticker_risk(quotes).where("ticker = 'A'")
    assert_same_rows(risk_df, [("A", 2, -0.1, 0.18**0.5, 0.37, 0.4, 2.0)])
    filled_df = compute_ticker_risk(quotes, fill=True).where("ticker = 'A'")
    assert_same_rows(
        filled_df.select("n_returns", "mean_return", "beta"), [(4, 0.0125, 2.0)]
    )


def test_portfolio_hedges_anticorrelated_tickers_and_excludes_sparse_ones(
    quotes_of, requests_of
):
    def make_oscillating_closes(step):
        return dict(enumerate(np.cumprod([1.0] + [1 + step, 1 - step] * 10).tolist()))

    quotes = quotes_of(
        UP=make_oscillating_closes(0.01),
        DOWN=make_oscillating_closes(-0.03),
        THIN=dict.fromkeys(range(18), 1.0),
    )
    requests_df = requests_of(
        "basket", ("UP,DOWN,UP,THIN,NOPE", 0), ("UP,DOWN", 1), ("NOPE", 0), ("UP", 99)
    )
    weights = compute_min_variance_portfolios(requests_df, quotes)
    metrics = (20, 0.0, 0.0, 0.01 * (20 / 19) ** 0.5)
    assert_same_rows(weights, [(0, "UP", 0.75, *metrics), (0, "DOWN", 0.25, *metrics)])


@settings(max_examples=300, deadline=None, database=None)
@given(
    arrays(
        float,
        st.tuples(st.integers(2, 12), st.integers(1, 25)),
        elements=st.integers(-4, 4),
    )
)
def test_weights_are_optimal_even_with_singular_covariance(returns):
    assert_minimum_variance(returns, solve_min_variance_weights(returns))


@pytest.mark.parametrize("market", ["medium_market", "awkward_market", "empty_market"])
def test_requested_baskets_get_minimum_variance_weights(
    spark, request, as_if_large, market
):
    data_dir = request.getfixturevalue(market)
    actual = (
        requests.optimize_basket_weights(spark, data_dir)
        .toPandas()
        .sort_values("ticker")
    )
    sql = f"""
        SELECT DISTINCT request_id, ticker, quote_date, adj_close
        FROM ({requests_sql.WATCHLIST_QUOTES}) JOIN form_requests USING (request_id)
        WHERE form_kind = 'basket' AND adj_close > 0"""
    n_rows = 0
    for request_id, quotes in run_sql(sql, data_dir).to_pandas().groupby("request_id"):
        closes = pd.pivot(
            quotes, index="quote_date", columns="ticker", values="adj_close"
        )
        closes = closes.loc[:, 10 * closes.count() >= 9 * closes.count().max()]
        returns = closes.dropna(how="all").ffill().dropna().pct_change()[1:]
        if len(returns) >= 20:
            portfolio = actual[actual.request_id == request_id]
            n_rows = n_rows + closes.shape[1]
            assert portfolio.ticker.tolist() == closes.columns.tolist()
            assert_minimum_variance(returns.to_numpy(), portfolio.weight.to_numpy())
            portfolio_returns = returns @ portfolio.weight.to_numpy()
            metrics = [
                len(returns),
                portfolio_returns.mean(),
                portfolio_returns.std(),
                returns.mean(axis=1).std(),
            ]
            np.testing.assert_allclose(
                portfolio.iloc[:, 3:], [metrics] * len(portfolio), atol=1e-12
            )
    assert len(actual) == n_rows
