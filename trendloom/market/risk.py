"""Per-ticker risk metrics and minimum-variance portfolios for basket requests."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendloom.functions.dates import CALENDAR_DAYS
from trendloom.functions.returns import forward_fill, trailing_return
from trendloom.market.quotes import MARKET_INDEX, QUOTE_KEY, daily_window
from trendloom.market.requests import (
    is_requested,
    join_by_ticker,
    explode_request_entries,
    requested_quotes,
)
from trendloom.operators.frames import broadcast_bounded
from trendloom.operators.simplex import solve_min_variance_weights
from trendloom.session import compute_task_count

# Value at risk (VaR) is the daily loss exceeded on this fraction of days.
RISK_QUANTILE = 0.05

# Each stock in a portfolio needs at least this percentage of the best-covered stock's quote
# count, and the portfolio needs at least this many daily returns.
MIN_COVERAGE_PERCENT = 90
MIN_RETURNS = 20

_ENTRIES_PER_TASK = 200
_WEIGHTS_SCHEMA = """
    request_id bigint, ticker string, weight double, n_returns int, mean_return double,
    volatility double, equal_volatility double"""


def compute_ticker_risk(quotes: DataFrame, fill: bool = False) -> DataFrame:
    """Compute daily volatility, VaR, maximum drawdown and beta per ticker from current quotes.

    Non-positive adjusted closes are treated as null. A return requires a close on both the current
    and previous row, unless ``fill`` enables forward filling. Beta is the regression slope against
    market index returns over the same pair of dates. Metrics are not annualised.
    """
    window = daily_window()
    join_keys = ["quote_date", "previous_date"]
    valid_close = F.when(F.col("adj_close") > 0, F.col("adj_close"))
    closes = quotes.select(*QUOTE_KEY, valid_close.alias("close"))
    if fill:
        closes = closes.withColumn("close", forward_fill("close", window))
    returns = closes.withColumns(
        {
            "previous_date": F.lag("quote_date").over(window),
            "ret": trailing_return("close", 1, window),
            "drawdown": 1 - F.col("close") / F.max("close").over(window),
        }
    )
    index_rows = returns.where(F.col("ticker") == MARKET_INDEX)
    market_returns = index_rows.select(*join_keys, F.col("ret").alias("market"))
    paired_market = F.when(F.col("ret").isNotNull(), F.col("market"))
    return (
        returns.join(
            broadcast_bounded(market_returns, CALENDAR_DAYS), join_keys, "left"
        )
        .groupBy("ticker")
        .agg(
            F.count("ret").alias("n_returns"),
            F.avg("ret").alias("mean_return"),
            F.stddev_samp("ret").alias("volatility"),
            (0.0 - F.percentile("ret", RISK_QUANTILE)).alias("value_at_risk"),
            F.max("drawdown").alias("max_drawdown"),
            F.when(
                F.min(paired_market) < F.max(paired_market),
                F.regr_slope("ret", "market"),
            ).alias("beta"),
        )
    )


def compute_min_variance_portfolios(
    requests: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Compute the long-only weights that minimise daily return variance for each basket request.

    Only positive adjusted closes are used, and stocks with insufficient coverage of the date range
    are excluded. The series starts once every remaining stock has a close, and gaps are
    forward-filled. Requests with too few days produce no rows. Each row also includes the
    portfolio's mean return and volatility, and the equal-weight volatility.

    Each task holds one request in memory at a time, bounded by its user-entered ticker list and
    the number of calendar days.
    """
    entries = explode_request_entries(requests, ["basket"], distinct=True)
    quotes = requested_quotes(entries, downloads, ["adj_close"]).where(
        F.col("adj_close") > 0
    )
    closes = F.sort_array(F.collect_list(F.struct("quote_date", "adj_close")))
    series = quotes.groupBy("ticker").agg(closes.alias("closes"))

    closes_in_range = F.filter(
        "closes", lambda close: is_requested(close["quote_date"])
    )
    holdings = join_by_ticker(entries, series).select(
        "request_id", "ticker", closes_in_range.alias("closes")
    )
    n_tasks = compute_task_count(
        requests.sparkSession, entries.count, _ENTRIES_PER_TASK, waves=1
    )
    by_request = holdings.repartition(n_tasks, "request_id").groupBy("request_id")
    empty_table = to_arrow_schema(StructType.fromDDL(_WEIGHTS_SCHEMA)).empty_table()
    return by_request.applyInArrow(
        lambda stocks: _optimize_portfolio(stocks) or empty_table, _WEIGHTS_SCHEMA
    )


def _optimize_portfolio(stocks: pa.Table) -> pa.Table | None:
    n_closes = pc.list_value_length(stocks["closes"]).to_numpy()
    if not n_closes.any():
        return None
    has_min_coverage = 100 * n_closes >= MIN_COVERAGE_PERCENT * n_closes.max()
    stocks = stocks.filter(has_min_coverage).sort_by("ticker")
    returns = _build_return_matrix([closes.values for closes in stocks["closes"]])
    if len(returns) < MIN_RETURNS or not np.isfinite(returns).all():
        return None

    weights = solve_min_variance_weights(returns)
    metrics = {
        "n_returns": np.int32(len(returns)),
        "mean_return": (returns @ weights).mean(),
        "volatility": (returns @ weights).std(ddof=1),
        "equal_volatility": returns.mean(axis=1).std(ddof=1),
    }
    columns = {
        "request_id": stocks["request_id"],
        "ticker": stocks["ticker"],
        "weight": weights,
    }
    return pa.table(
        columns | {name: np.full(len(stocks), value) for name, value in metrics.items()}
    )


def _build_return_matrix(series: list[pa.StructArray]) -> np.ndarray:
    """Build a date-by-stock return matrix over all quote dates after the latest series start."""
    dates_by_stock = [
        closes.field("quote_date").to_numpy(zero_copy_only=False) for closes in series
    ]
    dates = np.unique(np.concatenate(dates_by_stock))
    dates = dates[dates >= max(stock_dates[0] for stock_dates in dates_by_stock)]
    filled_closes = np.column_stack(
        [
            closes.field("adj_close").to_numpy()[
                np.searchsorted(stock_dates, dates, "right") - 1
            ]
            for closes, stock_dates in zip(series, dates_by_stock, strict=True)
        ]
    )
    return filled_closes[1:] / filled_closes[:-1] - 1
