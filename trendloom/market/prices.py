"""Trailing returns over the price history, which may be heavily skewed by symbol."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from trendloom.functions.missing import all_not_null, nan_to_null, require_columns
from trendloom.functions.returns import HORIZONS, forward_fill, trailing_return
from trendloom.operators.skew import Split, split_in_order
from trendloom.operators.windows import apply_lookback_window

# Sort order within a symbol. Rows with the same date are all kept, in file order.
PRICE_ORDER = ("trade_date", "price_id")


def select_dated_prices(prices: DataFrame) -> DataFrame:
    """Return the price rows with a symbol and trade date, renaming ``symbol`` to ``ticker``."""
    require_columns(
        prices, ["price_id", "symbol", "trade_date", "close_price"], "prices"
    )
    dated_prices = prices.filter(all_not_null(["symbol", "trade_date"]))
    return nan_to_null(dated_prices).withColumnRenamed("symbol", "ticker")


def add_trailing_returns(
    series: Split,
    order_cols: Sequence[str],
    horizons: Mapping[str, int] = HORIZONS,
    fill: bool = True,
) -> DataFrame:
    """Add a trailing return of ``close_price`` for each horizon.

    If ``fill`` is set, null closes are forward-filled; otherwise returns that use them are null.
    """

    def compute_returns(df: DataFrame, window: WindowSpec) -> DataFrame:
        returns = {
            name: trailing_return("_known", n, window) for name, n in horizons.items()
        }
        close = forward_fill("close_price", window) if fill else F.col("close_price")
        return df.withColumn("_known", close).withColumns(returns).drop("_known")

    return apply_lookback_window(
        series,
        order_cols,
        max(horizons.values()),
        compute_returns,
        filled="close_price",
    )


def horizon_returns(
    prices: DataFrame, horizons: Mapping[str, int] = HORIZONS, fill: bool = True
) -> DataFrame:
    """Compute trailing returns for every dated price row, whether or not it has company data."""
    closes = select_dated_prices(prices).select(
        "price_id", "ticker", "trade_date", "close_price"
    )
    series = split_in_order(closes, ["ticker"], PRICE_ORDER)
    returns = add_trailing_returns(series, PRICE_ORDER, horizons, fill)
    return returns.select(*closes.columns, *horizons)


def count_rows_per_symbol(prices: DataFrame) -> DataFrame:
    """Count each ticker's price rows, both in total and with a non-null trade date."""
    return (
        prices.filter(F.col("symbol").isNotNull())
        .groupBy(F.col("symbol").alias("ticker"))
        .agg(
            F.count("*").alias("n_price_rows"),
            F.count("trade_date").alias("n_dated_rows"),
        )
    )
