"""Daily quotes and their indicators.

The download log may hold any number of rows per ticker. ``current_quotes`` deduplicates it to one
row per ticker and day, so each series is bounded by the calendar and fits in one window partition.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendloom.functions.dates import LOOK_BACK_DAYS, in_date_range
from trendloom.functions.missing import all_not_null, nan_to_null, require_columns
from trendloom.functions.returns import (
    HORIZONS,
    forward_fill,
    return_label,
    trailing_return,
)
from trendloom.operators.picks import last_per_key

# The market index symbol, and the window size in rows for the rolling indicators.
MARKET_INDEX = "^NYA"
ROLLING_ROWS = 20

QUOTE_KEY = ("ticker", "quote_date")
DOWNLOAD_ORDER = ("fetched_at", "quote_id")
BAR_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close",
    "volume",
)
INDICATORS = ("ret_1d", "moving_avg", "volatility")


def daily_window(key: str = "ticker") -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by ascending quote date."""
    return Window.partitionBy(key).orderBy("quote_date")


def current_quotes(
    downloads: DataFrame, values: Sequence[str] = BAR_COLUMNS
) -> DataFrame:
    """Return the latest download per ticker and day. Nulls are not filled from older downloads."""
    columns = [*QUOTE_KEY, "quote_id", *values, "fetched_at"]
    require_columns(downloads, columns, "quotes")
    return nan_to_null(
        last_per_key(downloads.select(*columns), QUOTE_KEY, DOWNLOAD_ORDER)
    )


def quotes_before(
    downloads: DataFrame, as_of: date, days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Return current quotes for the ``days`` before ``as_of``. The date filter is pushed down."""
    recent = downloads.filter(
        in_date_range(F.col("quote_date"), as_of - timedelta(days), as_of)
    )
    return current_quotes(recent).select(*QUOTE_KEY, *BAR_COLUMNS)


def with_indicators(
    series: DataFrame,
    price_col: str = "adj_close",
    key: str = "ticker",
    fill: bool = True,
) -> DataFrame:
    """Add the daily return, rolling volatility and moving average of ``price_col``.

    If ``fill`` is set, the return uses forward-filled prices. A rolling value is null unless all of
    its inputs are present. Volatility is the sample standard deviation of returns, not annualised.
    """
    window = daily_window(key)
    rolling_window = window.rowsBetween(1 - ROLLING_ROWS, Window.currentRow)

    def compute_rolling(agg_expr: Column, input_col: str) -> Column:
        return F.when(
            F.count(input_col).over(rolling_window) == ROLLING_ROWS,
            agg_expr.over(rolling_window),
        )

    return (
        series.withColumn(
            "_known", forward_fill(price_col, window) if fill else F.col(price_col)
        )
        .withColumn("ret_1d", trailing_return("_known", 1, window))
        .drop("_known")
        .withColumns(
            {
                "moving_avg": compute_rolling(F.avg(price_col), price_col),
                "volatility": compute_rolling(F.stddev_samp("ret_1d"), "ret_1d"),
            }
        )
    )


def is_scorable() -> Column:
    """Return a predicate that is true when all OHLCV bar and indicator columns are non-null."""
    return all_not_null([*BAR_COLUMNS, *INDICATORS])


def labelled_quotes(quotes: DataFrame) -> DataFrame:
    """Label scorable current quotes by their three-month return, to train the signal model."""
    closes = quotes.withColumn("_close", forward_fill("close_price", daily_window()))
    returns = closes.withColumn(
        "ret_3m", trailing_return("_close", HORIZONS["ret_3m"], daily_window())
    )
    return (
        with_indicators(returns)
        .filter(is_scorable() & F.col("ret_3m").isNotNull())
        .select(*QUOTE_KEY, *INDICATORS, return_label(F.col("ret_3m")).alias("label"))
    )
