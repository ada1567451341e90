"""Labelled training data for the trend model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from trendloom.functions.missing import all_not_null
from trendloom.functions.returns import HORIZONS, return_label
from trendloom.market.companies import (
    get_first_reports,
    compute_join_fan_out,
    select_listings,
    get_ratio_columns,
    report_is_complete,
)
from trendloom.market.prices import (
    PRICE_ORDER,
    add_trailing_returns,
    select_dated_prices,
)
from trendloom.operators.skew import split_in_order
from trendloom.operators.windows import apply_lookback_window, with_overlap_rows
from trendloom.sources.tables import TrainingInputs

ROW_ID = ("price_id", "security_id")
ROW_ORDER = (*PRICE_ORDER, "security_id")
RETURN_COLUMNS = tuple(HORIZONS)
# Descriptive columns that are not used as model features.
DETAIL_COLUMNS = ("ticker", "trade_date", "sector", "close_price")


def feature_names(df: DataFrame) -> list[str]:
    """List the three return columns, followed by the valuation ratio columns present in ``df``."""
    return [*RETURN_COLUMNS, *get_ratio_columns(df)]


def training_rows(inputs: TrainingInputs) -> DataFrame:
    """Join prices to company data, add returns and a label, and drop rows with missing values.

    Return lookbacks count rows after the join, so a ticker listed twice looks back half as far, and
    incomplete rows are counted before being dropped. The price table is shuffled once, even with a
    hot key, because the chunks that salt the joins also partition the window. Unused price columns
    are reduced to a single completeness flag before the shuffle.
    """
    ratio_cols = get_ratio_columns(inputs.fundamentals)
    first_reports = get_first_reports(inputs.fundamentals)
    # Filter out incomplete reports before the join, as all their rows would be dropped anyway.
    complete_reports = first_reports.filter(report_is_complete(first_reports)).select(
        "ticker", *ratio_cols
    )
    listings = select_listings(inputs.securities)

    prices = select_dated_prices(inputs.prices)
    bar_is_complete = all_not_null(prices.columns).alias("bar_is_complete")
    closes = prices.select("ticker", *PRICE_ORDER, "close_price", bar_is_complete)
    series = split_in_order(
        closes, ["ticker"], PRICE_ORDER, compute_join_fan_out(closes, listings)
    )
    series = with_overlap_rows(
        series, PRICE_ORDER, max(HORIZONS.values()), filled="close_price"
    )

    return (
        add_trailing_returns(series.join(complete_reports).join(listings), ROW_ORDER)
        .filter(F.col("bar_is_complete") & all_not_null(["sector", *RETURN_COLUMNS]))
        .select(*ROW_ID, *DETAIL_COLUMNS, *ratio_cols, *RETURN_COLUMNS)
        .withColumn("label", return_label(F.col("ret_3m")))
    )


def with_later_label(
    df: DataFrame, keep: Sequence[str], n_rows: int = HORIZONS["ret_3m"]
) -> DataFrame:
    """Pair each training row with the same ticker's row ``n_rows`` ahead, dropping unpaired rows.

    Returns the earlier row's ``keep`` columns, ``later_label`` and ``later_date``. ``df`` is
    scanned more than once.
    """

    def apply_lag(series: DataFrame, window: WindowSpec) -> DataFrame:
        return series.withColumn("earlier", F.lag("earlier", n_rows).over(window))

    projected = df.select(
        "ticker", *ROW_ORDER, "label", F.struct(*keep).alias("earlier")
    )
    pairs = apply_lookback_window(
        split_in_order(projected, ["ticker"], ROW_ORDER), ROW_ORDER, n_rows, apply_lag
    )
    return pairs.filter(F.col("earlier").isNotNull()).select(
        "earlier.*",
        F.col("label").alias("later_label"),
        F.col("trade_date").alias("later_date"),
    )
