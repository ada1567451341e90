"""Incrementally update the stored price history and trailing returns from deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.dates import format_year_month
from trendloom.functions.missing import all_not_null, nan_to_null
from trendloom.functions.returns import HORIZONS
from trendloom.market.prices import (
    PRICE_ORDER,
    add_trailing_returns,
    select_dated_prices,
    horizon_returns,
)
from trendloom.operators.picks import last_per_key
from trendloom.operators.skew import salted_join, split_in_order
from trendloom.operators.windows import get_series_tails
from trendloom.scratch import materialize
from trendloom.sources.deliveries import as_input_table
from trendloom.sources.store import VersionedTable

DAY_KEY = ("symbol", "trade_date")
PRICE_BAR_COLUMNS = ("open_price", "close_price", "low_price", "high_price", "volume")


class DailyPriceTable:
    """A price history table with one row per symbol and date, partitioned by month.

    ``outcome`` records where each key appeared: 'kept' for the initial history only, 'added' for
    deliveries only, and 'replaced' for both. ``source_id`` is the ID of the retained row.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, f"{path}/prices", format_year_month("trade_date"), DAY_KEY
        )
        self.unplaced = VersionedTable(
            spark, f"{path}/unplaced", keys=["outcome", "source_id"]
        )

    def start(self, prices: DataFrame) -> None:
        """Rebuild the table from a price history, keeping the last row per key in file order."""
        candidates = _to_merge_candidates(prices, "kept")
        self.unplaced.replace(candidates.filter(~all_not_null(DAY_KEY)))
        self.table.rebuild(
            candidates.filter(all_not_null(DAY_KEY)), _deduplicate_daily_prices
        )

    def merge(self, accepted_prices: DataFrame) -> None:
        """Idempotently merge accepted price records into the table.

        Delivered rows take precedence over the initial history, and later lines over earlier ones.
        Rows with a null symbol or date are quarantined in ``unplaced``.
        """
        candidates = _to_merge_candidates(
            as_input_table(accepted_prices, "prices"), "added"
        )
        self.unplaced.upsert(candidates.filter(~all_not_null(DAY_KEY)))
        self.table.merge(
            candidates.filter(all_not_null(DAY_KEY)), _deduplicate_daily_prices
        )


class ReturnsTable:
    """An append-only table of trailing returns.

    ``price_id`` is the row's ID in its source, either the initial history or the deliveries.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path)

    def start(self, prices: DataFrame) -> None:
        """Overwrite the table with returns computed from a full price history."""
        self.table.replace(horizon_returns(prices))

    def append(self, accepted_prices: DataFrame) -> DataFrame:
        """Append and return the accepted records dated after their symbol's latest stored date.

        Returns are computed from each incoming symbol's most recent stored rows rather than its
        full history. Appending the same records again adds no rows.
        """
        columns = ["price_id", "ticker", "trade_date", "close_price"]
        incoming = select_dated_prices(
            as_input_table(accepted_prices, "prices")
        ).select(*columns)
        stored = self.table.read_like(incoming, "ticker").select(*columns)
        lookback_rows = max(HORIZONS.values())
        tails = get_series_tails(
            stored, ["ticker"], PRICE_ORDER, lookback_rows, filled="close_price"
        )
        tails = materialize(tails, "tails")

        latest_dates = tails.groupBy("ticker").agg(
            F.max("trade_date").alias("last_day")
        )
        is_new = F.coalesce(F.col("trade_date") > F.col("last_day"), F.lit(True))
        new_prices = salted_join(
            incoming, latest_dates, ["ticker"], ["price_id"], "left"
        ).filter(is_new)
        series = new_prices.select(*columns, F.lit(True).alias("is_new"))
        series = series.unionByName(tails.withColumn("is_new", F.lit(False)))

        returns = add_trailing_returns(
            split_in_order(series, ["ticker"], PRICE_ORDER), PRICE_ORDER
        )
        new_returns = materialize(
            returns.filter("is_new").select(*columns, *HORIZONS), "new-returns"
        )
        self.table.append(new_returns)
        return new_returns


def _to_merge_candidates(prices: DataFrame, outcome: str) -> DataFrame:
    lineage_cols = (
        F.col("price_id").alias("source_id"),
        F.lit(outcome).alias("outcome"),
    )
    return nan_to_null(prices).select(*DAY_KEY, *PRICE_BAR_COLUMNS, *lineage_cols)


def _deduplicate_daily_prices(rows: DataFrame) -> DataFrame:
    is_from_delivery = F.col("outcome") != "kept"
    has_single_source = F.min("outcome") == F.max("outcome")
    outcome = (
        F.when(has_single_source, F.min("outcome"))
        .otherwise("replaced")
        .alias("merged")
    )
    deduplicated = last_per_key(rows, DAY_KEY, [is_from_delivery, "source_id"], outcome)
    return deduplicated.withColumn("outcome", F.col("merged")).drop("merged")
