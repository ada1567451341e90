"""Persistent tables for quotes and the signals derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.dates import format_year_month
from trendloom.market.quotes import (
    BAR_COLUMNS,
    QUOTE_KEY,
    ROLLING_ROWS,
    current_quotes,
    with_indicators,
)
from trendloom.market.signals import add_signals, compute_daily_signals
from trendloom.ml.model import VotingModel
from trendloom.scratch import materialize
from trendloom.sources.store import VersionedTable

# Number of recent monthly partitions that cover the full rolling window of a ticker quoted daily.
_RECENT_MONTHS = 3


class QuoteStore:
    """A table with one current quote per ticker and date, partitioned by month.

    Stored quotes and new downloads are deduplicated with the same precedence rules, so merges are
    order-independent and idempotent, and a stale download never overwrites a stored quote.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, format_year_month("quote_date"), QUOTE_KEY
        )

    def start(self, downloads: DataFrame) -> None:
        """Rebuild the table from the given downloads."""
        self.table.rebuild(downloads, current_quotes)

    def merge(self, downloads: DataFrame) -> None:
        """Upsert downloads, writing one row for each ticker and date they contain."""
        self.table.merge(downloads, current_quotes)

    def merge_and_compare(self, downloads: DataFrame) -> DataFrame:
        """Merge into an existing store and return all quotes with an ``outcome`` column.

        The outcome is 'inserted' for a new key, 'revised' if the downloads changed its price bar,
        'confirmed' if they left it unchanged, and 'kept' if the key was not in the downloads.
        """
        affected_quotes = self.table.read(self.table.parts_of(downloads))
        before = affected_quotes.select(
            *QUOTE_KEY, F.struct(*BAR_COLUMNS).alias("old_bar")
        )
        incoming_keys = downloads.select(
            *QUOTE_KEY, F.lit(True).alias("mentioned")
        ).distinct()
        self.merge(downloads)

        after = self.table.read()
        outcome = (
            F.when(F.col("mentioned").isNull(), "kept")
            .when(F.col("old_bar").isNull(), "inserted")
            .when(F.col("old_bar") != F.struct(*BAR_COLUMNS), "revised")
            .otherwise("confirmed")
        )
        keys_with_old_bars = incoming_keys.join(before, list(QUOTE_KEY), "left")
        compared = after.join(keys_with_old_bars, list(QUOTE_KEY), "left")
        return compared.select(*after.columns, outcome.alias("outcome"))

    def history_behind(self, downloads: DataFrame) -> DataFrame:
        """Read each downloaded ticker's quotes from ``first_day`` onward, plus lookback history.

        ``first_day`` is the ticker's earliest date in ``downloads``. Older partitions are read only
        for tickers with too few recent lookback rows, e.g. after late-arriving data or a long gap.
        """
        start_dates = materialize(_reach(downloads), "reach")
        months = self.table.parts()
        recent = self.table.read_like(start_dates, "ticker", months[-_RECENT_MONTHS:])
        is_lookback = (F.col("quote_date") < F.col("first_day")) & F.col(
            "adj_close"
        ).isNotNull()
        lookback_counts = (
            recent.join(start_dates, "ticker")
            .filter(is_lookback)
            .groupBy("ticker")
            .count()
        )
        covered_tickers = lookback_counts.filter(F.col("count") >= ROLLING_ROWS)
        uncovered_tickers = start_dates.join(covered_tickers, "ticker", "left_anti")
        older = self.table.read_like(
            uncovered_tickers, "ticker", months[:-_RECENT_MONTHS]
        )
        return recent.unionByName(older).join(start_dates, "ticker")

    def indicators_reached_by(self, downloads: DataFrame) -> DataFrame:
        """Return the stored quotes potentially affected by the downloads, with indicators."""
        indicators = with_indicators(self.history_behind(downloads))
        return indicators.filter(F.col("quote_date") >= F.col("first_day"))


class SignalTable:
    """A table of daily signals for the whole market, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, format_year_month("quote_date"), QUOTE_KEY
        )

    def rebuild(self, quotes: DataFrame, model: VotingModel) -> None:
        """Overwrite the table with signals computed from the given current quotes."""
        self.table.replace(compute_daily_signals(quotes, model))

    def refresh(
        self, store: QuoteStore, downloads: DataFrame, model: VotingModel
    ) -> DataFrame:
        """Merge downloads into the store, incrementally refresh signals and return the changes.

        A quote can only insert, update or delete its ticker's signals on or after its date, so only
        those are compared. That range is derived from the downloads rather than the rows changed by
        the merge, so a refresh interrupted between the two table writes is safe to rerun. If the
        signal table does not exist yet, the entire store is scored.
        """
        store.merge(downloads)
        if self.table.exists():
            new = add_signals(store.indicators_reached_by(downloads), model)
            old = self._reached_by(downloads)
        else:
            new = compute_daily_signals(store.table.read(), model)
            old = new.limit(0)

        def pack_signals(signals: DataFrame, alias: str) -> DataFrame:
            return signals.select(
                *QUOTE_KEY, F.struct("signal", "probability").alias(alias)
            )

        joined = pack_signals(old, "old").join(
            pack_signals(new, "new"), list(QUOTE_KEY), "full"
        )
        changes = materialize(
            joined.filter(~F.col("old").eqNullSafe(F.col("new"))), "differences"
        )
        updates = changes.select(*QUOTE_KEY, "new.*")
        self.table.upsert(updates, delete=F.col("signal").isNull())

        change_kind = (
            F.when(F.col("old").isNull(), "insert")
            .when(F.col("new").isNull(), "delete")
            .otherwise("update")
        )
        return changes.select(
            *QUOTE_KEY,
            change_kind.alias("change_kind"),
            F.col("old.signal").alias("old_signal"),
            F.col("new.signal").alias("new_signal"),
        ).filter(~F.col("old_signal").eqNullSafe(F.col("new_signal")))

    def _reached_by(self, downloads: DataFrame) -> DataFrame:
        incoming_months = self.table.parts_of(downloads)
        months = [
            month
            for month in self.table.parts()
            if incoming_months and month >= min(incoming_months)
        ]
        stored = self.table.read_like(downloads, "ticker", months).join(
            _reach(downloads), "ticker"
        )
        return stored.filter(F.col("quote_date") >= F.col("first_day"))


def _reach(downloads: DataFrame) -> DataFrame:
    return downloads.groupBy("ticker").agg(F.min("quote_date").alias("first_day"))
