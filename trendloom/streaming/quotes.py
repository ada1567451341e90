"""Streaming jobs for quote downloads, which may be out of order, duplicated or revised.

Every job first merges the batch into its quote store, then recomputes from the store only the
results that the batch may have affected. Both steps are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from trendloom.functions.dates import CALENDAR_DAYS, format_year_month
from trendloom.jobs.quote_store import QuoteStore
from trendloom.market.answers import basket_totals
from trendloom.market.requests import (
    RequestEntries,
    find_affected_entries,
    explode_request_entries,
)
from trendloom.market.signals import validate_signal_model, build_latest_signal_snapshot
from trendloom.ml.model import VotingModel
from trendloom.operators.frames import broadcast_bounded
from trendloom.scratch import materialize
from trendloom.sources.store import VersionedTable
from trendloom.streaming.batches import foreach_batch


def stream_quote_upserts(downloads: DataFrame, output: str) -> DataStreamWriter:
    """Upsert the latest quote for each ticker and day into ``output/quotes``."""
    store = QuoteStore(downloads.sparkSession, f"{output}/quotes")
    return foreach_batch(downloads, output, lambda batch, _: store.merge(batch))


def keep_signal_board(
    downloads: DataFrame, model: VotingModel, output: str
) -> DataStreamWriter:
    """Upsert each ticker's latest indicators and signal into ``output/board``."""
    validate_signal_model(model)
    spark = downloads.sparkSession
    store = QuoteStore(spark, f"{output}/quotes")
    snapshot_table = VersionedTable(spark, f"{output}/board", keys=["ticker"])

    def process_batch(batch: DataFrame, _: int) -> None:
        store.merge(batch)
        snapshot_table.upsert(
            build_latest_signal_snapshot(store.history_behind(batch), model)
        )

    return foreach_batch(downloads, output, process_batch)


def keep_basket_totals(
    downloads: DataFrame, requests: DataFrame, output: str
) -> DataStreamWriter:
    """Upsert the daily totals for a static set of basket requests into ``output/totals``."""
    spark = downloads.sparkSession
    store = QuoteStore(spark, f"{output}/quotes")
    key_columns = ["request_id", "quote_date"]
    totals_table = VersionedTable(
        spark, f"{output}/totals", format_year_month("quote_date"), key_columns
    )
    entries = RequestEntries(
        materialize(
            explode_request_entries(requests, ["basket"]).rows, "basket-entries"
        )
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        store.merge(batch)
        batch_dates = broadcast_bounded(
            batch.select("quote_date").distinct(), CALENDAR_DAYS
        )
        affected_entries = find_affected_entries(entries, batch)
        quotes = store.table.read_like(
            affected_entries.rows, "ticker", store.table.parts_of(batch_dates)
        )
        totals_table.upsert(
            basket_totals(
                affected_entries, quotes.join(batch_dates, "quote_date", "left_semi")
            )
        )

    return foreach_batch(downloads, output, process_batch)
