"""Streaming job that serves form requests from static quotes and a fixed model."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from trendloom.jobs.serving import AnswerLog
from trendloom.market.answers import precompute_signals
from trendloom.market.quotes import QUOTE_KEY, current_quotes
from trendloom.market.requests import prefilter_quotes, explode_request_entries
from trendloom.ml.model import VotingModel
from trendloom.scratch import materialize
from trendloom.streaming.batches import foreach_batch


def answer_requests(
    requests: DataFrame, downloads: DataFrame, model: VotingModel, output: str
) -> DataStreamWriter:
    """Append each request's answer to ``output/answers`` exactly once.

    An answer has one row per ``series`` and day: the index's close or the basket's total as
    ``amount``, or a ticker's ``signal``. Requests with no results go to ``output/unanswered``. All
    quotes are scored once at startup, so a batch only reads and joins the tickers it requests.
    """
    answer_log = AnswerLog(requests.sparkSession, output)
    quotes = materialize(current_quotes(downloads), "quotes")
    signals = materialize(precompute_signals(quotes, model), "signals")
    close_prices = quotes.select(*QUOTE_KEY, "close_price")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        entries = explode_request_entries(batch)
        filtered_inputs = (
            prefilter_quotes(entries, df) for df in (close_prices, signals)
        )
        answer_log.serve(batch, *filtered_inputs, batch_id)

    return foreach_batch(requests, output, process_batch)
