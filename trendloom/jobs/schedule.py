"""Scheduled job that incrementally updates the quotes, signals and answers in one directory."""

import logging
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.jobs.quote_store import QuoteStore, SignalTable
from trendloom.jobs.serving import AnswerLog
from trendloom.market.answers import precompute_signals, signal_entries
from trendloom.market.quotes import QUOTE_KEY
from trendloom.market.requests import prefilter_quotes, explode_request_entries
from trendloom.market.signals import validate_signal_model
from trendloom.ml.model import VotingModel
from trendloom.scratch import materialize, scratch_scope
from trendloom.sources.store import get_current_version, new_version

log = logging.getLogger(__name__)

_EPOCH = datetime.fromtimestamp(0, UTC)


@dataclass(frozen=True)
class _Run:
    """State of a run over the time window ``[start, end)``, in epoch microseconds."""

    number: int = 0
    start: int = -(2**62)
    end: int = -(2**62)
    finished: bool = True

    def share_of(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Filter rows to this run's time window. The predicate is pushed down to the scan."""
        start, end = (
            F.timestamp_micros(F.lit(bound)) for bound in (self.start, self.end)
        )
        return df.filter((F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end))


def run_update(
    downloads: DataFrame,
    requests: DataFrame,
    model: VotingModel,
    output: str,
    cut_off: datetime | None = None,
) -> AnswerLog:
    """Process the rows fetched or submitted since the last run and before ``cut_off``.

    Merges new downloads into ``output/quotes``, refreshes ``output/signals`` and answers new
    requests using only that store. Answers are tagged with ``run_no`` and are never updated.
    Without a cut-off, all new rows are processed and the next run resumes after the latest one.

    No new run starts unless the watermark advances. An interrupted run is completed first, using
    its original cut-off.
    """
    validate_signal_model(model)
    spark = downloads.sparkSession
    checkpoint = get_current_version(spark, f"{output}/runs")
    last_run = _Run(**checkpoint.notes) if checkpoint else _Run()
    if not last_run.finished:
        _execute_run(last_run, downloads, requests, model, output)

    if cut_off:
        end = (cut_off.astimezone(UTC) - _EPOCH) // timedelta(microseconds=1)
    else:
        timestamps = downloads.select("fetched_at").union(
            requests.select("submitted_at")
        )
        end = (
            timestamps.agg(F.max(F.unix_micros("fetched_at")) + 1).first()[0]
            or last_run.end
        )
    if end > last_run.end or not checkpoint:
        run = _Run(last_run.number + 1, last_run.end, end, finished=False)
        _record_run(spark, run, output)
        _execute_run(run, downloads, requests, model, output)
    return AnswerLog(spark, output)


def _execute_run(
    run: _Run,
    downloads: DataFrame,
    requests: DataFrame,
    model: VotingModel,
    output: str,
) -> None:
    spark = downloads.sparkSession
    store = QuoteStore(spark, f"{output}/quotes")
    signal_table = SignalTable(spark, f"{output}/signals")
    requests = run.share_of(requests, "submitted_at")
    with scratch_scope():
        signal_table.refresh(store, run.share_of(downloads, "fetched_at"), model)
        quotes = prefilter_quotes(explode_request_entries(requests), store.table.read())
        quotes = materialize(quotes, "requested-quotes")
        signals = precompute_signals(
            prefilter_quotes(signal_entries(requests), quotes), model
        )
        closes = quotes.select(*QUOTE_KEY, "close_price")
        run_no = F.lit(run.number).alias("run_no")
        AnswerLog(spark, output).serve(requests, closes, signals, run.number, run_no)
    _record_run(spark, replace(run, finished=True), output)
    log.info("finished run %d", run.number)


def _record_run(spark: SparkSession, run: _Run, output: str) -> None:
    with new_version(spark, f"{output}/runs") as version:
        version.notes.update(asdict(run))
