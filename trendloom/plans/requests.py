"""Queries that validate submitted form requests and compute their responses."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from trendloom.jobs.schedule import run_update
from trendloom.market import answers
from trendloom.market.requests import validate_requests
from trendloom.market.risk import compute_min_variance_portfolios
from trendloom.ml.saved_models import SIGNAL_MODEL, read_saved_model
from trendloom.scratch import create_scratch_path
from trendloom.sources.tables import read_table

# Ingestion cutoff timestamps for every scheduled run except the last.
DEFAULT_CUT_OFFS = (
    datetime(2023, 12, 1, tzinfo=UTC),
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 2, 1, tzinfo=UTC),
)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status and unknown tickers."""
    return validate_requests(*_read_requests_and_quotes(spark, data_dir))


def index_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market index's daily close over each index request's date range."""
    return answers.index_series(*_read_requests_and_quotes(spark, data_dir))


def watchlist_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes for each submitted ticker list over its date range."""
    return answers.get_requested_quotes(*_read_requests_and_quotes(spark, data_dir))


def basket_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the closing prices of each basket request's tickers per day in its date range."""
    return answers.basket_series(*_read_requests_and_quotes(spark, data_dir))


def basket_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily return, moving average and volatility for each basket as a single holding."""
    return answers.basket_as_holding(basket_close(spark, data_dir))


def basket_versus_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each basket's cumulative growth with the market index over the same dates."""
    requests, quotes = _read_requests_and_quotes(spark, data_dir)
    return answers.growth_against_index(answers.basket_series(requests, quotes), quotes)


def optimize_basket_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's long-only minimum-variance portfolio and equal-weight baseline."""
    return compute_min_variance_portfolios(*_read_requests_and_quotes(spark, data_dir))


def generate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a daily Buy, Hold or Sell per ticker in each signals request with the saved model."""
    model = read_saved_model(spark, data_dir, SIGNAL_MODEL)
    return answers.requested_signals(*_read_requests_and_quotes(spark, data_dir), model)


def signal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signals request's response as one date-ordered list of records per ticker."""
    model = read_saved_model(spark, data_dir, SIGNAL_MODEL)
    return answers.signal_lists(*_read_requests_and_quotes(spark, data_dir), model)


def run_scheduled_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_offs: Sequence[datetime] = DEFAULT_CUT_OFFS,
) -> DataFrame:
    """Run the scheduled job once per cutoff, then without a cutoff, and return all responses.

    Each request is processed exactly once, using the quotes available to that run.
    """
    output = output or create_scratch_path(spark, "schedule")
    requests, quotes = _read_requests_and_quotes(spark, data_dir)
    model = read_saved_model(spark, data_dir, SIGNAL_MODEL)
    for cut_off in cut_offs:
        run_update(quotes, requests, model, output, cut_off)
    responses = run_update(quotes, requests, model, output).answers.read()
    key_cols = ["request_id", "series", "quote_date"]
    return responses.select(*key_cols, "run_no", "form_kind", "amount", "signal")


def _read_requests_and_quotes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "form_requests"), read_table(
        spark, data_dir, "quotes"
    )
