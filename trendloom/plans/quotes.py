"""Market-wide quote, indicator and signal queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.jobs.quote_store import QuoteStore, SignalTable
from trendloom.market import signals
from trendloom.market.quotes import (
    INDICATORS,
    QUOTE_KEY,
    current_quotes,
    quotes_before,
    with_indicators,
)
from trendloom.market.risk import compute_ticker_risk
from trendloom.ml.saved_models import SIGNAL_MODEL, read_saved_model
from trendloom.scratch import create_scratch_path
from trendloom.sources.tables import read_table

DEFAULT_AS_OF = date(2024, 1, 17)
# Quotes fetched at or after this timestamp belong to the second (incremental) load.
DEFAULT_SECOND_LOAD = datetime(2024, 1, 1, tzinfo=UTC)


def trailing_year_quotes(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each ticker's daily quotes for the 365 days before ``as_of``."""
    return quotes_before(read_table(spark, data_dir, "quotes"), as_of)


def quote_indicators(
    spark: SparkSession, data_dir: str, fill: bool = True
) -> DataFrame:
    """Compute daily return, 20-day moving average and 20-day volatility per ticker and date."""
    closes = current_quotes(read_table(spark, data_dir, "quotes"), ["adj_close"])
    return with_indicators(closes, fill=fill).select(
        *QUOTE_KEY, "adj_close", *INDICATORS
    )


def ticker_risk_report(
    spark: SparkSession, data_dir: str, fill: bool = False
) -> DataFrame:
    """Compute each ticker's volatility, value at risk, maximum drawdown and market beta."""
    return compute_ticker_risk(
        current_quotes(read_table(spark, data_dir, "quotes"), ["adj_close"]), fill
    )


def apply_saved_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the indicators with the signal model's saved scaler."""
    scaler = read_saved_model(spark, data_dir, SIGNAL_MODEL).scaler
    scaled_df = signals.scale_indicators(_load_current_quotes(spark, data_dir), scaler)
    return scaled_df.select(*QUOTE_KEY, *scaler.only(INDICATORS).scaled_names)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly indicator drift against the signal model's scaler statistics."""
    scaler = read_saved_model(spark, data_dir, SIGNAL_MODEL).scaler
    return signals.compute_monthly_drift(_load_current_quotes(spark, data_dir), scaler)


def score_all_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the full quote history with the signal model and save the daily signals."""
    signal_table = SignalTable(spark, output or create_scratch_path(spark, "signals"))
    signal_table.rebuild(
        _load_current_quotes(spark, data_dir),
        read_saved_model(spark, data_dir, SIGNAL_MODEL),
    )
    return signal_table.table.read()


def latest_signal_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quoted ticker's latest signal with its sector and valuation ratios."""
    return signals.build_market_screen(
        _load_current_quotes(spark, data_dir),
        read_table(spark, data_dir, "fundamentals"),
        read_table(spark, data_dir, "securities"),
        read_saved_model(spark, data_dir, SIGNAL_MODEL),
    )


def signal_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's runs of consecutive identical signals, with their dates and lengths."""
    return signals.compute_signal_runs(_score_current_quotes(spark, data_dir))


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 20-day forward returns by signal and month."""
    model = read_saved_model(spark, data_dir, SIGNAL_MODEL)
    return signals.compute_monthly_outcomes(
        _load_current_quotes(spark, data_dir), model
    )


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily returns per signal, holding each stock until its next close."""
    model = read_saved_model(spark, data_dir, SIGNAL_MODEL)
    return signals.backtest_signals(_load_current_quotes(spark, data_dir), model)


def sector_signal_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stocks with Buy, Hold and Sell signals per sector and date."""
    securities = read_table(spark, data_dir, "securities")
    return signals.compute_sector_breadth(
        _score_current_quotes(spark, data_dir), securities
    )


def upsert_quote_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_load: datetime = DEFAULT_SECOND_LOAD,
) -> DataFrame:
    """Write the initial load, upsert the incremental load and return each quote's merge outcome."""
    initial_df, incremental_df = _split_downloads_at_cutoff(
        spark, data_dir, second_load
    )
    store = QuoteStore(spark, output or create_scratch_path(spark, "quotes"))
    store.start(initial_df)
    return store.merge_and_compare(incremental_df)


def refresh_signal_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_load: datetime = DEFAULT_SECOND_LOAD,
) -> DataFrame:
    """Save signals for the initial load, apply the incremental load and return the changes."""
    output = output or create_scratch_path(spark, "market")
    initial_df, incremental_df = _split_downloads_at_cutoff(
        spark, data_dir, second_load
    )
    model = read_saved_model(spark, data_dir, SIGNAL_MODEL)
    store = QuoteStore(spark, f"{output}/quotes")
    signal_table = SignalTable(spark, f"{output}/signals")
    store.start(initial_df)
    signal_table.rebuild(store.table.read(), model)
    return signal_table.refresh(store, incremental_df, model)


def _load_current_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_quotes(read_table(spark, data_dir, "quotes"))


def _score_current_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    model = read_saved_model(spark, data_dir, SIGNAL_MODEL)
    return signals.compute_daily_signals(_load_current_quotes(spark, data_dir), model)


def _split_downloads_at_cutoff(
    spark: SparkSession, data_dir: str, cut: datetime
) -> tuple[DataFrame, DataFrame]:
    downloads = read_table(spark, data_dir, "quotes")
    is_before_cutoff = F.col("fetched_at") < cut
    return downloads.filter(is_before_cutoff), downloads.filter(~is_before_cutoff)
