"""Market-wide daily trading signals and the reports derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.dates import month_start
from trendloom.functions.returns import (
    BUY_THRESHOLDS,
    SELL_THRESHOLDS,
    NEUTRAL_CLASS,
    simple_return,
)
from trendloom.market.companies import (
    get_first_reports,
    select_listings,
    get_ratio_columns,
)
from trendloom.market.quotes import (
    INDICATORS,
    MARKET_INDEX,
    QUOTE_KEY,
    ROLLING_ROWS,
    daily_window,
    is_scorable,
    with_indicators,
)
from trendloom.ml.model import VotingModel
from trendloom.ml.scaler import Scaler
from trendloom.operators.picks import first_per_key
from trendloom.operators.windows import get_series_tails

SIGNAL_COLUMNS = (*QUOTE_KEY, "signal", "probability")

# An indicator is an outlier if its absolute z-score exceeds this threshold.
OUTLIER_Z_SCORE = 3


def validate_signal_model(model: VotingModel) -> None:
    """Raise ``ValueError`` unless the model's features are exactly the three quote indicators."""
    if sorted(model.features) != sorted(INDICATORS):
        raise ValueError(
            f"model '{model.name}' reads {', '.join(model.features)}, "
            f"but signals are made from {', '.join(INDICATORS)}"
        )


def add_signals(indicators: DataFrame, model: VotingModel) -> DataFrame:
    """Filter to scorable quotes and add the ``signal`` and ``probability`` columns."""
    validate_signal_model(model)
    scored = model.score(indicators.filter(is_scorable()))
    return scored.select(
        *indicators.columns, F.col("predicted").alias("signal"), "probability"
    )


def compute_daily_signals(quotes: DataFrame, model: VotingModel) -> DataFrame:
    """Compute a signal for each current quote with enough history and no missing values."""
    return add_signals(with_indicators(quotes), model).select(*SIGNAL_COLUMNS)


def build_latest_signal_snapshot(quotes: DataFrame, model: VotingModel) -> DataFrame:
    """Return each ticker's latest quote date, its indicators and its signal (null if unscorable)."""
    validate_signal_model(model)
    recent_quotes = get_series_tails(
        quotes, ["ticker"], ["quote_date"], ROLLING_ROWS, filled="adj_close"
    )
    is_latest = F.lead("quote_date").over(daily_window()).isNull()
    latest_quotes = (
        with_indicators(recent_quotes)
        .withColumn("is_newest", is_latest)
        .filter("is_newest")
    )
    signal = F.when(is_scorable(), F.col("predicted")).alias("signal")
    return model.score(latest_quotes).select(*QUOTE_KEY, *INDICATORS, signal)


def build_market_screen(
    quotes: DataFrame,
    fundamentals: DataFrame,
    securities: DataFrame,
    model: VotingModel,
) -> DataFrame:
    """Return the latest signal, sector and valuation ratios for every quoted ticker."""
    validate_signal_model(model)
    unbounded_window = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_latest_dates = with_indicators(quotes).withColumns(
        {
            "last_quote_date": F.max("quote_date").over(unbounded_window),
            "signal_date": F.max(F.when(is_scorable(), F.col("quote_date"))).over(
                unbounded_window
            ),
        }
    )
    quotes_to_score = with_latest_dates.filter(
        F.col("quote_date") == F.coalesce("signal_date", "last_quote_date")
    )
    latest_signals = model.score(quotes_to_score).select(
        "ticker",
        "last_quote_date",
        "signal_date",
        F.when(is_scorable(), F.col("predicted")).alias("signal"),
        F.when(is_scorable(), F.col("probability")).alias("probability"),
    )
    sectors = first_per_key(
        select_listings(securities), ["ticker"], ["security_id"]
    ).drop("security_id")
    valuations = get_first_reports(fundamentals).select(
        "ticker", *get_ratio_columns(fundamentals)
    )
    return latest_signals.join(sectors, "ticker", "left").join(
        valuations, "ticker", "left"
    )


def compute_signal_runs(signals: DataFrame) -> DataFrame:
    """Return one row per run of consecutive identical signals for each ticker."""
    with_previous = signals.withColumn(
        "previous_signal", F.lag("signal").over(daily_window())
    )
    is_run_start = ~F.col("signal").eqNullSafe(F.col("previous_signal"))
    return (
        with_previous.withColumn(
            "first_date",
            F.max(F.when(is_run_start, F.col("quote_date"))).over(daily_window()),
        )
        .groupBy("ticker", "first_date")
        .agg(
            F.max("quote_date").alias("last_date"),
            F.min("signal").alias("signal"),
            F.min_by("previous_signal", "quote_date").alias("previous_signal"),
            F.count("*").alias("n_days"),
        )
    )


def compute_monthly_outcomes(
    quotes: DataFrame, model: VotingModel, rows_ahead: int = 20
) -> DataFrame:
    """Aggregate adjusted-close returns over the next ``rows_ahead`` quotes by signal and month."""
    future_close = F.lead("adj_close", rows_ahead).over(daily_window())
    with_outcomes = quotes.withColumn(
        "outcome", simple_return(future_close, F.col("adj_close"))
    )
    return (
        add_signals(with_indicators(with_outcomes), model)
        .groupBy("signal", month_start("quote_date"))
        .agg(
            F.count("*").alias("n_signals"),
            F.count("outcome").alias("n_outcomes"),
            F.count_if(F.col("outcome") > 0).alias("n_up"),
            F.avg("outcome").alias("mean_outcome"),
        )
    )


def backtest_signals(quotes: DataFrame, model: VotingModel) -> DataFrame:
    """Backtest an equal-weight portfolio per signal, holding each stock until its next close.

    Null or non-positive closes are invalid: no position opens on them, and open positions are held
    until the next valid close. Returns the stock count, mean return and cumulative ``growth`` of
    one unit invested at the start, per signal and exit date. The market index is excluded.
    """
    has_valid_close = F.col("adj_close") > 0
    stocks = with_indicators(quotes.filter(F.col("ticker") != MARKET_INDEX))
    stocks = stocks.withColumn(
        "sale", F.when(has_valid_close, F.struct("quote_date", "adj_close"))
    )
    next_sale = F.expr(
        "lead(sale) IGNORE NULLS OVER (PARTITION BY ticker ORDER BY quote_date)"
    )
    positions = stocks.withColumn("sale", next_sale).filter(
        has_valid_close & F.col("sale").isNotNull()
    )
    position_return = simple_return(F.col("sale.adj_close"), F.col("adj_close"))
    return (
        add_signals(positions, model)
        .groupBy("signal", "sale.quote_date")
        .agg(
            F.count("*").alias("n_tickers"), F.avg(position_return).alias("mean_return")
        )
        .withColumn(
            "growth", F.product(1 + F.col("mean_return")).over(daily_window("signal"))
        )
    )


def compute_sector_breadth(signals: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute buy, hold and sell counts and breadth (-1 to 1) per sector and date.

    A five-class model's strong signals count as buy and sell. Unknown signals raise an error.
    """
    ticker_sectors = (
        select_listings(securities).select("ticker", "sector").dropna().distinct()
    )
    signal = F.col("signal")
    direction = (
        F.when(signal.isin(*BUY_THRESHOLDS), 1)
        .when(signal == NEUTRAL_CLASS, 0)
        .when(signal.isin(*SELL_THRESHOLDS), -1)
        .otherwise(
            F.raise_error(F.format_string("the signal '%s' has no direction", signal))
        )
    )
    n_buy, n_hold, n_sell = (F.count_if(direction == sign) for sign in (1, 0, -1))
    return (
        signals.join(ticker_sectors, "ticker")
        .groupBy("sector", "quote_date")
        .agg(
            n_buy.alias("n_buy"),
            n_hold.alias("n_hold"),
            n_sell.alias("n_sell"),
            F.try_divide(n_buy - n_sell, n_buy + n_hold + n_sell).alias("breadth"),
        )
    )


def scale_indicators(quotes: DataFrame, scaler: Scaler) -> DataFrame:
    """Standardise the indicators of scorable quotes with a fitted scaler."""
    scorable_quotes = with_indicators(quotes).filter(is_scorable())
    return scaler.transform(scorable_quotes).select(*QUOTE_KEY, *scaler.scaled_names)


def compute_monthly_drift(quotes: DataFrame, scaler: Scaler) -> DataFrame:
    """Measure each scaled indicator's monthly drift from mean 0 and standard deviation 1."""
    return (
        scale_indicators(quotes, scaler)
        .select(month_start("quote_date"), *scaler.scaled_names)
        .toDF("month_start", *scaler.features)
        .unpivot("month_start", list(scaler.features), "feature", "z")
        .groupBy("month_start", "feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("z").alias("mean_z"),
            F.stddev_pop("z").alias("std_z"),
            F.count_if(F.abs("z") > OUTLIER_Z_SCORE).alias("n_extreme"),
        )
    )
