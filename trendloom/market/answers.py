"""Answer index, basket and signals requests. Entry points take requests and the download log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.dates import CALENDAR_DAYS
from trendloom.market.quotes import (
    INDICATORS,
    MARKET_INDEX,
    QUOTE_KEY,
    ROLLING_ROWS,
    daily_window,
    current_quotes,
    with_indicators,
)
from trendloom.market.requests import (
    RequestEntries,
    join_entry_quotes,
    is_requested,
    join_by_ticker,
    explode_request_entries,
    requested_quotes,
)
from trendloom.market.signals import add_signals
from trendloom.ml.model import VotingModel
from trendloom.operators.frames import broadcast_bounded, union_all

# Round basket totals to this many decimals before computing returns, to suppress floating-point
# differences caused by summation order.
TOTAL_DECIMALS = 6


def index_series(requests: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the market index close for each quoted day of every index request."""
    entries = explode_request_entries(requests, ["index"])
    quotes = requested_quotes(entries, downloads, ["close_price"])
    return join_entry_quotes(entries, quotes).select(
        "request_id", "quote_date", "close_price"
    )


def get_requested_quotes(requests: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the quotes for every entry of the basket and signals requests."""
    entries = explode_request_entries(requests, ["basket", "signals"])
    close_cols = ["close_price", "adj_close"]
    matched = join_entry_quotes(
        entries, requested_quotes(entries, downloads, close_cols)
    )
    return matched.select("request_id", "entry_no", "quote_date", "ticker", *close_cols)


def basket_totals(entries: RequestEntries, quotes: DataFrame) -> DataFrame:
    """Sum each basket's close prices for the days on which its first entry has a quote.

    A ticker entered twice counts twice. The sum is null unless every entry has a close that day.
    """
    all_priced = F.count("close_price") == F.col("n_entries")
    return (
        join_entry_quotes(entries, quotes.select(*QUOTE_KEY, "close_price"))
        .groupBy("request_id", "quote_date", "n_entries")
        .agg(
            F.min("entry_no").alias("first_quoted"),
            F.count("close_price").cast("int").alias("n_priced"),
            F.when(all_priced, F.sum("close_price")).alias("basket_close"),
        )
        .filter(F.col("first_quoted") == 0)
        .drop("first_quoted")
    )


def basket_series(requests: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the daily total for every basket request."""
    entries = explode_request_entries(requests, ["basket"])
    quotes = requested_quotes(entries, downloads, ["close_price"])
    return basket_totals(entries, quotes).drop("n_priced")


def basket_as_holding(baskets: DataFrame) -> DataFrame:
    """Compute quote indicators on each basket's total, treating the basket as a single stock."""
    total = F.round("basket_close", TOTAL_DECIMALS).alias("total")
    return with_indicators(
        baskets.select("request_id", "quote_date", total), "total", "request_id"
    )


def growth_against_index(baskets: DataFrame, downloads: DataFrame) -> DataFrame:
    """Compute basket and index growth since the first day on which both have a positive close."""
    index = current_quotes(
        downloads.filter(F.col("ticker") == MARKET_INDEX), ["close_price"]
    )
    index_closes = index.filter(F.col("close_price") > 0).select(
        "quote_date", "close_price"
    )
    valid_baskets = baskets.filter(F.col("basket_close") > 0)
    joined = valid_baskets.join(
        broadcast_bounded(index_closes, CALENDAR_DAYS), "quote_date"
    )

    def compute_growth(price_col: str) -> Column:
        return F.col(price_col) / F.first(price_col).over(daily_window("request_id"))

    return joined.select(
        "request_id",
        "quote_date",
        compute_growth("basket_close").alias("basket_growth"),
        compute_growth("close_price").alias("index_growth"),
    ).withColumn("relative_growth", F.try_divide("basket_growth", "index_growth"))


def precompute_signals(quotes: DataFrame, model: VotingModel) -> DataFrame:
    """Score each ticker and day once, for reuse across requests.

    A request uses only the quotes in its date range. A day's indicators are identical in every
    range that contains all their input quotes, and null in any other. ``history_from`` is the date
    of the earliest input: the last quote with a price before the rolling window starts.
    """
    priced_date = F.when(F.col("adj_close").isNotNull(), F.col("quote_date"))
    df = quotes.withColumn("last_priced", F.max(priced_date).over(daily_window()))
    df = df.withColumn(
        "history_from", F.lag("last_priced", ROLLING_ROWS).over(daily_window())
    )
    scored = add_signals(with_indicators(df), model)
    return scored.select(*QUOTE_KEY, "history_from", *INDICATORS, "signal")


def signal_entries(requests: DataFrame) -> RequestEntries:
    """Return one entry per distinct ticker of each signals request."""
    return explode_request_entries(requests, ["signals"], distinct=True)


def join_signals_to_entries(entries: RequestEntries, signals: DataFrame) -> DataFrame:
    """Join ``precompute_signals`` output to the entries whose range covers the lookback period."""
    return (
        join_entry_quotes(entries, signals)
        .filter(is_requested(F.col("history_from")))
        .select("request_id", *QUOTE_KEY, *INDICATORS, "signal")
    )


def requested_signals(
    requests: DataFrame, downloads: DataFrame, model: VotingModel
) -> DataFrame:
    """Return daily signals per signals request. A range's first 20 quotes are warm-up only."""
    entries = signal_entries(requests)
    return join_signals_to_entries(
        entries, precompute_signals(requested_quotes(entries, downloads), model)
    )


def signal_lists(
    requests: DataFrame, downloads: DataFrame, model: VotingModel
) -> DataFrame:
    """Return signals as one date-ordered, possibly empty array per request and ticker.

    Each ticker's array (at most one record per day) is built once, then filtered to each range.
    """
    entries = signal_entries(requests)
    signals = precompute_signals(requested_quotes(entries, downloads), model)
    record = F.struct(F.date_format("quote_date", "yyyy-MM-dd").alias("date"), "signal")
    day_struct = F.struct("quote_date", "history_from", record.alias("record"))
    series = signals.groupBy("ticker").agg(
        F.sort_array(F.collect_list(day_struct)).alias("days")
    )

    days_in_range = F.filter(
        "days",
        lambda day: is_requested(day["history_from"]) & is_requested(day["quote_date"]),
    )
    return (
        join_by_ticker(entries, series, "left")
        .withColumn("records", F.coalesce(days_in_range["record"], F.array()))
        .select("request_id", "ticker", F.size("records").alias("n_signals"), "records")
    )


def build_form_answers(
    requests: DataFrame, closes: DataFrame, signals: DataFrame
) -> DataFrame:
    """Build answers for all three forms from current closes and ``precompute_signals`` output.

    An answer has one row per ``series`` and day, holding either the index close or basket total in
    ``amount``, or a ticker's ``signal``.
    """
    index = join_entry_quotes(explode_request_entries(requests, ["index"]), closes)
    baskets = basket_totals(explode_request_entries(requests, ["basket"]), closes)
    entry_signals = join_signals_to_entries(signal_entries(requests), signals)
    null_amount = F.lit(None).cast("double")
    null_signal = F.lit(None).cast("string")
    return union_all(
        [
            _to_answer_rows(
                index, "index", F.col("ticker"), F.col("close_price"), null_signal
            ),
            _to_answer_rows(
                baskets, "basket", F.lit("basket"), F.col("basket_close"), null_signal
            ),
            _to_answer_rows(
                entry_signals, "signals", F.col("ticker"), null_amount, F.col("signal")
            ),
        ]
    )


def _to_answer_rows(
    df: DataFrame, form_kind: str, series: Column, amount: Column, signal: Column
) -> DataFrame:
    return df.select(
        "request_id",
        series.alias("series"),
        "quote_date",
        F.lit(form_kind).alias("form_kind"),
        amount.alias("amount"),
        signal.alias("signal"),
    )
