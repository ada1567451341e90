"""Parse requests from the index, basket and signals forms and join them to their quotes.

All requests are processed together using joins, so a malformed request simply matches nothing and
cannot block the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.dates import LOOK_BACK_DAYS, in_date_range, to_utc_date
from trendloom.functions.missing import require_columns
from trendloom.market.quotes import BAR_COLUMNS, MARKET_INDEX, current_quotes
from trendloom.operators.frames import MAX_BROADCAST_VALUES, filter_by_values
from trendloom.operators.skew import count_rows_per_key, split_at_random
from trendloom.scratch import materialize
from trendloom.session import compute_task_count

FORM_KINDS = ("index", "basket", "signals")

_REQUEST_COLUMNS = (
    "request_id",
    "form_kind",
    "tickers",
    "start_date",
    "end_date",
    "submitted_at",
)
# Approximate join fan-out (quotes per entry), used to express an entry's cost as a row count.
_DAYS_PER_ENTRY = 250
_ENTRIES_PER_TASK = 200


@dataclass(frozen=True)
class RequestEntries:
    """One row per requested ticker, with summary statistics computed in a single pass."""

    rows: DataFrame

    @cached_property
    def demand(self) -> pa.Table | None:
        """Each ticker's ``n_rows`` and overall date range, or None if too large to broadcast."""
        # Use epoch days because a user-entered date may be outside Python's supported year range.
        ticker_stats = self.rows.groupBy("ticker").agg(
            F.count("*").alias("n_rows"),
            F.unix_date(F.min("range_start")).alias("start"),
            F.unix_date(F.max("range_end")).alias("end"),
        )
        collected = ticker_stats.limit(MAX_BROADCAST_VALUES + 1).toArrow()
        return collected if collected.num_rows <= MAX_BROADCAST_VALUES else None

    @cached_property
    def count(self) -> int:
        """The number of entries."""
        if self.demand is None:
            return self.rows.count()
        return pc.sum(self.demand["n_rows"], min_count=0).as_py()

    def sizes(self) -> DataFrame:
        """Return the number of entries per ticker as ``n_rows``."""
        if self.demand is None:
            return count_rows_per_key(self.rows, ["ticker"])
        return self.rows.sparkSession.createDataFrame(
            self.demand.select(["ticker", "n_rows"])
        )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request into ``entries`` (its trimmed tickers, as entered) and a date range.

    The end date defaults to the UTC submission date, and the start date to a year before submission.
    """
    require_columns(requests, _REQUEST_COLUMNS, "requests")
    tokens = F.split(F.coalesce("tickers", F.lit("")), ",")
    tickers = F.array_remove(F.transform(tokens, lambda token: F.trim(token)), "")
    is_index = F.col("form_kind") == "index"
    submitted_date = to_utc_date("submitted_at")
    return requests.select(
        "request_id",
        "form_kind",
        F.coalesce("start_date", F.date_sub(submitted_date, LOOK_BACK_DAYS)).alias(
            "range_start"
        ),
        F.coalesce("end_date", submitted_date).alias("range_end"),
        F.when(is_index, F.array(F.lit(MARKET_INDEX)))
        .otherwise(tickers)
        .alias("entries"),
    ).withColumn("n_entries", F.size("entries"))


def explode_request_entries(
    requests: DataFrame, form_kinds: Sequence[str] | None = None, distinct: bool = False
) -> RequestEntries:
    """Explode requests of the given kinds to one row per ticker, with a zero-based ``entry_no``."""
    parsed = parse_requests(requests)
    if distinct:
        parsed = parsed.withColumn("entries", F.array_distinct("entries"))
    if form_kinds is not None:
        parsed = parsed.filter(F.col("form_kind").isin(*form_kinds))
    exploded = F.posexplode("entries").alias("entry_no", "ticker")
    return RequestEntries(parsed.select("*", exploded).drop("entries"))


def prefilter_quotes(entries: RequestEntries, quotes: DataFrame) -> DataFrame:
    """Filter rows by ticker and quote date to a superset of those the entries need.

    Ticker and date filters are pushed down so that a small batch of requests does not scan the whole
    market. If there are too many tickers to broadcast, filtering is left to the downstream join.
    """
    if entries.demand is None:
        return quotes
    bounds = pc.min(entries.demand["start"]), pc.max(entries.demand["end"])
    start, end = (F.date_from_unix_date(F.lit(bound.as_py())) for bound in bounds)
    quotes_in_range = quotes.filter(in_date_range(F.col("quote_date"), start, end))
    return filter_by_values(quotes_in_range, "ticker", entries.demand["ticker"])


def requested_quotes(
    entries: RequestEntries,
    downloads: DataFrame,
    value_cols: Sequence[str] = BAR_COLUMNS,
) -> DataFrame:
    """Return current quotes covering the entries' tickers and date ranges."""
    return current_quotes(prefilter_quotes(entries, downloads), value_cols)


def join_by_ticker(
    entries: RequestEntries, ticker_data: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join entries to their ticker's daily rows or series, salting skewed tickers."""
    key_sizes = entries.sizes().withColumn("fan_out", F.lit(_DAYS_PER_ENTRY))
    salted = split_at_random(
        entries.rows, ["ticker"], ["request_id", "entry_no"], key_sizes
    )
    n_tasks = compute_task_count(
        ticker_data.sparkSession, entries.count, _ENTRIES_PER_TASK, waves=1
    )
    return salted.expand(ticker_data, n_tasks, how).merged()


def join_entry_quotes(entries: RequestEntries, quotes: DataFrame) -> DataFrame:
    """Join each entry to its ticker's current quotes within the request's date range."""
    return join_by_ticker(entries, quotes).filter(is_requested(F.col("quote_date")))


def is_requested(day: Column) -> Column:
    """Return a predicate that is true when ``day`` is within the request's date range."""
    return in_date_range(day, F.col("range_start"), F.col("range_end"))


def find_affected_entries(
    entries: RequestEntries, downloads: DataFrame
) -> RequestEntries:
    """Return all entries of every request that matches a download on ticker and date."""
    matched = join_by_ticker(entries, _collect_quote_dates(downloads)).filter(
        F.exists("days", is_requested)
    )
    affected = entries.rows.join(
        matched.select("request_id").distinct(), "request_id", "left_semi"
    )
    return RequestEntries(materialize(affected, "touched-entries"))


def validate_requests(requests: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return each request's range, unknown tickers and status ('ok' or the first failed check)."""
    unknown_entry = F.when(F.col("days").isNull(), F.struct("entry_no", "ticker"))
    check_results = (
        join_by_ticker(
            explode_request_entries(requests), _collect_quote_dates(downloads), "left"
        )
        .groupBy("request_id")
        .agg(
            F.array_distinct(
                F.sort_array(F.collect_list(unknown_entry))["ticker"]
            ).alias("unknown"),
            F.bool_and(F.exists("days", is_requested)).alias("has_data"),
        )
    )
    status = (
        F.when(~F.col("form_kind").isin(*FORM_KINDS), "unknown_form")
        .when(F.col("range_start") >= F.col("range_end"), "empty_range")
        .when(F.col("n_entries") == 0, "no_tickers")
        .when(F.size("unknown") > 0, "unknown_ticker")
        .when(~F.col("has_data"), "no_data")
        .otherwise("ok")
    )
    return (
        parse_requests(requests)
        .join(check_results, "request_id", "left")
        .select(
            "request_id",
            "range_start",
            "range_end",
            "n_entries",
            F.coalesce("unknown", F.array()).alias("unknown_tickers"),
            status.alias("status"),
        )
    )


def _collect_quote_dates(downloads: DataFrame) -> DataFrame:
    """Collect each ticker's distinct quote dates as ``days``, an array bounded by the calendar."""
    return downloads.groupBy("ticker").agg(F.collect_set("quote_date").alias("days"))
