"""Company data: each ticker's first report and its listings, keyed by ``ticker``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.missing import all_not_null, nan_to_null, require_columns
from trendloom.market.prices import select_dated_prices
from trendloom.operators.picks import first_per_key, last_per_key
from trendloom.operators.skew import count_rows_per_key, salted_join, split_at_random
from trendloom.sources.tables import TrainingInputs

# Valuation ratios, used as features when the reports include them.
RATIOS = ("pe", "roe")

# Assumed delay between period end and publication when a report's release date is unknown.
PUBLICATION_LAG_DAYS = 90


def get_ratio_columns(df: DataFrame) -> list[str]:
    """Return the valuation ratio columns present in the DataFrame."""
    return [name for name in RATIOS if name in df.columns]


def reports(fundamentals: DataFrame) -> DataFrame:
    """Return the reports with a non-null ticker, converting NaN values to null."""
    require_columns(fundamentals, ["fundamental_id", "ticker_symbol"], "fundamentals")
    return nan_to_null(_rename_ticker_column(fundamentals))


def get_first_reports(fundamentals: DataFrame) -> DataFrame:
    """Return each ticker's first report in file order, nulls included, and its report count."""
    n_reports = F.count("*").alias("n_reports")
    return first_per_key(
        reports(fundamentals), ["ticker"], ["fundamental_id"], n_reports
    )


def report_is_complete(df: DataFrame) -> Column:
    """Return a predicate that is true for reports with no missing values.

    For reports loaded from CSV, ``has_pe`` and ``has_roe`` flag whether the source file had that
    column. A ratio column absent from the file does not count as a missing value.
    """
    optional_cols = [
        name for name in get_ratio_columns(df) if f"has_{name}" in df.columns
    ]
    is_complete = all_not_null(name for name in df.columns if name not in optional_cols)
    for name in optional_cols:
        is_complete &= F.col(name).isNotNull() | ~F.col(f"has_{name}")
    return is_complete


def select_listings(securities: DataFrame) -> DataFrame:
    """Select ticker, listing id and sector. A ticker may be listed more than once."""
    require_columns(
        securities, ["security_id", "ticker_symbol", "gics_sector"], "securities"
    )
    sector = F.col("gics_sector").alias("sector")
    return _rename_ticker_column(securities).select("ticker", "security_id", sector)


def compute_join_fan_out(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each listed ticker's price row count and join ``fan_out`` (its number of listings)."""
    listing_counts = listings.groupBy("ticker").agg(F.count("*").alias("fan_out"))
    return count_rows_per_key(prices, ["ticker"]).join(listing_counts, "ticker")


def with_company_data(inputs: TrainingInputs) -> DataFrame:
    """Join each dated price row to its ticker's first report, producing one row per listing."""
    ratio_cols = get_ratio_columns(inputs.fundamentals)
    closes = select_dated_prices(inputs.prices).select(
        "price_id", "ticker", "trade_date", "close_price"
    )
    listings = select_listings(inputs.securities)
    joined = (
        split_at_random(
            closes, ["ticker"], ["price_id"], compute_join_fan_out(closes, listings)
        )
        .join(
            get_first_reports(inputs.fundamentals).select(
                "ticker", "fundamental_id", *ratio_cols
            )
        )
        .join(listings)
    )
    id_cols = ["price_id", "security_id", "fundamental_id"]
    return joined.rows.select(
        *id_cols, "ticker", "trade_date", "close_price", *ratio_cols, "sector"
    )


def with_latest_report(
    prices: DataFrame,
    fundamentals: DataFrame,
    releases: DataFrame,
    lag_days: int = PUBLICATION_LAG_DAYS,
) -> DataFrame:
    """As-of join each dated price row to the latest report published before its date, if any.

    Latest means the most recent period, with ties going to the last filing in file order. Only the
    latest report per ticker and publication date is needed, which keeps the lookup array small.
    """
    order_cols = ["period_ending", "fundamental_id"]
    report_struct = F.struct(*order_cols, "public_on", *get_ratio_columns(fundamentals))
    published = _with_publication_day(fundamentals, releases, lag_days)
    report_history = (
        last_per_key(published, ["ticker", "public_on"], order_cols)
        .groupBy("ticker")
        .agg(F.collect_list(report_struct).alias("reports"))
    )
    dated_prices = select_dated_prices(prices).select(
        "price_id", "ticker", "trade_date"
    )
    available_reports = F.filter(
        "reports", lambda report: report["public_on"] < F.col("trade_date")
    )
    return (
        salted_join(dated_prices, report_history, ["ticker"], ["price_id"], "left")
        .withColumn("latest", F.array_max(available_reports))
        .select(*dated_prices.columns, "latest.*")
    )


def _with_publication_day(
    fundamentals: DataFrame, releases: DataFrame, lag_days: int
) -> DataFrame:
    """Add the publication date ``public_on``, dropping reports for which it cannot be determined.

    A period's first filing uses its release date, falling back to ``lag_days`` after period end if
    that date is unknown or not after period end. A restatement is kept only if its release date is
    known and later than the first filing's publication date.
    """
    require_columns(releases, ["fundamental_id", "published_on"], "report releases")
    period_key = ["ticker", "period_ending"]
    release_date = F.col("published_on")
    df = reports(fundamentals).select(
        *period_key, "fundamental_id", *get_ratio_columns(fundamentals)
    )
    df = df.join(
        releases.select("fundamental_id", release_date), "fundamental_id", "left"
    )

    valid_release_date = F.when(release_date > F.col("period_ending"), release_date)
    first_filings = first_per_key(df, period_key, ["fundamental_id"]).select(
        *period_key,
        F.col("fundamental_id").alias("first_id"),
        F.coalesce(valid_release_date, F.date_add("period_ending", lag_days)).alias(
            "first_day"
        ),
    )
    public_on = F.when(F.col("fundamental_id") == F.col("first_id"), F.col("first_day"))
    public_on = public_on.when(release_date > F.col("first_day"), release_date)
    filings = salted_join(df, first_filings, period_key, ["fundamental_id"])
    return filings.select(*df.columns, public_on.alias("public_on")).dropna(
        subset="public_on"
    )


def _rename_ticker_column(df: DataFrame) -> DataFrame:
    filtered = df.filter(F.col("ticker_symbol").isNotNull())
    return filtered.withColumnRenamed("ticker_symbol", "ticker")
