"""Data quality audits for rows silently dropped or distorted during training data preparation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.dates import CALENDAR_DAYS
from trendloom.functions.returns import HORIZONS
from trendloom.market.companies import (
    get_first_reports,
    select_listings,
    report_is_complete,
    reports,
)
from trendloom.market.prices import select_dated_prices, count_rows_per_symbol
from trendloom.market.training_rows import training_rows
from trendloom.operators.frames import broadcast_bounded, union_all
from trendloom.operators.sampling import TEST_FRACTION
from trendloom.operators.skew import salted_join, split_at_random
from trendloom.scratch import materialize
from trendloom.sources.tables import TrainingInputs


def audit_symbol_attrition(inputs: TrainingInputs) -> DataFrame:
    """Label each traded symbol with 'kept' or the first reason it is excluded from training."""
    training_counts = (
        training_rows(inputs)
        .groupBy("ticker")
        .agg(F.count("*").alias("n_training_rows"))
    )
    outcome = (
        F.when(F.col("n_training_rows") > 0, "kept")
        .when(F.col("is_complete").isNull(), "no_fundamentals")
        .when(F.col("n_listings").isNull(), "no_listing")
        .when(~F.col("is_complete"), "incomplete_fundamentals")
        .when(F.col("n_sectors") == 0, "no_sector")
        .when(F.col("n_joined_rows") <= max(HORIZONS.values()), "short_history")
        .otherwise("missing_values")
    )
    count_cols = ["n_price_rows", "n_joined_rows", "n_training_rows"]
    ticker_stats = (
        _join_cardinalities(inputs)
        .join(training_counts, "ticker", "left")
        .fillna(0, count_cols)
    )
    return ticker_stats.select("ticker", *count_cols, outcome.alias("outcome"))


def count_rows_per_stage(inputs: TrainingInputs) -> DataFrame:
    """Count the rows after each stage, from the raw inputs to the balanced training set."""

    def count_stages(df: DataFrame, **counts: Column) -> DataFrame:
        totals = df.agg(
            *(count.alias(stage) for stage, count in counts.items())
        ).fillna(0)
        return totals.unpivot([], list(counts), "stage", "n_rows")

    n_prepared = F.sum("count")
    n_test = F.ceil(n_prepared * TEST_FRACTION.numerator / TEST_FRACTION.denominator)
    return union_all(
        [
            *(
                count_stages(df, **{name: F.count("*")})
                for name, df in inputs._asdict().items()
            ),
            count_stages(
                reports(inputs.fundamentals),
                first_fundamentals=F.count_distinct("ticker"),
            ),
            count_stages(_join_cardinalities(inputs), joined=F.sum("n_joined_rows")),
            count_stages(
                training_rows(inputs).groupBy("label").count(),
                prepared=n_prepared,
                test=n_test,
                train=n_prepared - n_test,
                balanced=F.count("*") * F.max("count"),
            ),
        ]
    )


def audit_price_history(prices: DataFrame) -> DataFrame:
    """Count late-arriving rows, duplicate days, missing trading days and invalid closes per symbol.

    Prices are first aggregated to one row per symbol and day. A row is late if a later day has a
    row with a lower id; only days whose ids straddle that threshold are counted row by row.
    """
    day_key = ["ticker", "trade_date"]
    dated_prices = select_dated_prices(prices).select(
        *day_key, "price_id", "close_price"
    )
    daily_stats = dated_prices.groupBy(*day_key).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("close_price") > 0).alias("n_usable"),
        F.min("price_id").alias("first_id"),
        F.max("price_id").alias("last_id"),
    )
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    later_days = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    daily_stats = materialize(
        daily_stats.withColumn("late_after", F.min("first_id").over(later_days)), "days"
    )

    boundary_days = daily_stats.filter(
        F.col("late_after").between(F.col("first_id"), F.col("last_id"))
    )
    boundary_late_counts = (
        split_at_random(dated_prices, day_key, ["price_id"], sizes=daily_stats)
        .join(boundary_days.select(*day_key, "late_after"))
        .rows.groupBy("ticker")
        .agg(F.count_if(F.col("price_id") > F.col("late_after")).alias("n_mixed"))
    )

    calendar = daily_stats.agg(F.sort_array(F.collect_set("trade_date")).alias("days"))
    calendar = calendar.select(F.posexplode("days").alias("day_no", "trade_date"))
    full_day_late_count = F.when(
        F.col("first_id") > F.col("late_after"), F.col("n_rows")
    ).otherwise(0)
    return (
        daily_stats.join(broadcast_bounded(calendar, CALENDAR_DAYS), "trade_date")
        .groupBy("ticker")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_days"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.sum(full_day_late_count).alias("n_late"),
            F.count_if(F.col("n_rows") > 1).alias("n_repeated_days"),
            (F.max("day_no") - F.min("day_no") + 1 - F.count("*")).alias(
                "n_missing_days"
            ),
            F.sum(F.col("n_rows") - F.col("n_usable")).alias("n_bad_closes"),
        )
        .join(boundary_late_counts, "ticker", "left")
        .withColumn("n_late", F.col("n_late") + F.coalesce("n_mixed", F.lit(0)))
        .drop("n_mixed")
    )


def audit_report_timing(prices: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Count each symbol's price rows by whether its report is future-dated, stale or current."""
    periods = (
        reports(fundamentals)
        .groupBy("ticker", "period_ending")
        .agg(F.min("fundamental_id").alias("fundamental_id"))
    )
    used_period = F.min_by("period_ending", "fundamental_id").over(
        Window.partitionBy("ticker")
    )
    later_period = F.when(
        F.col("period_ending") > F.col("used_period"), F.col("period_ending")
    )
    period_bounds = (
        periods.withColumn("used_period", used_period)
        .filter(F.col("used_period").isNotNull())
        .groupBy("ticker", "used_period")
        .agg(F.min(later_period).alias("next_period"))
    )

    dated_prices = select_dated_prices(prices).select(
        "ticker", "trade_date", "price_id"
    )
    n_ahead = F.count_if(F.col("trade_date") <= F.col("used_period"))
    n_outdated = F.count_if(F.col("trade_date") > F.col("next_period"))
    return (
        salted_join(dated_prices, period_bounds, ["ticker"], ["price_id"])
        .groupBy("ticker", "used_period")
        .agg(
            F.count("*").alias("n_rows"),
            n_ahead.alias("n_ahead"),
            n_outdated.alias("n_outdated"),
            (F.count("*") - n_ahead - n_outdated).alias("n_current"),
        )
    )


def _join_cardinalities(inputs: TrainingInputs) -> DataFrame:
    """Summarize each traded symbol's report and listing matches and its joined row count."""
    first_reports = get_first_reports(inputs.fundamentals)
    completeness = first_reports.select(
        "ticker", report_is_complete(first_reports).alias("is_complete")
    )
    listing_counts = (
        select_listings(inputs.securities)
        .groupBy("ticker")
        .agg(F.count("*").alias("n_listings"), F.count("sector").alias("n_sectors"))
    )
    n_joined = F.when(
        F.col("is_complete").isNotNull(), F.col("n_dated_rows") * F.col("n_listings")
    )
    return (
        count_rows_per_symbol(inputs.prices)
        .join(completeness, "ticker", "left")
        .join(listing_counts, "ticker", "left")
        .withColumn("n_joined_rows", F.coalesce(n_joined, F.lit(0)))
    )
