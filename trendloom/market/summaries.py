"""Summaries of the labelled training rows by sector and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.dates import month_start
from trendloom.market.training_rows import ROW_ORDER, with_later_label
from trendloom.operators.picks import last_per_key, top_per_key


def summarize_labels_by_sector(df: DataFrame) -> DataFrame:
    """Compute row and ticker counts, sector share and mean 3-month return per sector and label."""
    counts = df.groupBy("sector", "label").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.avg("ret_3m").alias("mean_ret_3m"),
    )
    return counts.select(
        "sector",
        "label",
        "n_rows",
        "n_tickers",
        _share_within_group("sector"),
        "mean_ret_3m",
    )


def count_label_transitions(df: DataFrame) -> DataFrame:
    """Count transitions from each label to the label three months later."""
    pairs = with_later_label(df, keep=["label"])
    counts = pairs.groupBy("label", "later_label").agg(F.count("*").alias("n_rows"))
    return counts.select("*", _share_within_group("label"))


def get_monthly_top_performers(df: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` tickers per sector and month by month-end three-month return."""
    group_keys = ["sector", "month_start"]
    monthly = df.select("*", month_start("trade_date"))
    monthly = monthly.select(*group_keys, "ticker", *ROW_ORDER, "ret_3m", "label")
    month_end_rows = last_per_key(monthly, [*group_keys, "ticker"], ROW_ORDER)
    top_performers = top_per_key(
        month_end_rows, group_keys, [F.desc("ret_3m"), "ticker"], count
    )
    return top_performers.select(
        *group_keys, "place", "ticker", "trade_date", "ret_3m", "label"
    )


def _share_within_group(group_col: str) -> Column:
    return (
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(group_col))
    ).alias("share")
