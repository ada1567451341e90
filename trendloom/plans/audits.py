"""Data quality checks for the raw inputs and the preparation stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.market import audits
from trendloom.operators.frames import union_all
from trendloom.operators.profiling import missing_values, preview
from trendloom.sources.tables import ID_COLUMNS, read_table, read_training_inputs

# Ticker and date columns to preview for each input table.
_PREVIEWED = {
    "prices": ("symbol", "trade_date"),
    "fundamentals": ("ticker_symbol", "period_ending"),
    "securities": ("ticker_symbol", "date_first_added"),
}


def preview_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each training input in file order, as a post-load check."""

    def preview_table(name: str) -> DataFrame:
        selected = read_table(spark, data_dir, name).select(
            ID_COLUMNS[name], *_PREVIEWED[name]
        )
        return _with_table_name(
            name, preview(selected.toDF("row_id", "ticker", "row_date"), "row_id")
        )

    return union_all(map(preview_table, _PREVIEWED))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per input column, and the rows where only that column is missing."""
    return union_all(
        _with_table_name(name, missing_values(read_table(spark, data_dir, name)))
        for name in ("prices", "fundamentals", "securities", "quotes")
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows after each training pipeline stage, from the raw inputs to the balanced set."""
    return audits.count_rows_per_stage(read_training_inputs(spark, data_dir))


def ticker_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each traded symbol is in the training set, or which step filters it out."""
    return audits.audit_symbol_attrition(read_training_inputs(spark, data_dir))


def price_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's late, duplicate, missing and invalid rows, which distort lag returns."""
    return audits.audit_price_history(read_table(spark, data_dir, "prices"))


def fundamentals_timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price rows where the company's selected report causes look-ahead bias or is stale."""
    prices, reports = (
        read_table(spark, data_dir, name) for name in ("prices", "fundamentals")
    )
    return audits.audit_report_timing(prices, reports)


def _with_table_name(name: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(name).alias("table_name"), "*")
