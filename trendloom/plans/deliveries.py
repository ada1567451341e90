"""Queries that validate and ingest delivered CSV files and merge them into the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.jobs.ingest import Deliveries, InferredFiles
from trendloom.jobs.preparation import build_training_table_from_lines
from trendloom.jobs.price_history import DailyPriceTable, ReturnsTable
from trendloom.scratch import create_scratch_path
from trendloom.session import run_concurrently
from trendloom.sources.deliveries import infer_column_types, load_report, rejected_lines
from trendloom.sources.tables import read_table


def load_price_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load delivered price files into a typed table, quarantining malformed lines."""
    return _load_accepted_rows(spark, data_dir, "prices", output)


def load_fundamentals_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load delivered fundamentals, flagging whether each row's file has P/E and ROE columns."""
    return _load_accepted_rows(spark, data_dir, "fundamentals", output)


def load_securities_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load delivered securities files, preserving quoted and non-ASCII text."""
    return _load_accepted_rows(spark, data_dir, "securities", output)


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from all its values; unparseable values make a column a string."""
    return infer_column_types(read_table(spark, data_dir, "csv_lines"))


def load_csv_inferred(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all columns of each file using its inferred schema, and return one row per cell."""
    files = InferredFiles(spark, output or create_scratch_path(spark, "inferred"))
    return files.load(read_table(spark, data_dir, "csv_lines")).cells()


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each delivered file that a load would accept or reject, by reason."""
    return load_report(read_table(spark, data_dir, "csv_lines"))


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected line with its rejection reason, for reporting back to the supplier."""
    return rejected_lines(read_table(spark, data_dir, "csv_lines"))


def csv_to_training_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the labelled training table using only the delivered files."""
    lines = read_table(spark, data_dir, "csv_lines")
    return build_training_table_from_lines(
        lines, output or create_scratch_path(spark, "csv-training")
    )


def merge_price_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the price history keyed by symbol and date, then upsert new dates and corrections."""
    output = output or create_scratch_path(spark, "daily-prices")
    history = DailyPriceTable(spark, output)
    history.merge(_init_table_and_load_prices(spark, data_dir, history, output))
    return history.table.read()


def append_new_returns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill trailing returns, then append and return the rows for newly delivered dates."""
    output = output or create_scratch_path(spark, "returns")
    returns = ReturnsTable(spark, f"{output}/returns")
    appended = returns.append(
        _init_table_and_load_prices(spark, data_dir, returns, output)
    )
    return appended.withColumnRenamed("price_id", "line_id")


def _load_accepted_rows(
    spark: SparkSession, data_dir: str, kind: str, output: str | None
) -> DataFrame:
    deliveries = Deliveries(spark, output or create_scratch_path(spark, kind), kind)
    return deliveries.load(read_table(spark, data_dir, "csv_lines")).accepted()


def _init_table_and_load_prices(
    spark: SparkSession,
    data_dir: str,
    stored: DailyPriceTable | ReturnsTable,
    output: str,
) -> DataFrame:
    """Initialize ``stored`` from the price history while concurrently loading delivered prices."""
    _, delivered_prices = run_concurrently(
        spark,
        [
            lambda: stored.start(read_table(spark, data_dir, "prices")),
            lambda: load_price_files(spark, data_dir, f"{output}/deliveries"),
        ],
    )
    return delivered_prices
