"""Readers for the input tables, each a Parquet file or directory in a shared data directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Schemas of the tables that can be streamed, since a file stream needs its schema up front.
SCHEMAS = {
    "prices": """
        price_id bigint, symbol string, trade_date date, open_price double, close_price double,
        low_price double, high_price double, volume double""",
    "quotes": """
        quote_id bigint, ticker string, quote_date date, open_price double, high_price double,
        low_price double, close_price double, adj_close double, volume bigint,
        fetched_at timestamp""",
    "form_requests": """
        request_id bigint, form_kind string, tickers string, start_date date, end_date date,
        submitted_at timestamp""",
    "csv_lines": """
        line_id bigint, file_name string, file_kind string, line_no bigint, line_text string""",
}

# The id column of each training input, which records the row order of the source file.
ID_COLUMNS = {
    "prices": "price_id",
    "fundamentals": "fundamental_id",
    "securities": "security_id",
}


class TrainingInputs(NamedTuple):
    """The three input tables for training."""

    prices: DataFrame
    fundamentals: DataFrame
    securities: DataFrame


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table without imposing a schema, so that missing columns can be detected."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_training_inputs(spark: SparkSession, data_dir: str) -> TrainingInputs:
    """Read prices, fundamentals and securities."""
    return TrainingInputs(
        *(read_table(spark, data_dir, name) for name in TrainingInputs._fields)
    )


def read_table_stream(
    spark: SparkSession, landing_dir: str, table_name: str
) -> DataFrame:
    """Stream the Parquet files that arrive in ``landing_dir`` or its subdirectories."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(landing_dir)
