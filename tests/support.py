"""Helpers shared by the tests."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from trendloom.folders import HadoopFolder
from trendloom.operators.skew import SPLIT_ROWS_CONF

# Force the code paths used at scale: split skewed keys and disable automatic broadcast joins.
LARGE_RUN_CONF = {SPLIT_ROWS_CONF: "40", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2023-01-01."""
    return date(2023, 1, 1) + timedelta(days=offset)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def count_written_rows(directory: Path | str) -> int:
    """Count the rows in all Parquet files under a directory, recursively."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    )


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples in a deterministic order."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = (
        collect_sorted_tuples(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else _sort_rows(expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert _close(left, right), f"{left} != {right}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert (
        actual.schema.simpleString() == expected_schema
    ), f"{actual.schema.simpleString()} != {expected_schema}"
    assert_same_rows(actual, expected)
    return expected.num_rows


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_writing(table: str) -> Iterator[None]:
    """Interrupt a job after it writes the table's data files but before it commits them."""
    original_write_text = HadoopFolder.write_text

    def write_or_interrupt(folder: HadoopFolder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}"):
            raise InterruptedError(table)
        original_write_text(folder, name, text)

    with patch.object(HadoopFolder, "write_text", write_or_interrupt):
        yield


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_close, left, right))
    return left == right
