"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of filter values to push down to a scan as an IN predicate, and maximum number to
# use in a broadcast semi join.
_MAX_PUSHDOWN_VALUES = 100
MAX_BROADCAST_VALUES = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame, e.g. of model coefficients, that needs no task to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def aggregate_to_rows(rows: DataFrame, agg_expr: Column) -> DataFrame:
    """Evaluate ``agg_expr``, an array of structs, in one pass and return one row per struct."""
    # inline_outer keeps the optimizer from copying the whole aggregate into a non-empty filter.
    return rows.agg(agg_expr.alias("lines")).select(F.inline_outer("lines"))


def collect_bounded(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, raising if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {', '.join(df.columns)}")
    return table


def materialize_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Compute a small DataFrame once, check its size and recreate it from the collected rows."""
    return df.sparkSession.createDataFrame(collect_bounded(df, max_rows), df.schema)


def broadcast_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize a small DataFrame, check its size and mark it for broadcast."""
    return F.broadcast(materialize_bounded(df, max_rows))


def filter_by_keys(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, shuffling only if it is too large to broadcast."""
    keys_df = keys_df.select(key).distinct()
    values = keys_df.limit(MAX_BROADCAST_VALUES + 1).toArrow()[key]
    if len(values) > MAX_BROADCAST_VALUES:
        return rows.join(keys_df, key, "left_semi")
    return filter_by_values(rows, key, values)


def filter_by_values(rows: DataFrame, key: str, values: pa.ChunkedArray) -> DataFrame:
    """Keep rows whose ``key`` is in ``values`` (at most ``MAX_BROADCAST_VALUES`` items)."""
    if len(values) <= _MAX_PUSHDOWN_VALUES:
        return rows.where(F.col(key).isin(values.to_pylist()))
    keys_df = rows.sparkSession.createDataFrame(pa.table({key: values}))
    return rows.join(F.broadcast(keys_df), key, "left_semi")
