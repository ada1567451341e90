"""Missing-value handling. Inputs may use null or NaN; the library always uses null internally."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can contain NaN."""
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark orders NaN above all numbers, which would mislabel rows."""
    null = F.lit(None)
    return df.withColumns(
        {name: F.nanvl(column(name), null) for name in float_columns(df)}
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(and_, (column(name).isNotNull() for name in columns), F.lit(True))


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Fail fast with a ``ValueError`` naming the input and any missing required columns."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{input_name} lacks required columns: {', '.join(missing)}")
