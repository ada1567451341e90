"""First, last and top-N row selection per key, with map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.missing import column


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus any ``extra_aggs`` over the key."""
    return _pick_per_key(F.min_by, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, plus any ``extra_aggs`` over the key."""
    return _pick_per_key(F.max_by, df, keys, order_by, extra_aggs)


def top_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based rank in ``place``.

    Spark also applies this rank filter before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= n
    )


def first_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order_by``, with a 1-based rank in ``place``."""
    sortable_row = F.struct(
        F.struct(*order_by), F.struct(*map(column, df.columns)).alias("row")
    )
    head = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(sortable_row)).alias("head"))
    )
    return head.select(F.posexplode("head")).select(
        (F.col("pos") + 1).alias("place"), "col.row.*"
    )


def _pick_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    values = F.struct(*(column(name) for name in df.columns if name not in keys))
    agg_df = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row"), *extra_aggs
    )
    return agg_df.select(*keys, "_row.*", *agg_df.columns[len(keys) + 1 :])
