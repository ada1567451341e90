"""Skew-tolerant window functions for series of any length.

A standard window sorts all rows of a key in one task. Here a long series is split into range
buckets, each padded with overlap rows: copies of the few rows that precede it. Standard window
functions then return exactly the same results as over the full series, and the overlap rows are
dropped afterwards.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendloom.operators.picks import top_per_key
from trendloom.operators.skew import N_SALT_BUCKETS, SALT_BUCKET, Split
from trendloom.scratch import materialize

_IS_COPY = "_is_copy"
_IS_GAP = "_is_gap"


def with_overlap_rows(
    split: Split, order: Sequence[str], lookback: int, filled: str | None = None
) -> Split:
    """Add the overlap rows that ``apply_lookback_window`` needs, unless already present.

    Call this before joins that preserve or fan out a key's rows. That way only narrow rows are
    copied, and the joins and the window share a single shuffle by bucket.
    """
    if _IS_COPY in split.rows.columns:
        return split
    rows = split.rows.withColumn(_IS_COPY, F.lit(False))
    if split.heavy is not None:
        overlap_rows = materialize(
            _build_overlap_rows(split, order, lookback, filled), "lead-ins"
        )
        rows = rows.unionByName(overlap_rows.withColumn(_IS_COPY, F.lit(True)))
    return replace(split, rows=rows)


def apply_lookback_window(
    split: Split,
    order: Sequence[str],
    lookback: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    filled: str | None = None,
) -> DataFrame:
    """Apply ``transform(rows, window)``, which may read up to ``lookback`` preceding rows.

    ``split`` must come from ``split_in_order``, and ``order`` must be unique within a key.
    ``transform`` may also forward-fill the column ``filled`` across any number of nulls.
    """
    rows = with_overlap_rows(split, order, lookback, filled).rows
    result = transform(rows, Window.partitionBy(*split.piece_keys).orderBy(*order))
    return result.filter(~F.col(_IS_COPY)).drop(_IS_COPY, SALT_BUCKET, N_SALT_BUCKETS)


def add_exclusive_running_sum(
    split: Split, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over all preceding rows of each non-null key."""

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum(value_col).over(window) - F.col(value_col)

    sum_in_bucket = sum_preceding(Window.partitionBy(*split.piece_keys).orderBy(*order))
    if split.heavy is None:
        return split.merged().withColumn(output_col, sum_in_bucket)
    bucket_totals = split.rows.groupBy(*split.piece_keys).agg(
        F.sum(value_col).alias(value_col)
    )
    bucket_offset = sum_preceding(
        Window.partitionBy(*split.keys).orderBy(SALT_BUCKET)
    ).alias(output_col)
    rows = split.rows.join(
        bucket_totals.select(*split.piece_keys, bucket_offset), split.piece_keys
    )
    return rows.withColumn(output_col, F.col(output_col) + sum_in_bucket).select(
        *split.merged().columns, output_col
    )


def get_series_tails(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    filled: str | None = None,
) -> DataFrame:
    """Return the trailing rows that later rows depend on, at most ``2 * (lookback + 1)`` per key.

    These are the last ``lookback + 1`` rows where ``filled`` is non-null, and as many where it is
    null. Together they cover the last ``lookback`` rows and the last non-null value before them.
    """
    flagged = rows.withColumn(_IS_GAP, _is_gap(filled))
    newest_first = [F.desc(name) for name in order]
    return top_per_key(flagged, [*keys, _IS_GAP], newest_first, lookback + 1).drop(
        _IS_GAP, "place"
    )


def _is_gap(filled: str | None) -> Column:
    return F.col(filled).isNull() if filled else F.lit(False)


def _build_overlap_rows(
    split: Split, order: Sequence[str], lookback: int, filled: str | None
) -> DataFrame:
    """Return the tail of the preceding rows for every bucket except a key's first.

    A bucket's tail is replicated to later buckets until enough newer rows supersede it, which keeps
    the result exact when buckets are small, empty or all null. The target buckets are derived from
    per-bucket counts, so no single task has to process all the tails of a key.
    """
    last_bucket = F.col(N_SALT_BUCKETS) - 1
    skewed_rows = split.rows.filter(last_bucket > 0)
    tails = get_series_tails(
        skewed_rows, [*split.keys, SALT_BUCKET], order, lookback, filled
    )
    tails = tails.withColumn(
        "_kind", F.struct(*split.keys, _is_gap(filled).alias(_IS_GAP))
    )
    tails = materialize(tails, "tails")

    window = Window.partitionBy("_kind")
    tail_counts = tails.groupBy("_kind", SALT_BUCKET, N_SALT_BUCKETS).count()
    tail_counts = tail_counts.withColumns(
        {
            "_so_far": F.sum("count").over(window.orderBy(SALT_BUCKET)),
            "_next": F.coalesce(
                F.lead(SALT_BUCKET).over(window.orderBy(SALT_BUCKET)), last_bucket
            ),
        }
    )
    last_target_bucket = F.max("_next").over(
        window.orderBy("_so_far").rangeBetween(0, lookback)
    )
    target_ranges = tail_counts.select(
        "_kind", SALT_BUCKET, last_target_bucket.alias("_until")
    )
    return (
        tails.join(
            target_ranges.filter(F.col("_until") > F.col(SALT_BUCKET)),
            ["_kind", SALT_BUCKET],
        )
        .withColumn(
            SALT_BUCKET, F.explode(F.sequence(F.col(SALT_BUCKET) + 1, "_until"))
        )
        .drop("_kind", "_until")
    )
