"""Reproducible random splits, folds and samples with exact sizes.

All of them order rows by a seeded hash of the row ID. Hash ranges are evenly populated regardless
of data skew, and per-range row counts give each range's start offset, so no group is ever sorted
in a single task.
"""

from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.draws import SEED, random_bits
from trendloom.operators.frames import collect_bounded
from trendloom.session import get_parallelism

SUBSETS = ("train", "test")
TEST_FRACTION = Fraction(1, 5)

# Groups correspond to classes. This limit bounds the size of collected per-class summaries.
MAX_CLASSES = 64

_RANGES_PER_TASK = 16
_MAX_RANGE_BITS = 16


def count_rows_per_class(df: DataFrame, label_col: str) -> dict[object, int]:
    """Return the row count of each class."""
    counts = collect_bounded(df.groupBy(label_col).count(), MAX_CLASSES)
    return dict(
        sorted(
            zip(counts[label_col].to_pylist(), counts["count"].to_pylist(), strict=True)
        )
    )


def add_shuffled_positions(
    df: DataFrame,
    id_cols: Sequence[str],
    group_cols: Sequence[str],
    salt: str,
    seed: int = SEED,
    between: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Add ``position``, a random permutation of 0 .. ``group_size`` - 1 within each group.

    ``between`` filters positions to inclusive (lower, upper) bounds, which may reference
    ``group_size``. Rows in hash ranges outside the bounds are dropped before the shuffle.
    """
    n_ranges = _RANGES_PER_TASK * get_parallelism(df.sparkSession)
    range_bits = min(n_ranges.bit_length(), _MAX_RANGE_BITS)
    row_hash = random_bits(seed, salt, *id_cols)
    hashed_df = df.withColumn("_range", F.shiftright(row_hash, 64 - range_bits))

    ranges = _compute_range_offsets(hashed_df, group_cols, 2**range_bits)
    if between:
        lower, upper = between
        start = F.col("_start")
        ranges = ranges.filter((start <= upper) & (start + F.col("_size") > lower))

    range_window = Window.partitionBy(*group_cols, "_range").orderBy(row_hash, *id_cols)
    indexed_df = (
        hashed_df.join(F.broadcast(ranges), [*group_cols, "_range"])
        .withColumn("position", F.col("_start") + F.row_number().over(range_window) - 1)
        .select(*df.columns, "position", "group_size")
    )
    return (
        indexed_df.filter(F.col("position").between(*between))
        if between
        else indexed_df
    )


def train_test_split(
    df: DataFrame,
    id_cols: Sequence[str],
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``subset``: 'test' for exactly ``ceil(n * test_fraction)`` random rows, else 'train'.

    Only the last test row in hash order is looked up. Every row is then assigned by comparison with
    that boundary, so the full dataset is not shuffled.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    fraction = Fraction(test_fraction).limit_denominator(10_000)
    last_test_pos = F.expr(
        f"(group_size * {fraction.numerator} - 1) div {fraction.denominator}"
    )
    sort_key = [random_bits(seed, "split", *id_cols), *map(F.col, id_cols)]

    ids_df = df.select(*id_cols)
    boundary_df = add_shuffled_positions(
        ids_df, id_cols, [], "split", seed, between=(last_test_pos, last_test_pos)
    )
    boundary = boundary_df.select(*sort_key).first()
    if boundary is None:
        return df.withColumn("subset", F.lit("train"))
    is_test = F.lit(True)
    for value, limit in reversed(list(zip(sort_key, boundary, strict=True))):
        is_test = (value < limit) | ((value == limit) & is_test)
    return df.withColumn("subset", F.when(is_test, "test").otherwise("train"))


def filter_subset(split_df: DataFrame, subset: str) -> DataFrame:
    """Return the rows in the given subset of a train/test split."""
    return split_df.filter(F.col("subset") == subset)


def assign_stratified_folds(
    df: DataFrame,
    id_cols: Sequence[str],
    group_col: str,
    n_folds: int,
    seed: int = SEED,
) -> DataFrame:
    """Add a 1-based ``fold`` column. Fold sizes within each group differ by at most one."""
    indexed_df = add_shuffled_positions(df, id_cols, [group_col], "folds", seed)
    fold = F.expr(f"position * {int(n_folds)} div group_size + 1").cast("int")
    return indexed_df.select(*df.columns, fold.alias("fold"))


def stratified_sample(
    df: DataFrame,
    id_cols: Sequence[str],
    group_col: str,
    sample_size: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``sample_size`` rows per group without replacement, or all rows of a smaller group.

    ``draw_no`` starts at 1, and ``weight`` is the number of rows each sampled row represents.
    """
    bounds = (F.lit(0), F.lit(sample_size - 1))
    sampled_df = add_shuffled_positions(
        df, id_cols, [group_col], "sample", seed, between=bounds
    )
    return sampled_df.select(
        *df.columns,
        (F.col("position") + 1).cast("int").alias("draw_no"),
        (F.col("group_size") / F.least("group_size", F.lit(sample_size))).alias(
            "weight"
        ),
    )


def _compute_range_offsets(
    hashed_df: DataFrame, group_cols: Sequence[str], n_ranges: int
) -> DataFrame:
    """Compute the row count, start offset and group size for each group and hash range."""
    range_sizes = hashed_df.groupBy(*group_cols, "_range").agg(
        F.count("*").alias("_size")
    )
    ranges = collect_bounded(range_sizes, MAX_CLASSES * n_ranges).sort_by("_range")
    group_keys = []
    offsets = []
    running_counts = Counter()
    for row in ranges.to_pylist():
        group_keys.append(tuple(row[name] for name in group_cols))
        offsets.append(running_counts[group_keys[-1]])
        running_counts[group_keys[-1]] += row["_size"]
    ranges = ranges.append_column("_start", pa.array(offsets, pa.int64()))
    ranges = ranges.append_column(
        "group_size", pa.array(map(running_counts.get, group_keys), pa.int64())
    )
    return hashed_df.sparkSession.createDataFrame(ranges)
