"""Salting for skewed keys, so that joins and windows never send a whole skewed key to one task.

A single pre-aggregated count detects the skewed keys. All other keys stay in one bucket at no
extra cost. Rows of a skewed key are bucketed either by hash, which is sufficient for joins, or by
contiguous range, which also supports window functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trendloom.functions.draws import SEED, random_below, random_uniform
from trendloom.operators.frames import collect_bounded
from trendloom.session import TASK_WAVES, get_parallelism

# Session config: keys with at most this many rows are never salted.
SPLIT_ROWS_CONF = "spark.trendloom.splitRows"
_DEFAULT_SPLIT_ROWS = 50_000

SALT_BUCKET = "_piece"
N_SALT_BUCKETS = "_n_pieces"

_SAMPLES_PER_BUCKET = 32


@dataclass(frozen=True)
class Split:
    """A salted DataFrame, in which each row has its salt bucket and its key's bucket count.

    ``heavy`` holds the bucket count of each skewed key, or is None if no key is skewed.
    """

    rows: DataFrame
    keys: list[str]
    heavy: DataFrame | None

    @property
    def piece_keys(self) -> list[str]:
        """The key columns, plus the salt column if any key is skewed."""
        return self.keys if self.heavy is None else [*self.keys, SALT_BUCKET]

    def join(self, lookup: DataFrame, how: str = "inner") -> "Split":
        """Join on the salted keys, replicating ``lookup`` rows across their key's buckets."""
        return replace(
            self, rows=self.rows.join(self.per_piece(lookup), self.piece_keys, how)
        )

    def expand(
        self, lookup: DataFrame, n_partitions: int, how: str = "inner"
    ) -> "Split":
        """Run a salted join for a small input with high fan-out.

        If Spark broadcast or coalesced the small input, one task would produce all the output of a
        skewed key. To avoid that, repartition into ``n_partitions`` and use a sort-merge join.
        """
        repartitioned = self.rows.repartition(n_partitions, *self.piece_keys)
        replicated = self.per_piece(lookup).hint("merge")
        return replace(self, rows=repartitioned.join(replicated, self.piece_keys, how))

    def merged(self) -> DataFrame:
        """Return the rows without the salt columns."""
        return self.rows.drop(SALT_BUCKET, N_SALT_BUCKETS)

    def per_piece(self, lookup: DataFrame) -> DataFrame:
        """Replicate each ``lookup`` row once per salt bucket of its key."""
        if self.heavy is None:
            return lookup
        bucket_ids = F.explode(F.sequence(F.lit(0), F.col(N_SALT_BUCKETS) - 1))
        with_counts = _with_bucket_count(lookup, self.keys, self.heavy)
        return with_counts.withColumn(SALT_BUCKET, bucket_ids).drop(N_SALT_BUCKETS)


def count_rows_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count of each key as ``n_rows``."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n_rows"))


def split_at_random(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    sizes: DataFrame | None = None,
    min_shares: int = 1,
) -> Split:
    """Salt skewed keys using a hash of ``row_id``.

    ``sizes`` supplies precomputed counts in place of ``count_rows_per_key``. Its optional
    ``fan_out`` column gives, per key, the rows a downstream join outputs for each input row. The
    target bucket size is the total work divided by the bucket budget. The budget scales with the
    cluster, so buckets grow with the table unless ``min_shares`` grows too.
    """
    keys = list(keys)
    skewed_keys = _find_skewed_keys(rows, keys, sizes, min_shares)
    if skewed_keys is None:
        return _single_bucket_split(rows, keys)
    skewed_keys = skewed_keys.drop("n_rows")
    salt = random_below(F.col(N_SALT_BUCKETS), SEED, "salt", *row_id).cast("int")
    return Split(
        _with_bucket_count(rows, keys, skewed_keys).withColumn(SALT_BUCKET, salt),
        keys,
        skewed_keys,
    )


def split_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sizes: DataFrame | None = None,
) -> Split:
    """Range-partition skewed keys into roughly equal buckets, numbered by ``order``."""
    keys = list(keys)
    skewed_keys = _find_skewed_keys(rows, keys, sizes)
    if skewed_keys is None:
        return _single_bucket_split(rows, keys)

    key_bounds = collect_bounded(
        _sample_bucket_boundaries(rows, keys, order, skewed_keys),
        _get_bucket_budget(rows),
    )
    bounds = key_bounds["cuts"].combine_chunks()
    key_bounds = key_bounds.drop("cuts").append_column(
        "_first_cut", bounds.offsets[:-1]
    )
    skewed_keys = F.broadcast(rows.sparkSession.createDataFrame(key_bounds))
    # Use one literal array for all boundaries; joining per-key arrays would copy them to every row.
    bounds_json = F.lit(f"[{','.join(bounds.values.to_pylist())}]")
    all_bounds = F.from_json(bounds_json, ArrayType(rows.select(*order).schema))
    bucket = _count_boundaries_before(F.struct(*order), all_bounds, len(bounds.values))
    bucketed = _with_bucket_count(rows, keys, skewed_keys).withColumn(
        SALT_BUCKET, bucket
    )
    return Split(bucketed.drop("_first_cut"), keys, skewed_keys.drop("_first_cut"))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``lookup`` with few rows per key."""
    return split_at_random(rows, keys, row_id).join(lookup, how).merged()


def _single_bucket_split(rows: DataFrame, keys: list[str]) -> Split:
    return Split(
        rows.withColumns({SALT_BUCKET: F.lit(0), N_SALT_BUCKETS: F.lit(1)}), keys, None
    )


def _get_bucket_budget(rows: DataFrame) -> int:
    return TASK_WAVES * get_parallelism(rows.sparkSession)


def _find_skewed_keys(
    rows: DataFrame, keys: list[str], sizes: DataFrame | None, min_shares: int = 1
) -> DataFrame | None:
    """Return the skewed keys with their row and bucket counts, or None if there are none.

    A key is skewed only if it exceeds the total work divided by the bucket budget. The result is
    therefore bounded by the budget and safe to broadcast, and no other key needs salting.
    """
    spark = rows.sparkSession
    budget = max(_get_bucket_budget(rows), min_shares)
    skew_threshold = int(spark.conf.get(SPLIT_ROWS_CONF, str(_DEFAULT_SPLIT_ROWS)))
    sizes = count_rows_per_key(rows, keys) if sizes is None else sizes
    fan_out = F.col("fan_out") if "fan_out" in sizes.columns else 1
    work_per_key = sizes.select(
        *keys, "n_rows", (F.col("n_rows") * fan_out).alias("work")
    )
    candidates = (
        work_per_key.filter(F.col("work") > skew_threshold)
        .orderBy(F.desc("work"))
        .limit(budget)
        .toArrow()
    )
    if not candidates.num_rows:
        return None
    bucket_size = max(
        skew_threshold, work_per_key.agg(F.sum("work")).first()[0] // budget + 1
    )
    candidates = candidates.filter(pc.field("work") > bucket_size)
    if not candidates.num_rows:
        return None
    n_buckets = F.ceil(F.col("work") / bucket_size).cast("int").alias(N_SALT_BUCKETS)
    skewed_keys = spark.createDataFrame(candidates, work_per_key.schema).select(
        *keys, "n_rows", n_buckets
    )
    return F.broadcast(skewed_keys)


def _sample_bucket_boundaries(
    rows: DataFrame, keys: list[str], order: Sequence[str], skewed_keys: DataFrame
) -> DataFrame:
    """Return the sorted bucket upper bounds of each skewed key, as JSON strings.

    Only a few rows are sampled per bucket, so the bucket budget limits the window and array sizes.
    """
    sample_fraction = _SAMPLES_PER_BUCKET * F.col(N_SALT_BUCKETS) / F.col("n_rows")
    sample = rows.select(*keys, *order).join(skewed_keys, keys)
    sample = sample.filter(random_uniform(SEED, "cuts", *order) < sample_fraction)

    key_window = Window.partitionBy(*keys)
    rank = F.row_number().over(key_window.orderBy(*order)).cast("bigint")

    def get_bucket(sample_rank: Column) -> Column:
        return F.floor(
            sample_rank * F.col(N_SALT_BUCKETS) / (F.count("*").over(key_window) + 1)
        )

    boundary_rows = sample.withColumn(
        "_ends", get_bucket(rank) > get_bucket(rank - 1)
    ).filter("_ends")
    bounds = F.transform(
        F.sort_array(F.collect_list(F.struct(*order))), lambda bound: F.to_json(bound)
    )
    return boundary_rows.groupBy(*keys).agg(
        bounds.alias("cuts"), (F.size(bounds) + 1).alias(N_SALT_BUCKETS)
    )


def _count_boundaries_before(
    sort_key: Column, all_bounds: Column, n_bounds: int
) -> Column:
    """Find a row's bucket by binary search of its key's boundaries, starting at ``_first_cut``."""

    def advance(bucket: Column, stride: Column) -> Column:
        bound = F.get(all_bounds, F.col("_first_cut") + bucket + stride - 1)
        exceeds_bound = (bucket + stride < F.col(N_SALT_BUCKETS)) & (sort_key > bound)
        return F.when(exceeds_bound, bucket + stride).otherwise(bucket)

    strides = F.lit([2**bit for bit in range(n_bounds.bit_length(), -1, -1)])
    bucket_id = F.when(
        F.col(N_SALT_BUCKETS) > 1, F.aggregate(strides, F.lit(0), advance)
    )
    return F.coalesce(bucket_id, F.lit(0))


def _with_bucket_count(
    rows: DataFrame, keys: list[str], skewed_keys: DataFrame
) -> DataFrame:
    return rows.join(skewed_keys, keys, "left").withColumn(
        N_SALT_BUCKETS, F.coalesce(N_SALT_BUCKETS, F.lit(1))
    )
