"""Class balancing by synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.draws import SEED, random_below, random_uniform
from trendloom.operators.frames import union_all
from trendloom.operators.neighbors import N_NEIGHBORS, find_nearest_neighbors
from trendloom.operators.sampling import count_rows_per_class, add_shuffled_positions
from trendloom.scratch import materialize
from trendloom.session import compute_task_count

log = logging.getLogger(__name__)

_DRAWS_PER_TASK = 1_000_000
_DRAWS_PER_BATCH = 100


def find_undersized_classes(
    class_sizes: dict[object, int], k: int = N_NEIGHBORS
) -> list[object]:
    """Return the minority classes that are too small for each row to have ``k`` neighbors."""
    return [
        label
        for label, size in class_sizes.items()
        if size <= k and size < max(class_sizes.values())
    ]


def balance_classes(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    features: Sequence[str],
    k: int = N_NEIGHBORS,
    seed: int = SEED,
) -> DataFrame:
    """Keep every row, and add synthetic rows until all classes are as large as the largest.

    Each synthetic row is interpolated at a random fraction ``gap`` between a random base row and
    one of its ``k`` nearest neighbors in the same class. It has the base row's ID columns, plus the
    neighbor's prefixed with ``neighbor_``. The result does not depend on partitioning or row order.
    ``df`` is read several times.
    """
    class_sizes = count_rows_per_class(df, label_col)
    if undersized := find_undersized_classes(class_sizes, k):
        raise ValueError(
            f"a class needs more than {k} rows to be oversampled: {undersized}"
        )
    target_size = max(class_sizes.values(), default=0)
    log.info("rows after balancing: %d", target_size * len(class_sizes))

    dtypes = dict(df.dtypes)
    original_df = df.select(
        *id_cols,
        label_col,
        F.lit(False).alias("is_synthetic"),
        *(F.lit(None).cast(dtypes[name]).alias(f"neighbor_{name}") for name in id_cols),
        F.lit(None).cast("double").alias("gap"),
        *features,
    )
    minority_sizes = {
        label: size for label, size in class_sizes.items() if size < target_size
    }
    if not minority_sizes:
        return original_df

    # Rows of a very small class are sampled many times, so split each row's draws into batches.
    n_batches = {
        label: math.ceil(target_size / size / _DRAWS_PER_BATCH)
        for label, size in minority_sizes.items()
    }
    draws_by_class = {
        label: _sample_base_positions(
            df.sparkSession,
            label_col,
            label,
            size,
            target_size - size,
            n_batches[label],
            seed,
        )
        for label, size in minority_sizes.items()
    }

    # Join the first batch before the neighbor search, while the base rows are still narrow.
    minority_df = df.filter(F.col(label_col).isin(list(minority_sizes))).select(
        *id_cols, label_col, *features
    )
    indexed_df = add_shuffled_positions(
        minority_df, id_cols, [label_col], "bases", seed
    )
    first_batches = (
        union_all(draws_by_class.values()).filter(F.col("lot") == 0).drop("lot")
    )
    base_df = indexed_df.join(
        first_batches.hint("merge"), [label_col, "position"], "left"
    )
    base_df = materialize(base_df, "bases")
    keep_cols = ["position", "count"]
    neighbors_df = find_nearest_neighbors(
        base_df, id_cols, label_col, features, carry=features, k=k, keep=keep_cols
    )
    neighbors_df = neighbors_df.select(label_col, "row", "neighbors", "kept.*")
    sampled_df = neighbors_df.filter(F.col("count").isNotNull()).withColumn(
        "lot", F.lit(0).cast("bigint")
    )

    if multi_batch := {label: n for label, n in n_batches.items() if n > 1}:
        batch_count_map = F.create_map(
            *(F.lit(item) for pair in multi_batch.items() for item in pair)
        )
        batch_id = F.explode(
            F.sequence(F.lit(1).cast("bigint"), batch_count_map[F.col(label_col)] - 1)
        )
        replicas = (
            neighbors_df.filter(F.col(label_col).isin(list(multi_batch)))
            .drop("count")
            .withColumn("lot", batch_id)
        )
        remaining_batches = union_all(
            draws_by_class[label] for label in multi_batch
        ).hint("merge")
        sampled_df = sampled_df.unionByName(
            replicas.join(remaining_batches, [label_col, "position", "lot"])
        )
    return original_df.unionByName(
        _interpolate(sampled_df, id_cols, label_col, features, k, seed)
    )


def _sample_base_positions(
    spark: SparkSession,
    label_col: str,
    label: object,
    class_size: int,
    n_draws: int,
    n_batches: int,
    seed: int,
) -> DataFrame:
    """Sample positions in one class with replacement and count the draws per position and batch."""
    draws = spark.range(
        n_draws, numPartitions=compute_task_count(spark, n_draws, _DRAWS_PER_TASK)
    )
    return draws.groupBy(
        F.lit(label).alias(label_col),
        random_below(class_size, seed, "base", F.lit(label), "id").alias("position"),
        random_below(n_batches, seed, "lot", F.lit(label), "id").alias("lot"),
    ).count()


def _interpolate(
    sampled_df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    features: Sequence[str],
    k: int,
    seed: int,
) -> DataFrame:
    """Generate ``count`` synthetic rows from each sampled base row."""
    draw_key = (label_col, "position", "lot", "draw_no")
    pairs = sampled_df.withColumn(
        "draw_no", F.explode(F.sequence(F.lit(1), "count"))
    ).withColumns(
        {
            "neighbor": F.get(
                "neighbors", random_below(k, seed, "pick", *draw_key).cast("int")
            )["row"],
            "gap": random_uniform(seed, "gap", *draw_key),
        }
    )
    base = F.col("row")
    neighbor = F.col("neighbor")
    gap = F.col("gap")
    return pairs.select(
        *(base[name].alias(name) for name in id_cols),
        label_col,
        F.lit(True).alias("is_synthetic"),
        *(neighbor[name].alias(f"neighbor_{name}") for name in id_cols),
        gap,
        *(
            (base[name] + gap * (neighbor[name] - base[name])).alias(name)
            for name in features
        ),
    )
