import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples
from trendloom.operators.sampling import (
    add_shuffled_positions,
    assign_stratified_folds,
    stratified_sample,
    train_test_split,
)


@pytest.fixture
def rows(spark):
    label = (
        F.when(F.col("id") < 3, "rare")
        .when(F.col("id") < 1_004, "some")
        .otherwise("most")
    )
    return spark.range(5_001).withColumn("label", label)


@pytest.mark.parametrize("n_rows", [0, 1, 5, 6, 11, 3_000])
def test_split_holds_out_one_fifth_rounded_up(spark, n_rows):
    subset_sizes = Counter(
        subset
        for _, subset in collect_sorted_tuples(
            train_test_split(spark.range(n_rows), ["id"])
        )
    )
    assert (subset_sizes["test"], subset_sizes.total()) == (
        math.ceil(n_rows / 5),
        n_rows,
    )


def test_split_depends_on_seed_but_not_partitioning(rows, configure):
    split = collect_sorted_tuples(train_test_split(rows, ["id"]))
    assert split != collect_sorted_tuples(train_test_split(rows, ["id"], seed=1))
    configure({"spark.sql.shuffle.partitions": "13"})
    assert split == collect_sorted_tuples(
        train_test_split(rows.orderBy(F.desc("id")).repartition(7), ["id"])
    )


def test_split_is_uniform_across_id_ranges(rows):
    test_df = train_test_split(rows, ["id"]).filter("subset = 'test' AND id < 5000")
    for _, n_test in test_df.groupBy(F.floor(F.col("id") / 500)).count().collect():
        assert abs(n_test - 100) < 4 * math.sqrt(500 * 0.2 * 0.8)


def test_positions_are_a_permutation_of_each_group(rows):
    shuffled = collect_sorted_tuples(
        add_shuffled_positions(rows, ["id"], ["label"], "test")
    )
    for label, size in {"rare": 3, "some": 1_001, "most": 3_997}.items():
        group = [
            (position, n)
            for _, row_label, position, n in shuffled
            if row_label == label
        ]
        assert sorted(group) == [(position, size) for position in range(size)]


def test_folds_are_balanced_within_each_label(rows):
    sizes = Counter(
        collect_sorted_tuples(
            assign_stratified_folds(rows, ["id"], "label", 5).drop("id")
        )
    )
    assert sizes.total() == 5_001
    for label in ("rare", "some", "most"):
        fold_sizes = [sizes[label, fold] for fold in range(1, 6)]
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_stratified_sample_is_numbered_and_weighted_per_label(rows):
    sample = collect_sorted_tuples(stratified_sample(rows, ["id"], "label", 200))
    assert sample == collect_sorted_tuples(
        stratified_sample(rows.repartition(5), ["id"], "label", 200)
    )
    assert len({row_id for row_id, *_ in sample}) == 403
    for label, size in {"rare": 3, "some": 1_001, "most": 3_997}.items():
        n_sampled = min(size, 200)
        actual = sorted(
            (number, weight)
            for _, row_label, number, weight in sample
            if row_label == label
        )
        assert actual == [(number + 1, size / n_sampled) for number in range(n_sampled)]
