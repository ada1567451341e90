"""Test salted joins and bucketed windows against their unsalted equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_tuples
from trendloom.functions.returns import forward_fill
from trendloom.operators.picks import first_per_key, last_per_key
from trendloom.operators.skew import (
    SALT_BUCKET,
    SPLIT_ROWS_CONF,
    count_rows_per_key,
    salted_join,
    split_at_random,
    split_in_order,
)
from trendloom.operators.windows import apply_lookback_window, add_exclusive_running_sum
from trendloom.session import TASK_WAVES, get_parallelism

SCHEMA = "key string, day int, id bigint, x double"
ORDER = ["day", "id"]


def make_skewed_rows(seed: int, null_share: float = 0.2) -> list[tuple]:
    """Generate skewed rows with long runs of nulls.

    About half of the rows share one hot key, and about half of those fall on the same day.
    """
    rng = random.Random(seed)
    return [
        (
            rng.choice(
                ["hot"] * 5
                + ["warm", "warm", f"cold{rng.randrange(20)}", None, "blank"]
            ),
            rng.choice([5, rng.randrange(10)]),
            row_id,
            None if rng.random() < null_share or 300 < row_id < 900 else rng.random(),
        )
        for row_id in range(2_000)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, as_if_large, how):
    df = frame(SCHEMA, make_skewed_rows(1))
    lookup_df = frame(
        "key string, tag int", [("hot", 1), ("hot", 2), ("cold3", 3), (None, 4)]
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], ["id"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("split", [split_at_random, split_in_order])
def test_hot_key_is_spread_across_salt_buckets(frame, as_if_large, split):
    salted_df = split(frame(SCHEMA, make_skewed_rows(2)), ["key"], ORDER).rows.filter(
        "key = 'hot'"
    )
    sizes = [size for _, size in salted_df.groupBy(SALT_BUCKET).count().collect()]
    assert max(sizes) < sum(sizes) / 4


def test_single_hot_key_gets_proportional_bucket_count(spark, as_if_large):
    df = spark.range(8_000).withColumn("key", F.greatest("id", F.lit(1_999)))
    ((_, n_buckets),) = collect_sorted_tuples(
        split_at_random(df, ["key"], ["id"]).heavy
    )
    assert n_buckets == TASK_WAVES * get_parallelism(spark) / 4


def test_keys_below_threshold_are_not_split(frame):
    assert (
        split_in_order(frame(SCHEMA, make_skewed_rows(3)), ["key"], ORDER).heavy is None
    )


def test_key_is_split_when_join_fan_out_makes_it_hot(frame, configure):
    configure({SPLIT_ROWS_CONF: "5000"})
    df = frame(SCHEMA, make_skewed_rows(4))
    fan_out_df = frame("key string, fan_out bigint", [("warm", 100), ("hot", 1)])
    split = split_in_order(
        df, ["key"], ORDER, count_rows_per_key(df, ["key"]).join(fan_out_df, "key")
    )
    assert [key for key, _ in collect_sorted_tuples(split.heavy)] == ["warm"]


@pytest.mark.parametrize(
    ("depth", "null_share"), [(1, 0.0), (7, 0.5), (400, 0.2), (30, 0.995)]
)
def test_bucketed_lookback_matches_unsalted_window(
    frame, as_if_large, depth, null_share
):
    def add_window_columns(df, window):
        filled_df = df.withColumn("filled", forward_fill("x", window))
        return filled_df.withColumns(
            {
                "earlier": F.lag("filled", depth).over(window),
                "n_recent": F.count("x").over(window.rowsBetween(-depth, 0)),
            }
        )

    df = frame(SCHEMA, make_skewed_rows(depth, null_share))
    split = split_in_order(df, ["key"], ORDER)
    assert split.heavy is not None
    expected_df = add_window_columns(df, Window.partitionBy("key").orderBy(*ORDER))
    assert_same_rows(
        apply_lookback_window(split, ORDER, depth, add_window_columns, filled="x"),
        expected_df,
    )


def test_bucketed_running_sum_matches_unsalted_window(frame, as_if_large):
    df = frame(SCHEMA, make_skewed_rows(5)).dropna(subset="key")
    expected_total = F.sum("day").over(
        Window.partitionBy("key").orderBy(*ORDER)
    ) - F.col("day")
    actual_df = add_exclusive_running_sum(
        split_in_order(df, ["key"], ORDER), ORDER, "day", "total"
    )
    assert_same_rows(actual_df, df.withColumn("total", expected_total))


def test_first_and_last_per_key_preserve_nulls(frame):
    df = frame(
        SCHEMA,
        [("a", 1, 2, 5.0), ("a", 1, 1, None), ("a", 2, 0, None), ("b", 1, 1, 1.0)],
    )
    assert collect_sorted_tuples(first_per_key(df, ["key"], ORDER)) == [
        ("a", 1, 1, None),
        ("b", 1, 1, 1.0),
    ]
    last_df = last_per_key(df, ["key"], ORDER, F.count("*").alias("n"))
    assert collect_sorted_tuples(last_df) == [("a", 2, 0, None, 3), ("b", 1, 1, 1.0, 1)]
