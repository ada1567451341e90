"""Test that results are unaffected by executor loss during and between jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest

from tests.support import assert_same_rows, collect_sorted_tuples
from trendloom.plans import preparation, requests


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@contextmanager
def losing_executors(
    spark, times: int = 12, every_seconds: float = 0.6
) -> Iterator[None]:
    stop_event = Event()

    def inject_failures() -> None:
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            simulate_executor_loss(spark)

    thread = Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        preparation.export_train_test_files,
        preparation.balance_classes_smote,
        requests.generate_signals,
    ],
)
def test_recomputes_same_result_after_executor_loss(
    spark, small_market, as_if_large, query
):
    baseline_rows = collect_sorted_tuples(query(spark, small_market))
    with losing_executors(spark):
        result_df = query(spark, small_market)
        simulate_executor_loss(spark)
        assert_same_rows(result_df, baseline_rows)
