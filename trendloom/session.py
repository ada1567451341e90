"""SparkSession setup and helpers for parallelism and broadcasting."""

import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# Using several partitions per task slot balances the load when partition sizes are skewed.
TASK_WAVES = 4

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_default_ref_counts: Counter[tuple[str, str]] = Counter()
_default_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName("trendloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_default(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session config if it is unset.

    The default is reference-counted and is unset again when the last thread using it exits.
    """
    key = spark._jsparkSession.sessionUUID(), name
    with _default_lock:
        if (
            is_managed := key in _default_ref_counts
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _default_ref_counts[key] += 1
    try:
        yield
    finally:
        with _default_lock:
            if is_managed:
                _default_ref_counts[key] -= 1
                if not _default_ref_counts[key]:
                    del _default_ref_counts[key]
                    spark.conf.unset(name)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def compute_task_count(
    spark: SparkSession, n_rows: int, rows_per_task: int, waves: int = TASK_WAVES
) -> int:
    """Return a task count targeting ``rows_per_task``, capped at ``waves`` times the parallelism.

    The minimum is two, so small inputs run the same hash-partitioned plan as large ones.
    """
    return max(
        2, min(waves * get_parallelism(spark), math.ceil(n_rows / rows_per_task))
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently to use otherwise idle task slots."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(1, len(thread_targets))) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
        return [future.result() for future in futures]


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value with its class definitions so executors do not need this package."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself.

    Broadcasts use standard pickle, which only serializes classes by reference.
    """

    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
