"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import gc
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trendloom.folders import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the temp dir."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Create a path on shared storage, deleted when the application or ``scratch_scope`` exits."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    if scope := _scope.get():
        scope.callback(temp_dir.remove)
    return f"{temp_dir.path}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created in the block on exit. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back so that it is computed only once.

    Like a reliable checkpoint, this truncates the lineage and survives executor loss. It also
    enables column pruning on later reads and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = create_scratch_path(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can delete the shuffle files of unreferenced DataFrames.

    Spark only detects unused shuffles during driver GC, which rarely runs on an idle driver.
    """
    gc.collect()
    spark._jvm.System.gc()
