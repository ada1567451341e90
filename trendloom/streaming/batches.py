"""Micro-batch handling shared by all streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from trendloom.operators.frames import cached
from trendloom.scratch import scratch_scope


def foreach_batch(
    stream: DataFrame, output: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handler(batch, batch_id)`` on each micro-batch, cached so the source is read once.

    After a restart Spark replays the unfinished batch with the same id, so ``handler`` must either
    be idempotent or pass the id to the tables it writes.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), cached(batch):
            handler(batch, batch_id)

    return stream.writeStream.option(
        "checkpointLocation", f"{output}/checkpoint"
    ).foreachBatch(process_batch)
