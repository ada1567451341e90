"""Exact word and byte-sequence counts over a corpus, and selection of the most frequent keys."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.batches import Batches, slice_batches

# Longer words are excluded from broadcast tables, so that row count bounds table size.
MAX_SHARED_KEY_BYTES = 64

# Above this many buffered keys, a task merges its partial counts and flushes them to the shuffle.
_MAX_BUFFERED_KEYS = 1_000_000

_BINS_PER_DOUBLING = 4


def count_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], pa.Array | np.ndarray],
    key_type: str,
) -> DataFrame:
    """Return the total count ``n`` of each ``key`` that ``extract_keys`` finds in the texts.

    Counts are pre-aggregated map-side, so frequent keys do not skew the shuffle.
    """

    def merge_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_key = pa.Table.from_batches(buffer).group_by("key", use_threads=False)
        return (
            by_key.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).to_batches()
        )

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in slice_batches(batches):
            buffer.append(
                pa.record_batch(
                    _value_counts(extract_keys(batch["text"])), ["key", "n"]
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_KEYS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, f"key {key_type}, n bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return at most ``max_rows`` rows with the highest ``n``, using a histogram, not a sort."""
    frequency_bin = F.floor(F.log2("n") * _BINS_PER_DOUBLING)
    cumulative_rows = 0
    for bin_idx, n_rows in sorted(
        counts.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            return counts.filter(frequency_bin > bin_idx)
    return counts


def _value_counts(keys: pa.Array | np.ndarray) -> list[pa.Array | np.ndarray]:
    """Return distinct keys and counts. Sorting numbers is several times faster than hashing."""
    if isinstance(keys, np.ndarray):
        return list(np.unique_counts(keys))
    return keys.value_counts().flatten()
