"""Distributed prefix sums over groups that are too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.session import TASK_WAVES, get_parallelism


def with_offsets(
    df: DataFrame, group_col: str, size: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``size`` within each group, ordered by a hash of ``doc_id``.

    The hashes are split into ranges, so only a group's per-range totals go through a single task.
    The result does not depend on the input partitioning. ``group_col`` must not contain nulls.
    """
    bits = (TASK_WAVES * get_parallelism(df.sparkSession)).bit_length()
    id_hash = F.xxhash64("doc_id")
    ranged = df.withColumn("_range", F.shiftright(id_hash, 64 - bits)).withColumn(
        "_size", size
    )

    def sum_preceding(partition_cols: list[str], *order_cols: Column | str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_size").over(running_window) - F.col("_size")

    totals = ranged.groupBy(group_col, "_range").agg(F.sum("_size").alias("_size"))
    starts = totals.select(
        group_col, "_range", sum_preceding([group_col], "_range").alias("_start")
    )
    offset = F.col("_start") + sum_preceding([group_col, "_range"], id_hash, "doc_id")
    joined = ranged.join(starts.hint("shuffle_hash"), [group_col, "_range"])
    return joined.select(*df.columns, offset.alias(output_col))
