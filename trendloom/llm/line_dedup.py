"""Line-level deduplication of boilerplate, such as menus and notices, using Spark built-ins.

Texts are split on line feeds. Each line's deduplication key is the line with whitespace trimmed
and ASCII letters lowercased. Lines with an empty key are never removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.line_runs import HASH_COLUMNS, LineFrequencyIndex
from trendloom.llm.text import ascii_lower, once, strip_space, select_texts
from trendloom.operators.skew import salted_join
from trendloom.scratch import materialize, create_scratch_path


def remove_frequent_lines(
    documents: DataFrame,
    *passthrough_cols: Column | str,
    min_docs: int = 10,
    n_batches: int = 4
) -> DataFrame:
    """Remove every occurrence of the lines whose key appears in at least ``min_docs`` documents.

    Documents are added to a new index in ``n_batches`` batches, which bounds shuffle size without
    affecting the result. To persist an index across incremental loads, use ``LineFrequencyIndex``
    with ``hash_lines`` and ``remove_lines``. See ``remove_lines`` for the output schema. Duplicate
    rows count as one document, and all of them are returned.
    """
    spark = documents.sparkSession
    path = create_scratch_path(spark, "lines")
    lines = hash_lines(documents).withColumn(
        "batch", F.pmod(F.hash("doc_id"), n_batches)
    )
    lines.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)

    index = LineFrequencyIndex(spark, create_scratch_path(spark, "line-runs"), min_docs)
    for batch_id in range(n_batches):
        index.add(lines.filter(F.col("batch") == batch_id), batch_id)
    return remove_lines(documents, lines, index.frequent(), *passthrough_cols)


def hash_lines(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, zero-based ``line_no`` and a 128-bit key hash for each non-blank line."""
    lines = select_texts(documents).select(
        "doc_id", F.posexplode(_split_lines()).alias("line_no", "line")
    )
    keys = lines.withColumn("key", strip_space(F.col("line"))).filter(
        F.col("key") != ""
    )
    keys = keys.withColumn("key", ascii_lower(F.col("key")))
    hash_cols = [F.xxhash64(F.lit(name), "key").alias(name) for name in HASH_COLUMNS]
    return keys.select("doc_id", "line_no", *hash_cols)


def remove_lines(
    documents: DataFrame,
    lines: DataFrame,
    blocklist: DataFrame,
    *passthrough_cols: Column | str
) -> DataFrame:
    """Remove from the documents all ``lines`` whose hash is in ``blocklist``.

    Each output row has ``doc_id``, the remaining ``text``, the original line count ``n_lines``,
    ``n_dropped`` and ``passthrough_cols``. Null or empty text counts as one empty line, and a text
    with all lines removed becomes empty. The line-level join uses only hashes and line numbers, so
    each full text is shuffled just once.
    """
    blocklist = materialize(blocklist.select(*HASH_COLUMNS), "unwanted-lines")
    dropped = salted_join(
        lines, blocklist, HASH_COLUMNS, ["doc_id", "line_no"], "left_semi"
    )
    dropped = dropped.groupBy("doc_id").agg(F.collect_set("line_no").alias("_dropped"))
    joined = select_texts(documents, *passthrough_cols).join(
        dropped.hint("shuffle_hash"), "doc_id", "left"
    )

    def rebuild_text(all_lines: Column) -> Column:
        keep_idx = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "_dropped"
        )
        return F.array_join(
            F.transform(keep_idx, lambda line_no: F.get(all_lines, line_no)), "\n"
        )

    is_unchanged = F.col("_dropped").isNull()
    return joined.withColumns(
        {
            "text": F.when(is_unchanged, F.col("text")).otherwise(
                once(_split_lines(), rebuild_text)
            ),
            "n_lines": F.size(_split_lines()).cast("bigint"),
            "n_dropped": F.when(is_unchanged, 0)
            .otherwise(F.size("_dropped"))
            .cast("bigint"),
        }
    ).drop("_dropped")


def _split_lines() -> Column:
    return F.split("text", "\n")
