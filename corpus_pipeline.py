"""Corpus pipeline: filter, deduplicate, tokenize and pack raw documents into training windows.

Each stage consumes the output of the previous one. All stages except packing preserve the input
columns, including any extra ones. Rows with a null ``doc_id`` are dropped, null text is treated as
empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm.byte_pairs import BytePairTokenizer
from trendloom.llm.chunks import resolve_tokenizer_path
from trendloom.llm.line_dedup import remove_frequent_lines
from trendloom.llm.mixture import pack_mixture
from trendloom.llm.near_duplicates import drop_near_duplicates
from trendloom.llm.quality import score_quality
from trendloom.llm.queries import BYTE_PAIR_FILE
from trendloom.llm.text import filter_documents_by_id, strip_space
from trendloom.llm.toxicity import fit_toxicity
from trendloom.scratch import create_scratch_path, scratch_scope
from trendloom.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by weakly supervised quality rules. Duplicate rows get the same result."""
    return filter_documents_by_id(docs, score_quality(docs).verdicts.filter("kept"))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on labelled documents and keep all documents scoring below 0.5.

    Empty texts are kept, and nothing is filtered out if no document is labelled toxic. Duplicate
    rows get the same result.
    """
    return fit_toxicity(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and recompute ``n_chars``.

    Documents left blank by the removal are dropped. Documents with no removed lines pass through
    unchanged, even if their text is null. Duplicate rows get the same result.
    """
    text = F.col("text")
    passthrough = F.struct("*").dropFields("text").alias("others")
    cleaned = remove_frequent_lines(
        docs, passthrough, text.isNotNull().alias("had_text"), min_docs=10
    )
    is_unchanged = F.col("n_dropped") == 0
    columns = {name: F.col("others")[name] for name in docs.columns}
    columns["text"] = F.when(F.col("had_text"), text)
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            F.length(text)
        )
    filtered = cleaned.filter(is_unchanged | (strip_space(text) != ""))
    return filtered.select(*(expr.alias(name) for name, expr in columns.items()))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group (five-word shingles, Jaccard similarity >= 0.8).

    Texts with no words never match and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token windows and return segments with token ids and a checksum.

    Each window follows the source proportions of the remaining data. Empty text encodes to just
    the EOS token, and duplicate rows are packed separately.
    """
    tokenizer = BytePairTokenizer(
        spark, resolve_tokenizer_path(BYTE_PAIR_FILE), end_id=0
    )
    return pack_mixture(docs, tokenizer, length=1024).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage's output is written to shared storage and read back, so executor loss only recomputes
    part of one stage. A stage's own scratch files are deleted when it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = create_scratch_path(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
