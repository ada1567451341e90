"""Named queries that run each operator on a full table from a data directory.

Most queries replace text or token id outputs with digests, which are easier to compare.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm.best_fit import write_packed
from trendloom.llm.byte_pairs import BytePairTokenizer
from trendloom.llm.chunks import resolve_tokenizer_path
from trendloom.llm.line_dedup import remove_frequent_lines
from trendloom.llm.mixture import pack_mixture
from trendloom.llm.near_duplicates import find_near_duplicates
from trendloom.llm.ppm import fit_ppm
from trendloom.llm.quality import score_quality
from trendloom.llm.sentence_pieces import SentencePieceTokenizer
from trendloom.llm.sharding import (
    assign_shards,
    build_uniform_tree,
    extend_tree,
    shard_for_key,
)
from trendloom.llm.text import sanitized_text
from trendloom.llm.toxicity import fit_toxicity
from trendloom.llm.unigrams import fit_unigrams
from trendloom.llm.voronoi import top_inner_products
from trendloom.scratch import create_scratch_path
from trendloom.session import run_concurrently
from trendloom.sources.tables import read_table

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"

# Token id of <|endoftext|> in the BPE vocabulary.
END_OF_TEXT_ID = 50256


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and an add-one unigram baseline.

    Both models train on six of seven folds; the remaining fold is marked ``held_out``.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(7) == 2
    train_df = documents.filter(~held_out)
    fit_jobs = [partial(fit, train_df) for fit in (fit_unigrams, fit_ppm)]
    unigram_model, ppm_model = run_concurrently(spark, fit_jobs)
    score_jobs = [
        partial(model.score, documents) for model in (unigram_model, ppm_model)
    ]
    unigram_scores, ppm_scores = run_concurrently(spark, score_jobs)
    joined_df = unigram_scores.withColumnRenamed("score", "base_score").join(
        ppm_scores, "doc_id"
    )
    return joined_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 0.85 Jaccard similarity over three-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, shingle_words=3, threshold=0.85)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and offending sentences.

    The model trains on labels from four of five folds; the remaining fold is marked ``held_out``.
    """
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(5) == 0
    scores = fit_toxicity(documents, labels.filter(~held_out)).score(documents)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "offending"
    )


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after adding one."""
    tree = build_uniform_tree(8)
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents"),
        tree,
        (F.octet_length(sanitized_text()).cast("bigint") + 1).alias("size"),
        F.crc32(sanitized_text()).alias("text_crc32"),
    )
    extended_tree = extend_tree(tree, tree[-1]._replace(number=len(tree)))
    new_shard = shard_for_key(F.col("doc_id"), extended_tree).alias("grown_shard")
    strategy = F.lit("key").alias("law")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", new_shard
    )


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents; return line counts and a digest of the rest."""
    cleaned_df = remove_frequent_lines(
        read_table(spark, data_dir, "documents"), min_docs=10
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def packed_id_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as packed 2,048-token sequences with segment ends and positions."""
    tokenizer = BytePairTokenizer(
        spark, resolve_tokenizer_path(BYTE_PAIR_FILE), END_OF_TEXT_ID
    )
    documents = read_table(spark, data_dir, "documents")
    return write_packed(
        documents,
        tokenizer,
        output or create_scratch_path(spark, "packed"),
        length=2048,
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth embedding.

    Components are first scaled by 256 and floored so that scores are integers.
    """

    def quantize(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256))

    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    neighbours = top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )
    return neighbours.withColumn("score", F.col("score").try_cast("bigint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics, quality probability and filter decision."""
    verdicts = score_quality(read_table(spark, data_dir, "documents")).verdicts
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select(
        "doc_id", *stat_columns, "base_failed", "kept", "probability"
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts and digests of the SentencePiece ids (with EOS) and decoded text."""
    tokenizer = SentencePieceTokenizer(
        spark, resolve_tokenizer_path(SENTENCE_PIECE_FILE)
    )
    encoded_df = tokenizer.encode(
        read_table(spark, data_dir, "documents"), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixture_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document segments into 1,024-token windows that each follow the corpus source mix."""
    tokenizer = BytePairTokenizer(
        spark, resolve_tokenizer_path(BYTE_PAIR_FILE), end_id=0
    )
    segments = pack_mixture(
        read_table(spark, data_dir, "documents"), tokenizer, length=1024
    )
    digest = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        digest,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
