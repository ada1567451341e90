"""Test the named queries on sample tables against reference SQL, labels and tokenizer libraries."""

import hashlib
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from tests.support import assert_matches_sql, assert_same_rows
from trendloom.llm import queries, queries_sql
from trendloom.llm.chunks import resolve_tokenizer_path
from trendloom.llm.line_dedup import hash_lines, remove_lines
from trendloom.llm.quality import text_signals


@pytest.fixture(scope="module")
def texts(small_market) -> pd.Series:
    return pd.read_parquet(f"{small_market}/documents.parquet").set_index("doc_id").text


def with_labels(df, data_dir: str) -> pd.DataFrame:
    return df.toPandas().merge(pd.read_parquet(f"{data_dir}/labels.parquet"))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.frequent_line_removal, queries_sql.FREQUENT_LINE_REMOVAL),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["near duplicates", "lines", "embeddings"],
)
def test_query_matches_reference_sql(spark, medium_market, query, sql):
    assert assert_matches_sql(query(spark, medium_market), sql, medium_market) > 0


def test_language_model_scores(spark, small_market, texts):
    scores = queries.language_model_scores(spark, small_market).cache()
    folds = ", ".join(
        f"({n}::BIGINT, {zlib.crc32(b'%d' % n) % 7 == 2})" for n in texts.index
    )
    sql = f"WITH folds(doc_id, held_out) AS (VALUES {folds}) FROM ({queries_sql.WORD_MODEL_SCORES})"
    assert_matches_sql(scores.drop("score", "bits_per_byte"), sql, small_market)
    median_bits_per_byte = scores.toPandas().groupby("held_out").bits_per_byte.median()
    scores.unpersist()
    assert 0 < median_bits_per_byte[False] < median_bits_per_byte[True] < 4


def test_quality_verdicts_match_labels(spark, medium_market):
    verdicts = queries.quality_verdicts(spark, medium_market)
    assert_matches_sql(
        verdicts.drop("kept", "probability"), queries_sql.TEXT_STATISTICS, medium_market
    )
    labelled = with_labels(verdicts, medium_market)
    assert not (labelled.kept & labelled.base_failed).any()
    assert (labelled.kept == labelled.quality)[~labelled.base_failed].mean() > 0.98


def test_toxicity_model_beats_baseline_on_held_out_labels(spark, medium_market):
    labelled = with_labels(queries.toxicity_scores(spark, medium_market), medium_market)
    assert labelled.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in labelled.doc_id
    ]
    held_out = labelled[labelled.held_out]
    assert (held_out.predicted != held_out.toxic).mean() < held_out.toxic.mean() / 2


def test_shard_placements(spark, small_market, texts):
    placements = queries.shard_placements(spark, small_market).toPandas()
    encoded = [text.encode() for text in texts[placements.doc_id]]
    assert placements["size"].tolist() == [len(text) + 1 for text in encoded]
    assert placements.text_crc32.tolist() == list(map(zlib.crc32, encoded))
    assert set(placements.shard) == set(range(8))
    assert set(placements.grown_shard[placements.grown_shard != placements.shard]) == {
        8
    }


def test_sentence_piece_digests(spark, small_market, texts):
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.SENTENCE_PIECE_FILE))
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in texts.map(
            lambda text: tokenizer.encode(text, add_eos=True)
        ).items()
    ]
    assert_same_rows(queries.sentence_piece_round_trip(spark, small_market), expected)


def test_mixture_and_best_fit_packing_preserve_all_tokens(
    spark, small_market, texts, library_ids
):
    ids = texts.map(lambda text: np.array(library_ids(text), "<u4"))
    segments = queries.mixture_windows(spark, small_market).toPandas()
    for segment in segments.itertuples():
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.doc_id][segment.start :][: segment.length]
        )
    sequences = queries.packed_id_matrices(spark, small_market).toPandas()
    assert segments.length.sum() == sequences.n_tokens.sum() == ids.map(len).sum()


def test_native_operators_use_no_python_udfs(spark, small_market, capsys):
    documents = spark.read.parquet(f"{small_market}/documents.parquet")
    lines = hash_lines(documents)
    remove_lines(documents, lines, lines).explain()
    text_signals(documents).explain()
    queries.shard_placements(spark, small_market).explain()
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian", capsys.readouterr().out
    )
