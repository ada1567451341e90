"""End-to-end pipeline tests on a fully synthetic corpus with a test case for each stage."""

import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_document_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples
from trendloom.scratch import materialize

COPYRIGHT_NOTICE = "All rights to this made-up text are reserved."


@pytest.fixture(scope="module")
def planted() -> dict[str, list[tuple]]:
    rng = random.Random(18)
    clean = [generate_text(rng, 20) for _ in range(60)]
    cases = {
        "clean": [*clean, EDGE_CASE_TEXTS[-1]],
        "noticed": [f"{generate_text(rng, 20)}\n{COPYRIGHT_NOTICE}" for _ in range(12)],
        "junk": [
            *EDGE_CASE_TEXTS[:-1],
            *(generate_text(rng).replace(" ", " | ") for _ in range(5)),
        ],
        "toxic": [f"{generate_text(rng)} You nitwit!" for _ in range(16)],
        "boilerplate": [generate_text(rng)] * 10,
        "copies": [clean[0], clean[0], replace_random_words(clean[1], rng, 2)],
    }
    return {
        name: make_document_rows(texts, 1_000 * n)
        for n, (name, texts) in enumerate(cases.items(), 1)
    }


@pytest.fixture(scope="module")
def data_dir(planted, documents, frame, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [row for case_rows in planted.values() for row in case_rows]
    documents(rows + rows[:3]).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(row[0], 0) for row in planted["clean"]] + [
        (row[0], 1) for row in planted["toxic"][:10]
    ]
    frame("doc_id bigint, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_packs_only_clean_text(spark, planted, data_dir, library_ids):
    packed = defaultdict(list)
    for segment in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        packed[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    expected_rows = planted["clean"] + planted["noticed"]
    assert packed == {
        row[0]: library_ids(row[1].removesuffix(f"\n{COPYRIGHT_NOTICE}"))
        for row in expected_rows
    }


@pytest.mark.parametrize(
    ("stage", "n_odd_kept"),
    [
        (corpus_pipeline.filter_quality, 2),
        (corpus_pipeline.filter_toxicity, 2 * len(EDGE_CASE_TEXTS)),
        (corpus_pipeline.dedup_lines, 2 * len(EDGE_CASE_TEXTS)),
        (corpus_pipeline.dedup_near_copies, len(EDGE_CASE_TEXTS) - 1),
    ],
)
def test_stage_does_not_modify_edge_case_or_duplicate_rows(
    spark, documents, data_dir, stage, n_odd_kept
):
    docs = documents(make_document_rows(EDGE_CASE_TEXTS) * 2)
    docs = docs.select(docs.columns[::-1])
    result = materialize(stage(spark, docs, data_dir), "kept")
    assert result.dtypes == docs.dtypes and result.count() == n_odd_kept
    assert set(collect_sorted_tuples(result)) <= set(collect_sorted_tuples(docs))


def test_line_dedup_recomputes_n_chars(spark, documents, planted, data_dir):
    rows = corpus_pipeline.dedup_lines(
        spark, documents(planted["noticed"]), data_dir
    ).collect()
    assert len(rows) == 12 and all(row.n_chars == len(row.text) for row in rows)


def test_pipeline_handles_empty_corpus(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{data_dir}/{name}").limit(0).write.parquet(
            f"{tmp_path}/{name}"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
