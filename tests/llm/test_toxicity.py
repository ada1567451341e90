"""Test the toxicity model on held-out documents. All insults are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    sentence,
)
from tests.support import assert_same_rows
from trendloom.llm.noisy_or import Bags, NoisyOrModel
from trendloom.llm.toxicity import fit_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_documents(
    seed: int, count: int
) -> tuple[list[tuple], dict[int, str | None]]:
    """Return document rows and insults by ID. Every fifth document has one insulting sentence."""
    rng, texts, insults = random.Random(seed), [], []
    for index in range(count):
        word = rng.choice(["nitwit", "BLOCKHEAD", f"dunder{rng.randrange(10**4)}"])
        insult = f"{sentence(rng, 3)[:-1]}, {word} {sentence(rng, 3)[:-1].lower()}"
        insults.append(None if index % 5 else insult)
        middle = f"{insult}!" if insults[-1] else sentence(rng)
        texts.append(
            f"{generate_text(rng, rng.randint(1, 12))} {middle} {generate_text(rng, 3)}"
        )
    rows = make_document_rows(texts)
    return rows, {row[0]: insult for row, insult in zip(rows, insults, strict=True)}


@pytest.fixture(scope="module")
def training(frame, documents):
    rows, insults = make_labelled_documents(seed=1, count=300)
    labels = [(doc_id, int(bool(insult))) for doc_id, insult in insults.items()]
    edge_cases = make_document_rows(EDGE_CASE_TEXTS, first_id=5_000)
    labels += [
        *((row[0], 0) for row in edge_cases),
        (None, 1),
        (rows[1][0], None),
        (99_999, 1),
        labels[0],
    ]
    return documents(rows + edge_cases + rows[:3]), frame(LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_detects_and_locates_held_out_insults(model, documents):
    rows, insults = make_labelled_documents(seed=2, count=100)
    text_bytes = {doc_id: text.encode() for doc_id, text, *_ in rows}
    for doc_id, score, toxic_spans in model.score(documents(rows)).collect():
        assert (score >= 0.5) == bool(insults[doc_id])
        assert [span.sentence for span in toxic_spans] == [insults[doc_id]] * (
            score >= 0.5
        )
        for span in toxic_spans:
            assert text_bytes[doc_id][span.start : span.end].decode() == span.sentence


def test_keeps_edge_case_texts_and_detects_insult_at_end_of_long_text(model, documents):
    clean_rows = make_document_rows(EDGE_CASE_TEXTS) * 2
    docs_df = documents(
        [
            *clean_rows,
            *make_document_rows(
                [f"{EDGE_CASE_TEXTS[-1]} Su “nitwit”."], first_id=5_000
            ),
        ]
    )
    scores = model.score(docs_df).orderBy("doc_id").collect()
    assert [0 < row.score < 0.5 for row in scores] == [True] * len(clean_rows) + [False]
    assert_same_rows(
        model.drop_toxic(docs_df), documents(clean_rows).dropna(subset="doc_id")
    )
    assert (
        model.score(documents([])).isEmpty()
        and model.drop_toxic(documents([])).isEmpty()
    )


def test_scoring_tolerates_invalid_utf8(model, spark):
    # The byte after the insult is intentionally invalid UTF-8.
    invalid_text = F.lit(b"Ba nitwit \xff").cast("string").alias("text")
    docs_df = spark.range(1).select(F.col("id").alias("doc_id"), invalid_text)
    assert model.score(docs_df).first().score > 0.5


def test_bounded_sample_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    model = fit_toxicity(docs_df, labels_df, max_documents=100)
    assert (
        fit_toxicity(docs_df.repartition(3), labels_df.repartition(2), 100).features
        == model.features
    )


@pytest.mark.parametrize("labels", [[], [(-9, 0), (-6, 0)]])
def test_model_trained_without_toxic_examples_drops_nothing(frame, documents, labels):
    docs_df = documents(make_document_rows(["You nitwit.", None]))
    assert (
        fit_toxicity(docs_df, frame(LABELS_SCHEMA, labels)).drop_toxic(docs_df).count()
        == 2
    )


def test_bag_is_negative_only_if_all_instances_are_negative():
    model = NoisyOrModel(weights=np.array([7.0, 9.0]), leak=-np.inf)
    bags = Bags(
        sizes=np.array([3, 0, 9]), instance=np.array([0, 2]), feature=np.array([0, 1])
    )
    (first_prob, featureless_prob, last_prob, *_), bag_probs = model.chances(bags)
    assert featureless_prob == 0 < first_prob < last_prob < 1
    np.testing.assert_allclose(
        bag_probs, [1 - (1 - first_prob) * (1 - last_prob), 0, 0]
    )
