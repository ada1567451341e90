import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows
from trendloom.llm.label_model import fit_label_model
from trendloom.llm.quality import RULES, QualityRule, score_quality, text_signals

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Functions that corrupt a word list to produce low-quality text.
JUNK_GENERATORS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(words[:4] * 30),
]


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_signals_match_reference(documents):
    rng = random.Random(9)
    texts = ["a a a", "a a a a", "a b c x a b c", "a b c A b c", "ab c d a bc d"]
    texts += ["x\n x\nx\n \n \n#<"]
    texts += ["".join(rng.choices("ab|  \n", k=rng.randrange(60))) for _ in range(200)]
    rows = make_document_rows(EDGE_CASE_TEXTS + texts) + make_document_rows(
        EDGE_CASE_TEXTS[:8]
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text, *_ in rows]
    assert_same_rows(
        text_signals(documents(rows)).select("doc_id", *COUNT_COLUMNS), expected
    )


def test_label_model_recovers_accuracies_from_votes_alone(frame):
    rng = np.random.default_rng(10)
    sensitivity = np.array([0.98, 0.9, 0.7, 0.95, 0.8])
    specificity = np.array([0.6, 0.9, 0.7, 0.4, 0.85])
    is_good = rng.random((30_000, 1)) < 0.7
    is_correct = rng.random((30_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((30_000, 5)) < 0.8)
    votes_df = frame(
        "votes array<int>, is_good boolean", zip(votes.tolist(), is_good[:, 0].tolist())
    )

    model = fit_label_model(votes_df, F.col("votes"), n_rules=5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    np.testing.assert_allclose(
        [model.on_good, model.on_bad], [sensitivity, specificity], atol=0.025
    )
    n_correct = votes_df.filter(
        (model.probability(F.col("votes")) >= 0.5) == F.col("is_good")
    ).count()
    assert n_correct > ((votes.sum(axis=1) >= 0) == is_good[:, 0]).sum()
    assert n_correct > ((votes.min(axis=1) >= 0) == is_good[:, 0]).sum()


def test_rejects_only_junk_despite_noisy_rule(documents):
    rng = random.Random(11)
    clean = [generate_text(rng) for _ in range(150)] + EDGE_CASE_TEXTS[-1:]
    junk = [
        corrupt(split_words(generate_text(rng))) for corrupt in JUNK_GENERATORS * 5
    ] + EDGE_CASE_TEXTS[:-1]
    noisy_rule = QualityRule(
        "coin", "pmod(word_chars, 2)", usual=(0, 0), tolerated=(0, 0)
    )
    verdicts, model = score_quality(
        documents(make_document_rows(clean + junk)), [*RULES, noisy_rule]
    )
    kept_flags = [row.kept for row in verdicts.orderBy("doc_id").collect()]
    assert kept_flags == [True] * len(clean) + [False] * len(junk)
    assert model.on_good[-1] < 0.65 < 0.95 < min(model.on_good[:-1])


@pytest.mark.parametrize("n_documents", [0, 1, 100])
def test_keeps_all_documents_in_clean_corpus(documents, n_documents):
    rng = random.Random(12)
    docs = documents(
        make_document_rows([generate_text(rng) for _ in range(n_documents)])
    )
    assert [row.kept for row in score_quality(docs).verdicts.collect()] == [
        True
    ] * n_documents
