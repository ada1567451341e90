"""Test mixture packing against a sequential deficit round-robin scheduler."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_rows, generate_text
from tests.support import session_settings, collect_sorted_tuples
from trendloom.llm.mixture import DeficitRoundRobin, assemble_windows, pack_mixture

SEQUENCE_LENGTH = 64
RNG = random.Random(15)
ROWS = make_document_rows(
    EDGE_CASE_TEXTS[:-1]
    + [generate_text(RNG, 200)]
    + [generate_text(RNG, 3) for _ in range(100)]
)


def reference_schedule(
    totals: list[int], weights: list[float], length: int
) -> list[int]:
    """Return each emitted token's queue, carrying deficits across cycles as exact fractions."""
    remaining = list(map(Fraction, totals))
    deficits = [0] * len(totals)
    stream = []
    while any(remaining):
        credit = Fraction(length)
        while credit and (
            active := {q: Fraction(w) for q, w in enumerate(weights) if remaining[q]}
        ):
            quantum = min(
                credit / sum(active.values()),
                *(remaining[q] / active[q] for q in active),
            )
            for queue, weight in active.items():
                remaining[queue] -= quantum * weight
                deficits[queue] += quantum * weight
                credit -= quantum * weight
        for queue, deficit in enumerate(deficits):
            n_tokens, deficits[queue] = divmod(deficit, 1)
            stream += [queue] * n_tokens
    return stream


def vectorized_schedule(
    totals: list[int], weights: list[float], length: int
) -> list[int]:
    schedule = DeficitRoundRobin(totals, weights, length)
    queue = np.repeat(np.arange(len(totals)), totals)
    token = np.concatenate([np.arange(total) for total in totals])
    position = token + schedule.sent_by_others(queue, schedule.cycle_of(queue, token))
    assert sorted(position) == list(range(sum(totals)))
    return queue[np.argsort(position)].tolist()


@pytest.mark.parametrize("seed", range(5))
def test_vectorized_schedule_matches_reference(seed):
    rng = random.Random(seed)
    queues = [rng.randint(1, 400) for _ in range(5)], [
        rng.random() ** 3 for _ in range(5)
    ]
    assert vectorized_schedule(*queues, 16) == reference_schedule(*queues, 16)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 300), min_size=1, max_size=8), st.integers(1, 50))
def test_rounding_never_skips_or_duplicates_positions(totals, length):
    vectorized_schedule(totals, [total / sum(totals) for total in totals], length)
    vectorized_schedule(totals, [0.1] * (len(totals) - 1) + [1e-12], length)


def test_windows_are_full_and_round_trip_all_documents(
    documents, byte_pairs, library_ids, as_if_large
):
    segments = pack_mixture(documents(ROWS), byte_pairs, SEQUENCE_LENGTH, max_queues=2)
    windows = (
        assemble_windows(segments, SEQUENCE_LENGTH, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    matrix = np.array([np.frombuffer(window.ids, "<u4") for window in windows])
    assert [window.sequence_id for window in windows] == list(range(len(windows)))
    assert {window.n_tokens for window in windows[:-1]} == {SEQUENCE_LENGTH}
    assert (matrix[-1, windows[-1].n_tokens :] == 7).all()

    expected = {doc_id: library_ids(text) for doc_id, text, *_ in ROWS}
    actual = {doc_id: [] for doc_id in expected}
    for segment in segments.orderBy("start").collect():
        assert segment.start == len(actual[segment.doc_id])
        assert segment.doc_tokens == len(expected[segment.doc_id])
        actual[segment.doc_id] += matrix[segment.sequence_id, segment.offset :][
            : segment.length
        ].tolist()
    assert actual == expected


def test_windows_match_target_mix_until_a_source_is_exhausted(documents, byte_pairs):
    targets = {"web": 0.5, "code": 0.3, "absent": 0.1}
    segments = pack_mixture(
        documents(ROWS), byte_pairs, SEQUENCE_LENGTH, targets
    ).toPandas()
    token_counts = segments.pivot_table("length", "sequence_id", "source", "sum")
    first_exhausted_at = segments.groupby("source").sequence_id.max().min()
    for source, tolerance in (("web", 3), ("code", 1)):
        deviation = (
            token_counts[source][: first_exhausted_at - 1]
            - SEQUENCE_LENGTH * targets[source] / 0.9
        )
        assert len(deviation) > 50 and deviation.abs().max() <= tolerance
        assert deviation.cumsum().abs().max() <= tolerance


def test_duplicate_rows_are_all_packed_regardless_of_partitioning(
    spark, documents, byte_pairs
):
    docs = documents(ROWS[-20:] + ROWS[-5:])
    segments = collect_sorted_tuples(pack_mixture(docs, byte_pairs, SEQUENCE_LENGTH))
    assert Counter(segment[0] for segment in segments if segment[2] == 0).total() == 25
    with session_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert (
            collect_sorted_tuples(
                pack_mixture(docs.repartition(3), byte_pairs, SEQUENCE_LENGTH)
            )
            == segments
        )


def test_handles_empty_input_and_rejects_invalid_targets(documents, byte_pairs):
    assert pack_mixture(documents([]), byte_pairs).isEmpty()
    for targets in ({"web": 0.7, "code": 0.7}, {"web": 0.0}):
        with pytest.raises(ValueError, match="targets"):
            pack_mixture(documents([]), byte_pairs, targets=targets)
