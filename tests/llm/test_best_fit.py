import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_rows, generate_text
from trendloom.llm.best_fit import (
    as_matrices,
    best_fit_decreasing,
    pack_best_fit,
    write_packed,
)
from trendloom.sources.store import get_current_version

SEQUENCE_LENGTH = 128


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_segment_tree_packing_matches_linear_scan(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidates := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(candidates))] += size
        else:
            loads.append(size)
    assignments = best_fit_decreasing(np.array(sizes, int), capacity)
    assert sorted(np.bincount(assignments, sizes)) == sorted(loads)


def test_packed_matrices_round_trip_all_documents(
    spark, documents, byte_pairs, library_ids, tmp_path
):
    rng = random.Random(14)
    rows = make_document_rows(
        EDGE_CASE_TEXTS + [generate_text(rng, rng.randint(1, 6)) for _ in range(300)]
    )
    packed = write_packed(documents(rows), byte_pairs, str(tmp_path), SEQUENCE_LENGTH)
    (batch,) = packed.toArrow().combine_chunks().to_batches()

    segments = defaultdict(dict)
    for row, ids, positions in zip(
        batch.to_pylist(), *as_matrices(batch, SEQUENCE_LENGTH), strict=True
    ):
        bounds = row["cu_seqlens"]
        assert bounds[0] == 0 and bounds[-1] == row["n_tokens"]
        assert not ids[bounds[-1] :].any() and not positions[bounds[-1] :].any()
        doc_spans = zip(
            row["doc_ids"], row["doc_starts"], pairwise(bounds), strict=True
        )
        for doc_id, start, (begin, end) in doc_spans:
            assert positions[begin:end].tolist() == list(range(end - begin))
            segments[doc_id][start] = ids[begin:end].tolist()

    def split_segments(ids):
        return {
            start: ids[start : start + SEQUENCE_LENGTH]
            for start in range(0, len(ids), SEQUENCE_LENGTH)
        }

    assert segments == {
        doc_id: split_segments(library_ids(text)) for doc_id, text, *_ in rows
    }
    assert len(batch["sequence_id"].unique()) == len(batch)
    assert batch["n_tokens"].to_numpy().mean() > 0.98 * SEQUENCE_LENGTH
    assert get_current_version(spark, str(tmp_path)).notes["id_type"] == "<u2"


@pytest.mark.parametrize("rows", [[], make_document_rows(["a few words", None]) * 20])
def test_small_pools_handle_duplicate_rows_and_empty_input(
    documents, byte_pairs, configure, rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    packed = pack_best_fit(
        documents(rows), byte_pairs, length=5, pool_tokens=8
    ).collect()
    doc_ids = [doc_id for row in packed for doc_id in row.doc_ids]
    assert sorted(doc_ids) == sorted(row[0] for row in rows)
    assert len({row.sequence_id for row in packed}) == len(packed)
