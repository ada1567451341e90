"""Test HyperMinHash sketches and check near-duplicate groups against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    replace_random_words,
    make_document_rows,
    generate_text,
    sentence,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_tuples
from trendloom.llm.batches import Words, matrix_to_binary_array
from trendloom.llm.components import connected_components
from trendloom.llm.hyperminhash import (
    N_REGISTERS,
    Sketches,
    band_width,
    compute_sketches,
)
from trendloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def reference_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    def get_shingles(text):
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingles = {doc_id: get_shingles(text) for doc_id, text, *_ in rows}

    def is_near_duplicate(left, right):
        overlap = len(shingles[left] & shingles[right])
        return overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        )

    edges = [pair for pair in combinations(shingles, 2) if is_near_duplicate(*pair)]
    group_ids = reference_connected_components(list(shingles), edges)
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], doc_id == group_ids[doc_id])
        for doc_id, *_ in rows
    ]


@pytest.fixture(scope="module")
def families() -> list[tuple]:
    """Build exact duplicates, variants around each threshold, an edit chain and boilerplate."""
    rng = random.Random(4)
    original = generate_text(rng, 12)
    passage = generate_text(rng, 6)
    chain = [generate_text(rng, 12)]
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], rng, 1))
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *chain,
        *[original, original.replace(" ", "\t ")] * 40,
    ]
    texts += [replace_random_words(original, rng, rng.randint(1, 5)) for _ in range(90)]
    texts += [f"{passage} {sentence(rng, rng.randint(3, 20))}" for _ in range(60)]
    texts += [generate_text(rng) for _ in range(20)] + [
        replace_random_words(EDGE_CASE_TEXTS[-1], rng, 100)
    ]
    rng.shuffle(texts)
    rows = make_document_rows(texts)
    return rows + rows[:10]


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"), [(3, "0.85", 7), (5, "0.8", 128)]
)
def test_groups_match_brute_force(
    documents, families, as_if_large, width, threshold, block_rows
):
    actual = find_near_duplicates(
        documents(families), width, float(threshold), block_rows=block_rows
    )
    assert_same_rows(
        actual, brute_force_duplicate_groups(families, width, Fraction(threshold))
    )


def test_threshold_is_inclusive_and_one_row_is_kept_per_group(documents):
    rows = make_document_rows(["a b c d e", "a b c d", "w x y z", "w x y", None, None])
    deduplicated = drop_near_duplicates(
        documents(rows + rows[:2]), shingle_words=1, threshold=0.8
    )
    assert_same_rows(
        deduplicated, documents([rows[0], *rows[2:]]).dropna(subset="doc_id")
    )


def test_empty_input_returns_no_groups(documents):
    assert find_near_duplicates(documents([])).isEmpty()


def test_connected_components_on_path_star_and_cycle_graphs(frame, as_if_large):
    path = random.Random(5).sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((900, leaf) for leaf in range(100, 300)),
    ]
    edges += [
        (1_000, 1_001),
        (1_001, 1_002),
        (1_002, 1_000),
        (1_000, 1_001),
        (2_000, 2_000),
    ]
    expected = reference_connected_components(
        [node for edge in edges for node in edge], edges
    )
    actual = connected_components(frame("one bigint, other bigint", edges))
    assert dict(collect_sorted_tuples(actual)) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize("n_shingles", [20, 300, 50_000])
def test_sketches_estimate_jaccard_and_lsh_bands_match_similar_sets(n_shingles):
    rng = np.random.default_rng(6)
    n_pairs = 100
    n_exclusive = n_shingles // 10
    unions = rng.integers(0, 2**64, (n_pairs, n_shingles), np.uint64)
    sets = [
        np.sort(subset)
        for subset in (*unions[:, n_exclusive:], *unions[:, :-n_exclusive])
    ]
    sketches = Sketches(
        matrix_to_binary_array(compute_sketches(sets)), pa.array(map(len, sets))
    )
    left = np.arange(n_pairs)
    right = np.arange(n_pairs) + n_pairs
    assert sketches.similarity(left, right)[0].mean() == pytest.approx(0.8, abs=0.01)
    assert sketches.may_reach(left, right, 0.8).all()
    assert not sketches.may_reach(left, np.roll(right, 1), 0.8).any()

    width = band_width(0.8, miss_rate=1e-5)
    bands = sketches.registers[:, : N_REGISTERS // width * width].reshape(
        len(sets), -1, width
    )
    assert (bands[left] == bands[right]).all(axis=2).any(axis=1).all()


def test_similarity_estimate_corrects_for_random_collisions():
    sets = list(
        np.sort(np.random.default_rng(7).integers(0, 2**64, (300, 5_000), np.uint64))
    )
    sketches = Sketches(
        matrix_to_binary_array(compute_sketches(sets)), pa.array(map(len, sets))
    )
    left, right = np.triu_indices(len(sets), 1)
    uncorrected = (sketches.registers[left] == sketches.registers[right]).mean()
    assert abs(sketches.similarity(left, right)[0].mean()) < uncorrected / 10


def test_only_equal_words_have_equal_hashes():
    words = [
        "a",
        "a\0",
        "\0a",
        "\0",
        "\0\0",
        "abcdefgh",
        "abcdefgh\0",
        "abcdefghABCDEFGH",
    ]
    words += ["ABCDEFGHabcdefgh", "é" * 40, "é" * 41]
    hashes = Words.find(pa.array([" ".join(words), *words])).hashes().tolist()
    assert hashes[: len(words)] == hashes[len(words) :] and len(set(hashes)) == len(
        words
    )
