"""Test nearest-neighbor search and oversampling against a brute-force search."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples
from trendloom.operators.arrays import from_matrix
from trendloom.operators.cells import (
    CELL_KEY,
    _replicate_to_leaves_in_radius,
    partition_space,
)
from trendloom.operators.kdtree import KdTree, nearest
from trendloom.operators.neighbors import (
    _choose_cell_size,
    _NeighborSearch,
    _probe_cells,
    find_nearest_neighbors,
    explode_neighbor_pairs,
)
from trendloom.operators.oversampling import balance_classes

FEATURES = ["x", "y", "z"]


def make_labelled_points(**groups: np.ndarray) -> pd.DataFrame:
    parts = [
        pd.DataFrame(coords, columns=FEATURES).assign(label=name)
        for name, coords in groups.items()
    ]
    return pd.concat(parts, ignore_index=True).reset_index(names="id")


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(5)
    cluster = rng.normal(size=(900, 3)) * (0.05, 1, 1)
    return make_labelled_points(
        lumpy=np.vstack(
            [cluster, np.zeros((500, 3)), cluster[:40] * 1e-7, [[80, 80, 80]] * 2]
        ),
        lattice=rng.integers(0, 6, (400, 3)).astype(float),
        line=np.outer(rng.random(200), (1, 0, 0)),
        few=rng.random((3, 3)),
        alone=rng.random((1, 3)),
    )


def pairwise_distances(points: pd.DataFrame) -> np.ndarray:
    """Return the distance matrix indexed by id, with inf for self and cross-label pairs."""
    coords = points[FEATURES].to_numpy()
    labels = points.label.to_numpy()
    distances = np.linalg.norm(coords[:, None] - coords, axis=2)
    distances[(labels[:, None] != labels) | np.eye(len(coords), dtype=bool)] = np.inf
    return distances


def search_neighbors(rows, **options):
    neighbors_df = find_nearest_neighbors(rows, ["id"], "label", FEATURES, **options)
    return explode_neighbor_pairs(neighbors_df, ["id"], "label")


@settings(max_examples=60, deadline=None, database=None)
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 150), st.integers(1, 4)),
        elements=st.integers(-3, 3),
    ),
    st.integers(1, 8),
    st.sampled_from([0.0, 1.5, np.inf]),
)
def test_kdtree_search_matches_brute_force(coords, k, radius):
    queries = coords[::2] + 0.5 * (radius > 0)
    indices, distances = nearest(coords, queries, k, np.full(len(queries), radius))
    for query, ids, query_distances in zip(queries, indices, distances, strict=True):
        all_distances = np.linalg.norm(coords - query, axis=1)
        valid_ids = ids[ids >= 0]
        expected = np.sort(all_distances[all_distances <= radius])[:k].tolist()
        assert (
            query_distances[ids >= 0].tolist()
            == expected
            == all_distances[valid_ids].tolist()
        )
        assert len(set(valid_ids)) == len(valid_ids)


@pytest.mark.parametrize("slack", [0.0, 0.5])
def test_distant_queries_use_bounded_memory(slack):
    rng = np.random.default_rng(0)
    coords = rng.normal(size=(10_000, 5)) * (1, 1, 1, 0, 0)
    queries = rng.normal(size=(1_000, 5))
    queries[:, 4] += 30
    tracemalloc.start()
    try:
        _, distances = nearest(coords, queries, 5, np.full(len(queries), np.inf), slack)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40e6
    expected = [
        np.sort(np.linalg.norm(coords - query, axis=1))[:5] for query in queries
    ]
    np.testing.assert_allclose(distances, expected, rtol=1e-12)


def test_duplicate_points_are_distributed_evenly_across_leaves():
    duplicates = np.ones((1_024, 2))
    tiebreak = np.random.default_rng(0).permutation(1_024)
    leaves = KdTree.build(duplicates, tiebreak, 64).locate(duplicates, tiebreak)
    assert np.unique_counts(leaves).counts.tolist() == [64] * 16


def test_coplanar_points_do_not_lie_on_split_boundary():
    rng = np.random.default_rng(0)
    coplanar = rng.normal(size=(3_000, 3)) * (0.1, 0.1, 0)
    coords = np.vstack([coplanar, rng.normal(size=(3_000, 3)) * (0.1, 0.1, 5)])
    probes, _ = KdTree.build(coords, np.arange(len(coords)), 64).reach(
        coplanar, np.full(len(coplanar), 1e-9)
    )
    assert len(probes) == len(coplanar)


def test_cell_size_is_capped_for_large_tables():
    assert _choose_cell_size(3_000_000) == _choose_cell_size(3_000_000_000) <= 50_000


def test_within_cell_search_yields_batches_with_bounded_memory():
    coords = np.random.default_rng(0).normal(size=(30_000, 3))
    ids = np.arange(30_000)
    row = pa.StructArray.from_arrays([ids, *coords.T], ["id", *FEATURES])
    cell = pa.table({"row": row, "point": from_matrix(coords), "tiebreak": -ids})
    baseline_bytes = pa.total_allocated_bytes()
    seen_ids = []
    for batch in _NeighborSearch(3, 5, 0.0, ("row",)).within_cell(
        iter(cell.to_batches(10_000))
    ):
        assert pa.total_allocated_bytes() - baseline_bytes < 2 * cell.nbytes
        seen_ids += batch["row"].field("id").to_pylist()
        expected = np.argsort(np.linalg.norm(coords - coords[seen_ids[-1]], axis=1))[
            1:6
        ]
        assert [
            neighbor["row"]["id"] for neighbor in batch["neighbors"][-1].as_py()
        ] == expected.tolist()
    assert sorted(seen_ids) == ids.tolist()


def test_hot_cell_is_probed_in_bounded_batches(spark):
    class CountingSearch:
        owner = ()

        def for_visitors(self, probes, members):
            return pa.table({"neighbors": [len(probes) * len(members)]})

    def make_single_cell_df(n_rows):
        return (
            spark.range(n_rows)
            .toDF("tiebreak")
            .withColumns(dict.fromkeys(CELL_KEY, F.lit("a")))
        )

    member_columns = dict.fromkeys(["row", "point", "neighbors"], F.col("tiebreak"))
    members_df = make_single_cell_df(1).withColumns(member_columns)
    batch_sizes = [
        n
        for (n,) in collect_sorted_tuples(
            _probe_cells(
                make_single_cell_df(2_400_000), members_df, CountingSearch(), 4
            )
        )
    ]
    assert sum(batch_sizes) == 2_400_000 and max(batch_sizes) < 110_000


def test_replication_to_all_cells_uses_bounded_memory():
    coords = np.random.default_rng(0).normal(size=(1_024, 3))
    ids = np.arange(1_024)
    probe_columns = {"cell": [""] * len(coords), "_reach": np.full(len(coords), np.inf)}
    rows = pa.table({"id": ids, "point": from_matrix(coords), **probe_columns})
    baseline_bytes = pa.total_allocated_bytes()
    n_copies = np.zeros_like(ids)
    cells = set()
    for batch in _replicate_to_leaves_in_radius(rows, KdTree.build(coords, ids, 1)):
        assert pa.total_allocated_bytes() - baseline_bytes < 2e6
        np.add.at(n_copies, batch["id"].to_numpy(), 1)
        cells.update(batch["cell"].unique().to_pylist())
    assert set(n_copies) == {len(cells)} == {1_024}


def test_partitioning_adds_levels_to_bound_cell_size(spark, points):
    point = F.array(*FEATURES).alias("point")
    tiebreak = F.xxhash64("id").alias("tiebreak")
    df = spark.createDataFrame(points).select(
        F.col("label").alias("group"), point, tiebreak
    )
    space = partition_space(df, len(points), cell_rows=20, fan_out=8)
    sizes = space.points.groupBy(*CELL_KEY).count().toPandas()["count"]
    assert len(space.levels) >= 3 and sizes.max() < 40 and sizes.sum() == len(points)


@pytest.mark.parametrize(
    "cutting",
    [{"cell_rows": 3}, {"cell_rows": 100}, {}, {"cell_rows": 20, "fan_out": 8}],
)
def test_neighbors_are_exact_regardless_of_partitioning(
    spark, points, as_if_large, cutting
):
    pairs = search_neighbors(spark.createDataFrame(points), **cutting).toPandas()
    pairs = pairs.sort_values(["id", "neighbor_rank"])
    distances = pairwise_distances(points)
    expected = np.sort(distances)[:, :5]
    np.testing.assert_allclose(pairs.distance, expected[expected < np.inf], rtol=1e-12)
    np.testing.assert_allclose(
        pairs.distance, distances[pairs.id, pairs.neighbor_id], rtol=1e-12
    )
    assert not pairs.duplicated(["id", "neighbor_id"]).any()


def test_slack_bounds_approximate_search_error(spark, points):
    pairs = search_neighbors(
        spark.createDataFrame(points), slack=0.5, cell_rows=100
    ).toPandas()
    distances = pairwise_distances(points)
    kth_distance = np.sort(distances)[pairs.id, 4]
    assert len(pairs) == np.isfinite(np.sort(distances)[:, :5]).sum()
    np.testing.assert_allclose(
        pairs.distance, distances[pairs.id, pairs.neighbor_id], rtol=1e-12
    )
    assert (pairs.distance <= 1.5 * kth_distance + 1e-12).all()
    assert (pairs.distance <= kth_distance + 1e-12).groupby(
        pairs.label
    ).mean().min() >= 0.9


def test_empty_input_returns_empty_output(spark, points):
    empty_df = spark.createDataFrame(points).limit(0)
    assert search_neighbors(empty_df).isEmpty()
    assert balance_classes(empty_df, ["id"], "label", FEATURES).isEmpty()


def test_synthetic_rows_interpolate_between_nearest_neighbors(spark, points):
    minority_class = make_labelled_points(six=np.random.default_rng(1).random((6, 3)))
    points = pd.concat(
        [points[~points.label.isin(["few", "alone"])], minority_class],
        ignore_index=True,
    )
    points["id"] = points.index
    df = spark.createDataFrame(points)
    balanced_df = balance_classes(df, ["id"], "label", FEATURES)
    result = balanced_df.toPandas()

    assert set(result.label.value_counts()) == {points.label.value_counts().max()}
    originals = result[~result.is_synthetic].sort_values("id", ignore_index=True)
    pd.testing.assert_frame_equal(originals[points.columns], points)
    assert originals[["neighbor_id", "gap"]].isna().all(axis=None)

    synthetic = result[result.is_synthetic]
    base_ids = synthetic.id.to_numpy()
    neighbor_ids = synthetic.neighbor_id.to_numpy(int)
    distances = pairwise_distances(points)
    coords = points[FEATURES].to_numpy()
    assert (
        distances[base_ids, neighbor_ids] <= np.sort(distances)[base_ids, 4] + 1e-12
    ).all()
    expected = coords[base_ids] + synthetic.gap.to_numpy()[:, None] * (
        coords[neighbor_ids] - coords[base_ids]
    )
    np.testing.assert_allclose(synthetic[FEATURES], expected, atol=1e-12)
    assert synthetic.gap.between(0, 1, inclusive="left").all()
    assert synthetic.gap.is_unique and abs(synthetic.gap.mean() - 0.5) < 0.02
    pair_counts = (
        synthetic[synthetic.label == "six"].groupby(["id", "neighbor_id"]).size()
    )
    assert len(pair_counts) == 30 and pair_counts.max() < 2 * pair_counts.mean()

    repartitioned_df = balance_classes(df.repartition(7), ["id"], "label", FEATURES)
    assert collect_sorted_tuples(repartitioned_df) == collect_sorted_tuples(balanced_df)


def test_five_row_class_raises_only_when_oversampling_is_needed(spark):
    rng = np.random.default_rng(2)
    imbalanced_df = spark.createDataFrame(
        make_labelled_points(a=rng.random((20, 3)), b=rng.random((5, 3)))
    )
    with pytest.raises(ValueError, match="more than 5 rows"):
        balance_classes(imbalanced_df, ["id"], "label", FEATURES)
    assert (
        balance_classes(
            imbalanced_df.where("id >= 15"), ["id"], "label", FEATURES
        ).count()
        == 10
    )
