"""Exact nearest neighbor search within each group, without comparing all pairs.

1. Partition each group's space into cells of roughly equal, bounded row count. Duplicate points
   are spread across cells like any other rows, which avoids skew.
2. Shuffle the rows by cell and find each row's nearest neighbors within its cell.
3. Probe only those other cells that are closer than the row's current k-th neighbor. For most
   rows there are none.
4. Merge the local and probe results for the rows that probed other cells.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from trendloom.functions.draws import SEED, random_bits
from trendloom.operators.arrays import group_into_lists, to_matrix
from trendloom.operators.cells import (
    CELL_KEY,
    FAN_OUT,
    partition_space,
    repartition_and_group,
)
from trendloom.operators.kdtree import nearest
from trendloom.operators.skew import split_at_random
from trendloom.scratch import materialize
from trendloom.session import compute_task_count

N_NEIGHBORS = 5

_MIN_CELL_ROWS = 4_000
_LARGE_CELL_ROWS = 40_000
_MIN_CELLS = 64
_CELLS_PER_TASK = 3
_MEMBER_BATCH_SIZE = 2_048
_PROBE_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class _NeighborSearch:
    """The within-cell and cross-cell searches that run inside Spark tasks."""

    n_features: int
    k: int
    slack: float
    owner: tuple[str, ...]

    def within_cell(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Add each row's ``neighbors`` within the cell, and the ``radius`` that contains them.

        Adding neighbors makes a row several times larger, so the output is built in batches.
        """
        members = pa.Table.from_batches(batches).combine_chunks().sort_by("tiebreak")
        points = to_matrix(members["point"], self.n_features)
        unbounded_radius = np.full(len(points), np.inf)
        knn_result = nearest(points, points, self.k + 1, unbounded_radius, self.slack)
        # Nearby rows share neighbors, so keeping them adjacent improves compression.
        for batch_idx in np.array_split(
            np.argsort(points[:, 0]), len(points) // _MEMBER_BATCH_SIZE + 1
        ):
            is_self = knn_result[0][batch_idx] == batch_idx[:, None]
            non_self_idx = np.argsort(is_self, kind="stable")[:, : self.k]
            indices, distances = (
                np.take_along_axis(arr[batch_idx], non_self_idx, axis=1)
                for arr in knn_result
            )
            neighbors = _build_neighbor_lists(members, indices, distances)
            radius = pa.array(distances[:, -1])
            rows = members.take(batch_idx).append_column("neighbors", neighbors)
            yield from rows.append_column("radius", radius).to_batches()

    def for_visitors(self, probes: pa.Table, members: pa.Table) -> pa.Table:
        """Find each probe's nearest cell members within its radius, dropping unmatched probes."""
        members = members.sort_by("tiebreak")
        points = to_matrix(members["point"], self.n_features)
        queries = to_matrix(probes["point"], self.n_features)
        radius = probes["radius"].to_numpy()
        indices, distances = nearest(points, queries, self.k, radius, self.slack)
        result = probes.select(self.owner)
        result = result.append_column(
            "neighbors", _build_neighbor_lists(members, indices, distances)
        )
        return result.filter(indices[:, 0] >= 0)


def find_nearest_neighbors(
    rows: DataFrame,
    id_cols: Sequence[str],
    group_col: str,
    features: Sequence[str],
    carry: Sequence[str] = (),
    k: int = N_NEIGHBORS,
    slack: float = 0.0,
    cell_rows: int | None = None,
    fan_out: int = FAN_OUT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Find each row's ``k`` nearest other rows in the same group, by Euclidean distance.

    Returns ``group_col``, ``row`` (a struct of ``id_cols`` and ``carry``) and ``neighbors``, an
    array of (``distance``, ``row``) sorted by ascending distance. Tie-breaking depends only on the
    data. Groups and features must not be null; ``rows`` is read three times. Any ``keep`` columns
    are returned in a ``kept`` struct and are not copied into ``neighbors``.

    With ``slack`` above 0 the search is approximate and cheaper: the k-th distance found is at most
    1 + ``slack`` times the true one. ``cell_rows`` overrides the target cell size, and ``fan_out``
    the number of child cells per split.
    """
    n_rows = rows.count()
    cell_rows = cell_rows or _choose_cell_size(n_rows)
    n_tasks = compute_task_count(rows.sparkSession, n_rows, _CELLS_PER_TASK * cell_rows)
    passthrough_cols = {"kept": F.struct(*keep)} if keep else {}
    points = rows.select(
        F.col(group_col).alias("group"),
        F.struct(*id_cols, *carry).alias("row"),
        F.array(*features).alias("point"),
        random_bits(SEED, "tiebreak", *id_cols).alias("tiebreak"),
        *(expr.alias(name) for name, expr in passthrough_cols.items()),
    )
    space = partition_space(points, n_rows, cell_rows, fan_out)
    search = _NeighborSearch(
        len(features), k, slack, ("group", "row", *passthrough_cols)
    )

    # Spark infers from these type hints that the function takes and yields batches.
    def search_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search.within_cell(batches)

    cells = repartition_and_group(space.points, CELL_KEY, n_tasks)
    local_knn = cells.applyInArrow(search_cell, _add_result_fields(space.points.schema))
    local_knn = materialize(local_knn, "neighbors")

    # A radius of zero cannot be improved, so such duplicate points never probe other cells.
    search_radius = F.col("radius") / (1 + slack)
    is_resolved = (search_radius == 0) | (search_radius < F.col("margin"))
    probes = space.other_cells_within(
        local_knn.filter(~is_resolved).drop("neighbors"), search_radius
    )
    probe_knn = _probe_cells(materialize(probes, "visits"), local_knn, search, n_tasks)

    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("neighbors"))), 1, k)
    merged = (
        local_knn.filter(~is_resolved).select(*probe_knn.columns).unionByName(probe_knn)
    )
    merged = merged.groupBy(*search.owner).agg(top_k.alias("neighbors"))
    result = (
        local_knn.filter(is_resolved).select(*probe_knn.columns).unionByName(merged)
    )
    return result.withColumnRenamed("group", group_col)


def explode_neighbor_pairs(
    neighbors_df: DataFrame, id_cols: Sequence[str], group_col: str
) -> DataFrame:
    """Explode ``find_nearest_neighbors`` output into pairs with a 1-based ``neighbor_rank``."""
    pairs = neighbors_df.select(
        group_col, "row", F.posexplode("neighbors").alias("pos", "neighbor")
    )
    return pairs.select(
        *(F.col("row")[name].alias(name) for name in id_cols),
        (F.col("pos") + 1).alias("neighbor_rank"),
        group_col,
        *(F.col("neighbor.row")[name].alias(f"neighbor_{name}") for name in id_cols),
        "neighbor.distance",
    )


def _choose_cell_size(n_rows: int) -> int:
    """Choose the rows per cell. Larger cells need fewer probes, but each must fit in one task."""
    return min(max(n_rows // _MIN_CELLS, _MIN_CELL_ROWS), _LARGE_CELL_ROWS)


def _probe_cells(
    probes: DataFrame, local_knn: DataFrame, search: _NeighborSearch, n_tasks: int
) -> DataFrame:
    """Find each probe's nearest neighbors in its target cell.

    A task loads all of a cell's probes at once, so heavily probed cells are salted and replicated
    to bound the number of probes per replica.
    """
    n_batches = probes.count() // _PROBE_BATCH_SIZE + 1
    salted_probes = split_at_random(
        probes, CELL_KEY, ["tiebreak"], min_shares=n_batches
    )
    members = salted_probes.per_piece(
        local_knn.select(*CELL_KEY, "row", "point", "tiebreak")
    )
    inputs = salted_probes.rows, members
    probe_groups, member_groups = (
        repartition_and_group(df, salted_probes.piece_keys, n_tasks) for df in inputs
    )
    return probe_groups.cogroup(member_groups).applyInArrow(
        lambda left, right: search.for_visitors(left, right),
        local_knn.select(*search.owner, "neighbors").schema,
    )


def _build_neighbor_lists(
    members: pa.Table, indices: np.ndarray, distances: np.ndarray
) -> pa.ListArray:
    valid_idx = np.nonzero(indices >= 0)
    rows = members["row"].take(indices[valid_idx]).combine_chunks()
    neighbors = pa.StructArray.from_arrays(
        [distances[valid_idx], rows], ["distance", "row"]
    )
    return group_into_lists(valid_idx[0], len(indices), neighbors)


def _add_result_fields(schema: StructType) -> StructType:
    neighbor_type = (
        StructType().add("distance", DoubleType()).add("row", schema["row"].dataType)
    )
    with_neighbors = StructType(list(schema)).add("neighbors", ArrayType(neighbor_type))
    return with_neighbors.add("radius", DoubleType())
