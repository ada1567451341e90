"""Spatial partitioning into cells of bounded size, for any number of points.

Tasks build k-d trees from bounded samples, and each tree splits one cell into at most about
``fan_out`` child cells. Oversized cells are split recursively, so more points add levels without
increasing the size of a sample, tree or cell. The first level is small enough to broadcast. Deeper
levels are stored in tables and cogrouped with their points in a shuffle.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from trendloom.functions.draws import SEED, random_below, random_uniform
from trendloom.operators.arrays import from_matrix, to_matrix
from trendloom.operators.frames import collect_bounded
from trendloom.operators.kdtree import KDTree, KdTree
from trendloom.scratch import materialize
from trendloom.session import get_parallelism, share

# A cell is identified by its group and its path of leaf IDs, one per level.
CELL_KEY = ("group", "cell")
FAN_OUT = 4096

_SAMPLES_PER_CELL = 32

# A cell may hold this multiple of its target row count before it is split again.
_TOLERANCE = 4

_SPLIT_COLUMNS = ("axis", "cut", "cut_tiebreak", "low_child")
_CORNER_COLUMNS = ("low_corner", "high_corner")
_NODE_SCHEMA = """
    node bigint, axis bigint, cut double, cut_tiebreak bigint, low_child bigint,
    low_corner array<double>, high_corner array<double>"""

# A step routes one cell's rows to its tree's leaves, in batches. A router applies it to all cells.
_RoutingStep = Callable[[pa.Table, KDTree], Iterator[pa.Table]]
_LevelRouter = Callable[[DataFrame, _RoutingStep], DataFrame]


@dataclass(frozen=True)
class PartitionedSpace:
    """Partitioned ``points``, each with its ``cell`` and ``margin`` (distance to the boundary)."""

    points: DataFrame
    levels: list[_LevelRouter]

    def other_cells_within(self, points: DataFrame, radius: Column) -> DataFrame:
        """Replicate each partitioned point to every other ``cell`` within its ``radius``."""
        points = points.withColumns(
            {"_home": F.col("cell"), "_reach": radius, "cell": F.lit("")}
        )
        for router in self.levels:
            points = router(points, _replicate_to_leaves_in_radius)
        return points.filter(F.col("cell") != F.col("_home")).drop(
            "_home", "_reach", "margin"
        )


def partition_space(
    points: DataFrame, n_points: int, cell_rows: int, fan_out: int = FAN_OUT
) -> PartitionedSpace:
    """Partition (``group``, ``point``, ``tiebreak``) rows into cells of about ``cell_rows``."""
    if fan_out < _TOLERANCE:
        raise ValueError(
            f"space must be cut into at least {_TOLERANCE} parts at a time"
        )
    points = points.withColumns({"cell": F.lit(""), "margin": F.lit(math.inf)})
    samples_per_cell = min(_SAMPLES_PER_CELL, cell_rows)
    levels = []
    max_cell_rows = n_points
    while True:
        target_rows = max(cell_rows, max_cell_rows / fan_out)
        is_sampled = (
            random_uniform(SEED, f"cells {len(levels)}", "tiebreak")
            < samples_per_cell / target_rows
        )
        nodes = _build_trees(points.filter(is_sampled), samples_per_cell)
        if levels:
            levels.append(
                _make_shuffle_router(
                    nodes, math.ceil(max_cell_rows / cell_rows / _TOLERANCE)
                )
            )
        else:
            levels.append(
                _make_broadcast_router(nodes, _TOLERANCE * fan_out * _SAMPLES_PER_CELL)
            )
        points = levels[-1](points, _assign_to_leaf)
        if target_rows == cell_rows:
            return PartitionedSpace(points, levels)
        points = materialize(points, "cells")
        max_cell_rows = points.groupBy(*CELL_KEY).count().agg(F.max("count")).first()[0]


def repartition_and_group(
    rows: DataFrame, keys: Sequence[str], n_tasks: int
) -> GroupedData:
    """Group with an explicit partition count, since byte size understates a cell's compute cost."""
    return rows.repartition(n_tasks, *keys).groupBy(*keys)


def _build_trees(sample: DataFrame, leaf_size: int) -> DataFrame:
    """Build a k-d tree for each sampled cell and return one row per node."""

    def build_tree(rows: pa.Table) -> pa.Table:
        tree = KdTree.build(
            _extract_coordinates(rows), rows["tiebreak"].to_numpy(), leaf_size
        )
        node_ids = np.arange(len(tree.axis))
        cell_key = {name: rows[name].take(np.zeros_like(node_ids)) for name in CELL_KEY}
        splits = {name: getattr(tree, name) for name in _SPLIT_COLUMNS}
        corners = {name: from_matrix(getattr(tree, name)) for name in _CORNER_COLUMNS}
        return pa.table({**cell_key, "node": node_ids, **splits, **corners})

    schema = f"{sample.select(*CELL_KEY).schema.toDDL()}, {_NODE_SCHEMA}"
    return (
        sample.select(*CELL_KEY, "point", "tiebreak")
        .groupBy(*CELL_KEY)
        .applyInArrow(build_tree, schema)
    )


def _make_broadcast_router(nodes: DataFrame, max_nodes: int) -> _LevelRouter:
    trees = {
        group: _nodes_to_tree(table)
        for group, table in _iter_groups(collect_bounded(nodes, max_nodes))
    }
    broadcast_trees = share(nodes.sparkSession, trees)

    def route_points(points: DataFrame, step: _RoutingStep) -> DataFrame:
        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for group, rows in _iter_groups(pa.table(batch)):
                    tree = broadcast_trees.value.get(group)
                    for routed in step(rows, tree) if tree else [rows]:
                        yield from routed.to_batches()

        return points.mapInArrow(route_batches, points.schema)

    return route_points


def _make_shuffle_router(nodes: DataFrame, n_salts: int) -> _LevelRouter:
    """Salt each cell and replicate its tree ``n_salts`` times, so no task holds a large cell."""
    nodes = materialize(nodes, "trees")
    salted_nodes = nodes.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )

    def route_points(points: DataFrame, step: _RoutingStep) -> DataFrame:
        def route_group(rows: pa.Table, tree: pa.Table) -> pa.Table:
            return (
                pa.concat_tables(step(rows, _nodes_to_tree(tree)))
                if len(rows) and len(tree)
                else rows
            )

        salt = random_below(n_salts, SEED, "piece", "tiebreak").cast("int")
        salted_points = points.withColumn("_piece", salt)
        n_tasks = get_parallelism(points.sparkSession)
        left, right = (
            repartition_and_group(df, [*CELL_KEY, "_piece"], n_tasks)
            for df in (salted_points, salted_nodes)
        )
        return (
            left.cogroup(right)
            .applyInArrow(route_group, salted_points.schema)
            .drop("_piece")
        )

    return route_points


def _assign_to_leaf(rows: pa.Table, tree: KDTree) -> Iterator[pa.Table]:
    points = _extract_coordinates(rows)
    leaf_ids = tree.locate(points, rows["tiebreak"].to_numpy())
    boundary_distances = np.minimum(
        points - tree.low_corner[leaf_ids], tree.high_corner[leaf_ids] - points
    )
    margin = np.minimum(boundary_distances.min(axis=1), rows["margin"].to_numpy())
    yield _replace_column(_extend_cell_path(rows, leaf_ids), "margin", pa.array(margin))


def _replicate_to_leaves_in_radius(rows: pa.Table, tree: KDTree) -> Iterator[pa.Table]:
    """Replicate rows in bounded batches, since a row's radius may cover every leaf."""
    rows = rows.combine_chunks()
    for row_idx, leaf_ids in tree.walk(
        _extract_coordinates(rows), rows["_reach"].to_numpy()
    ):
        yield _extend_cell_path(rows.take(row_idx), leaf_ids)


def _extend_cell_path(rows: pa.Table, leaf_ids: np.ndarray) -> pa.Table:
    path = pc.binary_join_element_wise(
        rows["cell"], pa.array(leaf_ids).cast(pa.string()), "/"
    )
    return _replace_column(rows, "cell", path)


def _replace_column(
    rows: pa.Table, name: str, values: pa.Array | pa.ChunkedArray
) -> pa.Table:
    return rows.set_column(rows.column_names.index(name), rows.field(name), values)


def _iter_groups(rows: pa.Table) -> Iterator[tuple[object, pa.Table]]:
    for group in rows["group"].unique():
        yield group.as_py(), rows.filter(pc.equal(rows["group"], group))


def _nodes_to_tree(nodes: pa.Table) -> KDTree:
    nodes = nodes.sort_by("node")
    corners = (_extract_coordinates(nodes, name) for name in _CORNER_COLUMNS)
    return KDTree(*(nodes[name].to_numpy() for name in _SPLIT_COLUMNS), *corners)


def _extract_coordinates(rows: pa.Table, name: str = "point") -> np.ndarray:
    return to_matrix(rows[name], len(rows[name][0]))
