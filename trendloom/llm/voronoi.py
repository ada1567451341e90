"""Exact maximum inner product search, implemented as a Voronoi kNN join (Lu et al. 2012).

Vectors are mapped onto a unit sphere where a higher inner product means a shorter distance
(Neyshabur and Srebro 2015). Queries and data are then assigned to the cell of their nearest pivot.
Per-cell statistics bound each query cell's search radius, so a group of query cells receives only
the data within that radius. Blocks of queries and data are then multiplied inside tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.llm.batches import Batches, lengths_to_offsets, expand_counts
from trendloom.llm.samples import hash_sample
from trendloom.operators.frames import collect_bounded
from trendloom.scratch import materialize
from trendloom.session import get_parallelism

# The group-to-cell routing table is broadcast and has at most MAX_PIVOTS ** 2 rows.
MAX_PIVOTS = 1024

# Tolerance for distances on the unit sphere, so that rounding errors never prune a tie.
_DISTANCE_TOLERANCE = 1e-6

_QUERIES_PER_MATMUL = 128
_TILE_KEY = ["group", "query_block", "data_block"]
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchSettings:
    """Cell count and block sizes. These affect performance but not results."""

    n_pivots: int = 256
    block_queries: int = 1024
    block_vectors: int = 8192


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id, ties go
    to the smaller id, and all candidates are returned if there are fewer than ``k``. Scores are
    doubles, so they are exact up to 2**53 for integer vectors.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Queries are deduplicated; duplicate data rows are treated as separate
    candidates.
    """
    routed = route_to_tiles(queries, data, k, settings)
    n_tasks = get_parallelism(data.sparkSession)
    query_tiles, data_tiles = (
        df.repartition(n_tasks, *_TILE_KEY).groupBy(*_TILE_KEY) for df in routed
    )
    hits = query_tiles.cogroup(data_tiles).applyInArrow(
        lambda query_block, data_block: _top_k_in_tile(query_block, data_block, k),
        "query_id bigint, vec_id bigint, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def route_to_tiles(
    queries: DataFrame, data: DataFrame, k: int, settings: SearchSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and data, with each row replicated to every tile that needs it.

    A tile pairs one block of a group's queries with one block of the data in its search radius.
    Blocks are assigned by id hash, so a cell with many identical vectors is split like any other.
    """
    if k < 1 or not 1 <= settings.n_pivots <= MAX_PIVOTS:
        raise ValueError(f"k must be positive and n_pivots between 1 and {MAX_PIVOTS}")
    spark = data.sparkSession
    queries, data = _filter_valid_vectors(queries).distinct(), _filter_valid_vectors(
        data
    )
    sphere = _Sphere.around(data, settings.n_pivots)
    queries = materialize(sphere.place(queries, are_queries=True), "placed-queries")
    data = materialize(sphere.place(data, are_queries=False), "placed-data")

    query_cells, data_cells = (
        _summarize_cells(df, settings.n_pivots) for df in (queries, data)
    )
    search_radii = _reach(
        sphere.pivots,
        query_cells,
        _nearest_to_pivots(data, k + 1, settings.n_pivots),
        k + 1,
    )
    query_routes, data_routes = _plan_routing(
        sphere.pivots, query_cells, data_cells, search_radii, settings
    )

    def hash_to_block(n_blocks_col: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(n_blocks_col))

    def explode_blocks(n_blocks_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n_blocks_col) - 1))

    def assign_tiles(
        df: DataFrame, query_block: Column, data_block: Column
    ) -> DataFrame:
        block_cols = query_block.alias("query_block"), data_block.alias("data_block")
        return df.select("vec_id", "embedding", "group", *block_cols)

    routed_queries = queries.join(
        F.broadcast(spark.createDataFrame(query_routes)), "cell"
    )
    routed_data = data.join(F.broadcast(spark.createDataFrame(data_routes)), "cell")
    routed_data = routed_data.filter(F.col("radius") >= F.col("min_radius"))
    return (
        assign_tiles(
            routed_queries, hash_to_block("query_blocks"), explode_blocks("data_blocks")
        ),
        assign_tiles(
            routed_data, explode_blocks("query_blocks"), hash_to_block("data_blocks")
        ),
    )


@dataclass(frozen=True)
class _Sphere:
    """Unit-sphere mapping and pivots for data with ``width`` dimensions and max norm ``scale``."""

    width: int
    scale: float
    pivots: np.ndarray

    @classmethod
    def around(cls, data: DataFrame, n_pivots: int) -> "_Sphere":
        """Fit width and scale to all data, using the rows with the smallest id hashes as pivots."""
        norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x))
        agg_exprs = F.count("*"), F.max(F.size("embedding")), F.max(norm)
        n_rows, width, scale = data.agg(*agg_exprs).first()
        width, scale = width or 0, scale or 1.0
        sample = hash_sample(data, "vec_id", n_pivots, n_rows).toArrow()["embedding"]
        vectors = (
            _to_matrix(sample.combine_chunks(), width)
            if len(sample)
            else np.zeros((1, width))
        )
        return cls(
            width,
            scale,
            _order_by_nearest_neighbor(
                np.unique(_augment_to_unit_norm(vectors / scale), axis=0)
            ),
        )

    def place(self, df: DataFrame, are_queries: bool) -> DataFrame:
        """Add each row's nearest pivot as ``cell`` and the distance to it as ``radius``."""

        def assign_cells(batches: Batches) -> Batches:
            for batch in batches:
                vectors = _to_matrix(batch["embedding"], self.width)
                points = (
                    _normalize_and_pad(vectors)
                    if are_queries
                    else _augment_to_unit_norm(vectors / self.scale)
                )
                distances = _pairwise_distances(points, self.pivots)
                batch = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
                yield batch.append_column("radius", pa.array(distances.min(axis=1)))

        schema = "vec_id bigint, embedding array<double>, cell bigint, radius double"
        return df.mapInArrow(assign_cells, schema)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return df.filter(F.col("vec_id").isNotNull() & is_finite)


def _summarize_cells(df: DataFrame, n_pivots: int) -> dict[str, np.ndarray]:
    """Collect the ``size`` and maximum ``radius`` of each non-empty ``cell``, sorted by cell."""
    cell_stats = df.groupBy("cell").agg(
        F.count("*").alias("size"), F.max("radius").alias("radius")
    )
    return _to_numpy_columns(collect_bounded(cell_stats, n_pivots).sort_by("cell"))


def _nearest_to_pivots(data: DataFrame, k: int, n_pivots: int) -> dict[str, np.ndarray]:
    """Collect ``cell`` and ``radius`` for each cell's ``k`` distinct ids nearest to its pivot."""
    deduped = data.groupBy("vec_id").agg(F.min_by("cell", "radius"), F.min("radius"))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("radius"))
    ranked = deduped.toDF("vec_id", "cell", "radius").select(
        "cell", "radius", rank.alias("rank")
    )
    return _to_numpy_columns(
        collect_bounded(ranked.filter(F.col("rank") <= k), k * n_pivots)
    )


def _reach(
    pivots: np.ndarray,
    cells: dict[str, np.ndarray],
    neighbors: dict[str, np.ndarray],
    k: int,
) -> np.ndarray:
    """Return a radius around each query cell's pivot covering its queries' ``k`` nearest rows."""
    if len(neighbors["cell"]) < k:
        return np.full(len(cells["cell"]), np.inf)
    upper_bounds = (
        _pairwise_distances(pivots[cells["cell"]], pivots)[:, neighbors["cell"]]
        + neighbors["radius"]
    )
    return (
        np.partition(upper_bounds, k - 1, axis=1)[:, k - 1]
        + 2 * cells["radius"]
        + _DISTANCE_TOLERANCE
    )


def _plan_routing(
    pivots: np.ndarray,
    query_cells: dict[str, np.ndarray],
    data_cells: dict[str, np.ndarray],
    search_radii: np.ndarray,
    settings: SearchSettings,
) -> tuple[pa.Table, pa.Table]:
    """Build the query and data routing tables.

    The first maps each query cell to a group. The second lists the data cells each group needs,
    with the ``min_radius`` below which their rows can be pruned.
    """
    buckets = lengths_to_offsets(query_cells["size"])[:-1] // settings.block_queries
    _, group_starts, cell_to_group = np.unique(
        buckets, return_index=True, return_inverse=True
    )
    lower_bounds = (
        _pairwise_distances(pivots[query_cells["cell"]], pivots[data_cells["cell"]])
        - search_radii[:, None]
    )
    min_radius = np.minimum.reduceat(lower_bounds, group_starts, axis=0)
    is_needed = min_radius <= data_cells["radius"]

    query_blocks = (
        np.add.reduceat(query_cells["size"], group_starts) // settings.block_queries
    )
    data_blocks = -(-(is_needed @ data_cells["size"]) // settings.block_vectors)

    def build_routes(group: np.ndarray, **columns: np.ndarray) -> pa.Table:
        block_counts = {
            "query_blocks": query_blocks[group],
            "data_blocks": data_blocks[group],
        }
        block_counts = {
            name: np.maximum(count, 1) for name, count in block_counts.items()
        }
        return pa.table({"group": np.array(group), **block_counts, **columns})

    group, cell_idx = np.nonzero(is_needed)
    data_routes = build_routes(
        group, cell=data_cells["cell"][cell_idx], min_radius=min_radius[is_needed]
    )
    return build_routes(cell_to_group, cell=query_cells["cell"]), data_routes


def _top_k_in_tile(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates within one tile."""
    if not len(data):
        return _HITS_SCHEMA.empty_table()
    data = data.sort_by("vec_id")
    ids = data["vec_id"].to_numpy()
    vectors = data["embedding"].combine_chunks()
    width = vectors.value_lengths().to_numpy().max()
    k = min(k, len(ids))
    vectors, hits = _to_matrix(vectors, width), []
    for batch in queries.combine_chunks().to_batches(_QUERIES_PER_MATMUL):
        query_ids = batch["vec_id"].to_numpy()
        scores = _to_matrix(batch["embedding"], width) @ vectors.T
        is_self_match = query_ids[:, None] == ids
        scores[is_self_match] = -np.inf
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        is_higher = scores > kth_score
        is_tied = scores == kth_score
        is_tied &= is_tied.cumsum(axis=1) <= k - is_higher.sum(axis=1, keepdims=True)
        query_idx, data_idx = np.nonzero((is_higher | is_tied) & ~is_self_match)
        hits.append(
            pa.record_batch(
                [query_ids[query_idx], ids[data_idx], scores[query_idx, data_idx]],
                _HITS_SCHEMA,
            )
        )
    return pa.Table.from_batches(hits, _HITS_SCHEMA)


def _to_numpy_columns(table: pa.Table) -> dict[str, np.ndarray]:
    return {name: table[name].to_numpy() for name in table.column_names}


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to ``width`` components.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    row_idx, col_idx = expand_counts(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), width))
    in_bounds = col_idx < width
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    """Append a component that gives each vector unit norm. Input norms must be at most 1."""
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(1 - (vectors**2).sum(axis=1), 0))]
    )


def _normalize_and_pad(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors and append a zero component. Zero vectors stay zero."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack(
        [vectors / np.where(norms > 0, norms, 1), np.zeros(len(vectors))]
    )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _order_by_nearest_neighbor(pivots: np.ndarray) -> np.ndarray:
    """Order pivots by a greedy nearest-neighbor tour, so consecutive cells form compact groups."""
    distances = _pairwise_distances(pivots, pivots)
    order = [0]
    while len(order) < len(pivots):
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return pivots[order]
