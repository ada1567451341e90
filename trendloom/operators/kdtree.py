"""A k-d tree in NumPy, used inside the tasks of the neighbour search."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

_LEAF_SIZE = 16
_QUERY_BATCH_SIZE = 2_048
_PAIR_BATCH_SIZE = 4_096
_CANDIDATE_BATCH_SIZE = 65_536
_ROUNDING_FACTOR = 1 + 1e-6
_MAX_TIEBREAK = np.iinfo(np.int64).max

_Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class KDTree:
    """Nested boxes, with one array element per node. Node 0 is the root.

    A node's children are ``low_child`` and the node after it; a leaf is its own ``low_child``.
    """

    axis: np.ndarray
    cut: np.ndarray
    cut_tiebreak: np.ndarray
    low_child: np.ndarray
    low_corner: np.ndarray
    high_corner: np.ndarray

    def locate(self, points: np.ndarray, tiebreak: np.ndarray | int) -> np.ndarray:
        """The leaf that each point belongs to."""
        node = np.zeros(len(points), np.intp)
        row = np.arange(len(points))
        while np.any(self.low_child[node] != node):
            along = points[row, self.axis[node]]
            cut = self.cut[node]
            goes_high = np.where(
                along == cut, tiebreak > self.cut_tiebreak[node], along > cut
            )
            node = self.low_child[node] + goes_high
        return node

    def reach(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The pairs (point, leaf), ordered by point, whose box lies within the point's radius."""
        row, leaf = np.concatenate(list(self.walk(points, radius)), axis=1)
        by_row = np.argsort(row, kind="stable")
        return row[by_row], leaf[by_row]

    def walk(
        self, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The pairs of ``reach`` in bounded lots. The caller may lower ``radius`` between lots."""
        pending = [(np.arange(len(points)), np.zeros(len(points), np.intp))]
        while pending:
            row, node = pending.pop()
            if len(row) > _PAIR_BATCH_SIZE:
                half = len(row) // 2
                pending += [(row[half:], node[half:]), (row[:half], node[:half])]
                continue
            is_near = self.distance(points.take(row, axis=0), node) <= radius[row]
            row, node = row[is_near], node[is_near]
            is_leaf = self.low_child[node] == node
            yield row[is_leaf], node[is_leaf]
            if not is_leaf.all():
                children = self.low_child[node[~is_leaf], None] + (0, 1)
                pending.append((np.repeat(row[~is_leaf], 2), children.ravel()))

    def distance(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        """How far each point lies from the box of its ``node``."""
        low = self.low_corner.take(node, axis=0)
        high = self.high_corner.take(node, axis=0)
        return _euclidean_norm(points - np.minimum(np.maximum(points, low), high))


@dataclass(frozen=True)
class KdTree(KDTree):
    """Boxes around some points. Those that a node was built from are ``order[start:end]``."""

    start: np.ndarray
    end: np.ndarray
    order: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, tiebreak: np.ndarray, leaf_points: int
    ) -> "KdTree":
        """Cut every box in two that holds at least twice ``leaf_points`` points."""
        order = np.argsort(tiebreak)
        endless = np.full(points.shape[1], np.inf)
        boxes = [(-endless, endless, 0, len(points))]
        splits = []
        while len(splits) < len(boxes):
            low, high, start, end = boxes[len(splits)]
            if end - start < 2 * leaf_points:
                splits.append((0, np.inf, _MAX_TIEBREAK, len(splits)))
                continue
            inside = order[start:end]
            axis, by_value, n_low, cut, cut_tiebreak = _split_at_median(
                points[inside], tiebreak[inside]
            )
            order[start:end] = inside[by_value]
            splits.append((axis, cut, cut_tiebreak, len(boxes)))
            on_axis = np.arange(len(endless)) == axis
            boxes.append((low, np.where(on_axis, cut, high), start, start + n_low))
            boxes.append((np.where(on_axis, cut, low), high, start + n_low, end))
        columns = [*zip(*splits, strict=True), *zip(*boxes, strict=True)]
        return cls(*map(np.array, columns), order)


def nearest(
    points: np.ndarray,
    queries: np.ndarray,
    k: int,
    radius: np.ndarray,
    slack: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """The index and distance of each query's ``k`` nearest points within its radius, nearest first.

    Where there are fewer, the index is -1 and the distance infinite. With ``slack``, a box is
    skipped unless it could hold a point that is nearer by a factor of 1 + ``slack``.
    """
    index = np.full((len(queries), k), -1)
    distance = np.full((len(queries), k), np.inf)
    if not len(points) or not len(queries):
        return index, distance

    # Of equal points no more than k can be needed, and equal queries are asked once.
    by_value, first_equal = _group_duplicate_rows(points)
    leaves = _LeafIndex(points, by_value[_rank_in_run(first_equal) < k], k)
    by_value, first_equal = _group_duplicate_rows(np.column_stack([radius, queries]))
    asked = by_value[np.unique(first_equal)]

    for block in np.array_split(asked, len(asked) // _QUERY_BATCH_SIZE + 1):
        query, point, length = leaves.nearest(queries[block], radius[block], slack)
        slot = block[query], _rank_in_run(query)
        index[slot], distance[slot] = point, length

    original = by_value[first_equal]
    index[by_value], distance[by_value] = index[original], distance[original]
    return index, distance


class _LeafIndex:
    """Some of the points, laid out by the leaves of their own tree.

    Each leaf is filled up to one width with the points next to it in the tree's order, so even a
    small leaf gives its queries a first bound on the distance of their k-th neighbour.
    """

    def __init__(self, points: np.ndarray, chosen: np.ndarray, k: int) -> None:
        leaf_points = max(_LEAF_SIZE, k)
        self._tree = tree = KdTree.build(points[chosen], chosen, leaf_points)
        width = min(2 * leaf_points, len(chosen))
        places = np.minimum(tree.start, len(chosen) - width)[:, None] + np.arange(width)
        self._is_own = (places >= tree.start[:, None]) & (places < tree.end[:, None])
        self._members = chosen[tree.order[places]]
        self._points = points[self._members]
        self._k = min(k, width)

        # The tree's boxes fill all space. Shrunk around their points, far fewer are within reach.
        in_order = points[chosen[np.append(tree.order, 0)]]
        spans = np.column_stack([tree.start, tree.end]).ravel()
        low, high = (
            end.reduceat(in_order, spans)[::2].copy()
            for end in (np.minimum, np.maximum)
        )
        self._shrunk = replace(tree, low_corner=low, high_corner=high)

    def nearest(
        self, queries: np.ndarray, radius: np.ndarray, slack: float
    ) -> _Candidates:
        """(query, point, distance) for each query's nearest points, by query and distance.

        A query far from its leaf's points can have every leaf within its first bound. Leaves are
        therefore measured a lot at a time, and what is found lowers the bound for the rest.
        """
        home = self._tree.locate(queries, 0)
        at_home = _euclidean_norm(self._points[home] - queries[:, None])
        limit = np.minimum(np.sort(at_home)[:, self._k - 1], radius)
        # A bound that rests on another leaf's point holds only if that leaf is not skipped.
        is_borrowed = np.any((at_home <= limit[:, None]) & ~self._is_own[home], axis=1)
        reach = limit / np.where(is_borrowed, 1, 1 + slack)
        bound = limit * _ROUNDING_FACTOR
        found = []
        n_new = 0
        for query, leaf in self._shrunk.walk(queries, bound):
            if slack:
                is_promising = self._tree.distance(queries[query], leaf) <= reach[query]
                query = query[is_promising]
                leaf = leaf[is_promising]
            length = _euclidean_norm(
                self._points.take(leaf, axis=0) - queries[query, None]
            )
            pair, place = np.nonzero(
                (length <= limit[query, None]) & self._is_own[leaf]
            )
            found.append(
                (query[pair], leaf[pair] * length.shape[1] + place, length[pair, place])
            )
            if (n_new := n_new + len(pair)) > _CANDIDATE_BATCH_SIZE:
                query, _, length = best = _select_top_k(found, self._k)
                is_last = _rank_in_run(query) == self._k - 1
                limit[query[is_last]] = length[is_last]
                bound[:], found, n_new = limit * _ROUNDING_FACTOR, [best], 0
        query, place, length = _select_top_k(found, self._k)
        return query, self._members.take(place), length


def _select_top_k(found: list[_Candidates], k: int) -> _Candidates:
    """Each query's ``k`` best of some (query, place, distance). A tie goes to the lower place."""
    query, place, length = map(np.concatenate, zip(*found, strict=True))
    best = np.lexsort((place, length, query))
    best = best[_rank_in_run(query[best]) < k]
    return query[best], place[best], length[best]


def _split_at_median(
    points: np.ndarray, tiebreak: np.ndarray
) -> tuple[int, np.ndarray, int, float, int]:
    """The axis, the points' order along it, how many lie below the cut, and the cut itself.

    The cut is near the median of the widest axis, but never between equal values: rows that share
    a coordinate, as one company's do its P/E, would all lie on the border. Only a box of nothing
    but copies is divided by ``tiebreak``.
    """
    offsets = points - points[0]
    axis = np.abs(offsets - offsets.mean(axis=0)).sum(axis=0).argmax()
    by_value = np.lexsort((tiebreak, points[:, axis]))
    values = points[by_value, axis]
    half = len(points) // 2
    steps = np.flatnonzero(values[1:] > values[:-1]) + 1
    if not len(steps):
        return axis, by_value, half, values[0], tiebreak[by_value[half - 1]]
    n_low = steps[np.abs(steps - half).argmin()]
    below, above = values[n_low - 1 : n_low + 1]
    cut = min((below + above) / 2, np.nextafter(above, below))
    return axis, by_value, n_low, cut, _MAX_TIEBREAK


def _group_duplicate_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal rows together, and where in it each row's run begins."""
    order = np.lexsort(rows.T)
    run = np.cumsum(np.any(rows[order] != rows[np.roll(order, 1)], axis=1))
    return order, np.searchsorted(run, run)


def _rank_in_run(values: np.ndarray) -> np.ndarray:
    """For sorted values, how many equal ones come before each."""
    return np.arange(len(values)) - np.searchsorted(values, values)


def _euclidean_norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))
