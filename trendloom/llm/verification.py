"""Verify near-duplicate candidates by sketch, then by full shingle set, to produce graph edges."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from trendloom.llm.batches import (
    Batches,
    group_batches,
    mix64,
    lengths_to_offsets,
    run_bounds,
    slice_batches,
)
from trendloom.llm.hyperminhash import N_REGISTERS, Sketches, compute_shingle_sets

EDGES_SCHEMA = "doc_id bigint, partner bigint"

_PAIRS_PER_BATCH = 16_384


@dataclass(frozen=True)
class NearDuplicateVerifier:
    """Executor-side verification steps for a given near-duplicate configuration."""

    shingle_words: int
    threshold: Fraction
    band_width: int

    @property
    def n_bands(self) -> int:
        """The number of LSH bands in a sketch."""
        return N_REGISTERS // self.band_width

    def link_pairs(self, batches: Batches) -> Batches:
        """Yield the candidate (``doc_id``, ``partner``) pairs that are near duplicates."""
        text_columns = ("text", "partner_text")
        for batch in slice_batches(batches, text_columns):
            sketches = Sketches(
                pa.concat_arrays([batch["registers"], batch["partner_registers"]]),
                pa.concat_arrays([batch["n_shingles"], batch["partner_n_shingles"]]),
            )
            doc_indices = np.arange(len(batch))
            batch = batch.filter(
                sketches.may_reach(
                    doc_indices, doc_indices + len(batch), float(self.threshold)
                )
            )
            shingle_sets = (
                compute_shingle_sets(batch[name], self.shingle_words)
                for name in text_columns
            )
            is_match = [
                self._similar(left, [right])[0]
                for left, right in zip(*shingle_sets, strict=True)
            ]
            yield batch.select(["doc_id", "partner"]).filter(np.array(is_match, bool))

    def screen_tiles(self, batches: Batches) -> Batches:
        """Use sketches alone to filter each tile to the rows whose text must be compared."""
        for tile in group_batches(batches, "tile"):
            if len(candidate_indices := np.union1d(*self._plausible_pairs(tile))):
                yield tile.take(candidate_indices)

    def link_tiles(self, batches: Batches) -> Batches:
        """Yield edges merging each tile's near-duplicate clusters, with fewer edges than rows."""
        for tile in group_batches(batches, "tile"):
            shingle_sets = compute_shingle_sets(tile["text"], self.shingle_words)
            initial_ids = tile["cluster"].to_numpy()
            cluster_ids = initial_ids.copy()
            for row, candidates in _group_pairs_by_left(*self._plausible_pairs(tile)):
                candidates = candidates[cluster_ids[candidates] != cluster_ids[row]]
                if len(candidates):
                    matches = candidates[
                        self._similar(
                            shingle_sets[row], [shingle_sets[i] for i in candidates]
                        )
                    ]
                    ids_to_merge = cluster_ids[np.append(matches, row)]
                    cluster_ids[np.isin(cluster_ids, ids_to_merge)] = ids_to_merge.min()
            edges = np.unique(
                np.stack([initial_ids, cluster_ids])[:, initial_ids != cluster_ids],
                axis=1,
            )
            yield pa.record_batch(list(edges), ["doc_id", "partner"])

    def _plausible_pairs(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return pairs that share no earlier band and pass the sketch filter, sorted by left row."""
        sketches = Sketches(tile["registers"], tile["n_shingles"])
        band = tile["band"][0].as_py()
        earlier_bands = sketches.registers[:, : band * self.band_width]
        hash_multipliers = mix64(np.arange(1, self.band_width + 1, dtype=np.uint64))
        earlier_bands = (
            earlier_bands.reshape(len(tile), band, self.band_width) @ hash_multipliers
        )

        candidate_pairs = []
        for pairs in _iter_cross_cluster_pairs(
            tile["side"].to_numpy(), tile["cluster"].to_numpy()
        ):
            pairs = pairs[
                :, (earlier_bands[pairs[0]] != earlier_bands[pairs[1]]).all(axis=1)
            ]
            candidate_pairs.append(
                pairs[:, sketches.may_reach(*pairs, float(self.threshold))]
            )
        return np.concatenate(candidate_pairs, axis=1)

    def _similar(
        self, shingles: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Test each candidate's Jaccard similarity against the threshold using integer math."""
        sizes = np.array([len(s) for s in candidate_sets])
        flattened = np.concatenate(candidate_sets)
        is_shared = (
            shingles.take(np.searchsorted(shingles, flattened), mode="clip")
            == flattened
        )
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union = len(shingles) + sizes - intersection
        return (
            self.threshold.denominator * intersection
            >= self.threshold.numerator * union
        )


def _iter_cross_cluster_pairs(
    side: np.ndarray, cluster_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a tile's cross-cluster pairs in batches, as (2, n) arrays of row indices.

    Side -1 is paired with side 1. A single-block tile has only side 0, which is self-joined.
    """
    for rows in np.array_split(
        np.arange(len(side)), len(side) ** 2 // _PAIRS_PER_BATCH + 1
    ):
        cross_side_mask = (side[rows, None] < side) & (
            cluster_ids[rows, None] != cluster_ids
        )
        left, right = np.nonzero(
            cross_side_mask | (side == 0) & (cluster_ids[rows, None] < cluster_ids)
        )
        yield np.stack([rows[left], right])


def _group_pairs_by_left(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (left[start], right[start:end]) for start, end in pairwise(run_bounds(left))
    )
