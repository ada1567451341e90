"""Shingle sets and their HyperMinHash sketches (Yu and Weber 2017).

A hash's leading bits select one of ``N_REGISTERS`` buckets. Each bucket stores its minimum hash in
a 16-bit float-like encoding: the leading-zero count and the ten bits after the first set bit.
Densification (Shrivastava 2017) fills empty buckets from non-empty ones and flags them, which makes
LSH banding as reliable for short texts as for long ones.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendloom.llm.batches import (
    Words,
    mix64,
    lengths_to_offsets,
    get_bytes_and_offsets,
    run_starts,
)

_BUCKET_BITS = 8
_ZERO_COUNT_BITS = 5
_MANTISSA_BITS = 10

N_REGISTERS = 1 << _BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")

_MAX_ZEROS = (1 << _ZERO_COUNT_BITS) - 1
_DENSIFIED_FLAG = 1 << (_ZERO_COUNT_BITS + _MANTISSA_BITS)

# Confidence margin for similarity estimates, in standard errors.
_STANDARD_ERRORS = 6


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    ASCII letters are lowercased. Shorter texts yield one shingle, or none if they have no words.
    """
    words = Words.find(pc.ascii_lower(texts))
    n_words = words.per_text
    # Zero-pad each text so that a short text's only window does not overlap the next text.
    hashes = np.insert(
        words.hashes(), np.repeat(lengths_to_offsets(n_words)[1:], shingle_size), 0
    )
    windows = np.zeros(len(hashes), np.uint64)
    for shift in range(shingle_size):
        windows = mix64(windows + np.roll(hashes, -shift))
    n_windows = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    starts = lengths_to_offsets(n_words + shingle_size)[:-1]
    sorted_shingles = (
        np.sort(windows[i : i + n]) for i, n in zip(starts, n_windows, strict=True)
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_shingles]


def compute_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute one row of sketch registers per shingle set. Each set must be sorted."""
    hashes = np.concatenate(shingle_sets)
    set_idx = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    flat_idx = set_idx * N_REGISTERS + (hashes >> 64 - _BUCKET_BITS).astype(np.int64)
    is_min = run_starts(flat_idx)
    fraction, exponent = np.frexp(
        ((hashes[is_min] << _BUCKET_BITS) >> 11 | 1) / 2.0**53
    )
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(int)
    registers = np.full(
        (len(shingle_sets), N_REGISTERS), _DENSIFIED_FLAG, REGISTER_DTYPE
    )
    registers.flat[flat_idx[is_min]] = (
        np.minimum(-exponent, _MAX_ZEROS) << _MANTISSA_BITS | mantissa
    )
    return _densify(registers)


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest band width whose false-negative rate at ``threshold`` is acceptable.

    The width is in registers, and falls back to 1 if no width stays within ``miss_rate``.
    """
    widths = range(1, N_REGISTERS + 1)
    valid_widths = (
        n for n in widths if (1 - threshold**n) ** (N_REGISTERS // n) <= miss_rate
    )
    return max(valid_widths, default=1)


class Sketches:
    """Deserialized sketches and their set cardinalities, for pairwise comparison."""

    def __init__(self, registers: pa.Array, sizes: pa.Array) -> None:
        self.registers = (
            get_bytes_and_offsets(registers)[0]
            .view(REGISTER_DTYPE)
            .reshape(-1, N_REGISTERS)
        )
        self.sizes = sizes.to_numpy()
        self._filled = self.registers < _DENSIFIED_FLAG
        # Probability distribution of a bucket's leading-zero count, for each set.
        limits = 0.5 ** np.arange(_MAX_ZEROS + 2) / N_REGISTERS
        self._zero_counts = np.diff((1 - limits) ** self.sizes[:, None])

    def similarity(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard estimate and the number of buckets used for each pair of rows.

        Registers can collide when different hashes have the same leading-zero count and mantissa.
        The expected number of collisions, given the set sizes, is subtracted from the matches.
        """
        filled = self._filled[left]
        matches = ((self.registers[left] == self.registers[right]) & filled).sum(axis=1)
        n_buckets = np.maximum((filled | self._filled[right]).sum(axis=1), 1)
        p_same_zeros = (self._zero_counts[left] * self._zero_counts[right]).sum(axis=1)
        expected_collisions = N_REGISTERS * p_same_zeros / 2**_MANTISSA_BITS
        return (matches - expected_collisions) / n_buckets, n_buckets

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Flag row pairs that could meet ``threshold``, given their sizes and Jaccard estimate.

        Buckets sample a pair's union without replacement, so a finite population correction
        reduces the error for short texts, where the sample covers much of the union.
        """
        estimate, n_buckets = self.similarity(left, right)
        min_size, max_size = np.sort([self.sizes[left], self.sizes[right]], axis=0)
        correction = np.maximum(
            1 - (n_buckets - 1) * (1 + threshold) / (min_size + max_size), 0
        )
        variance = threshold * (1 - threshold) * correction / n_buckets
        upper_bound = estimate + _STANDARD_ERRORS * np.sqrt(variance) + 1 / n_buckets
        return (upper_bound >= threshold) & (min_size + 1 > threshold * max_size)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own fixed probe sequence."""
    sort_keys = mix64(np.arange(1, N_REGISTERS**2 + 1, dtype=np.uint64)).reshape(
        N_REGISTERS, -1
    )
    empty = registers == _DENSIFIED_FLAG
    dense = registers.copy()
    row, bucket = np.nonzero(empty & ~empty.all(axis=1, keepdims=True))
    for probe_idx in np.argsort(sort_keys).T:
        candidates = registers[row, probe_idx[bucket]]
        dense[row, bucket] = candidates | _DENSIFIED_FLAG
        row = row[candidates == _DENSIFIED_FLAG]
        bucket = bucket[candidates == _DENSIFIED_FLAG]
    return dense
