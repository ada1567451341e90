"""Arrow and NumPy helpers for the text that passes through a task."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2 << 20

# What a row costs beside its text, so that a slice of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 256

_NOT_SPACE = np.array([not bytes([value]).isspace() for value in range(256)])


def slice_batches(
    batches: Batches, columns: Sequence[str] = ("text",), max_bytes: int = SLICE_BYTES
) -> Batches:
    """Cut batches between rows, so that working memory follows ``max_bytes`` and not row counts."""
    for batch in batches:
        sizes = (
            sum(pc.binary_length(batch[name]).to_numpy() for name in columns)
            + _ROW_OVERHEAD_BYTES
        )
        for start, end in pairwise(
            run_bounds(lengths_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, end - start)
        # A worker outlives its task, and NumPy cannot reuse what Arrow's allocator holds on to.
        pa.default_memory_pool().release_unused()


def group_batches(batches: Batches, key: str) -> Batches:
    """One batch for each value of ``key``, given batches that are sorted by it."""
    held, held_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(run_bounds(keys)):
            if held and keys[start] != held_key:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            held_key = keys[start]
    if held:
        yield pa.concat_batches(held)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it in any of the columns."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def run_bounds(values: np.ndarray) -> list[int]:
    """Where each run of equal values starts, and where the last ends."""
    return [*np.flatnonzero(run_starts(values)).tolist(), len(values)]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts[i]`` items of each owner i: every item's owner and its place there, from 0."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - lengths_to_offsets(counts)[owner]


def lookup_row_indices(
    table_keys: pa.Array | pa.ChunkedArray, wanted: pa.Array
) -> np.ndarray:
    """The row of each wanted key in a table, or -1. Neither side may hold a key twice.

    Arrow builds its hash table anew on every call, so it is built from the wanted keys, which are
    those of one slice, and the much larger table only probes it.
    """
    places = pc.index_in(table_keys, wanted).fill_null(-1).to_numpy()
    matched = np.flatnonzero(places >= 0)
    rows = np.full(len(wanted), -1)
    rows[places[matched]] = matched
    return rows


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, and the offsets of its values."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """One binary value for each stretch of ``values`` between two neighbouring offsets."""
    ends = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """One binary value for each row of a matrix."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """At each position, the next eight bytes as one big-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words(NamedTuple):
    """The words of a column of texts, in order. ``starts`` count bytes of all texts end to end."""

    letters: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    per_text: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array, in_word: np.ndarray = _NOT_SPACE) -> "Words":
        """Find the longest runs of the byte values that the table ``in_word`` marks."""
        data, bounds = get_bytes_and_offsets(texts)
        inside = in_word[data]
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        lasts = np.flatnonzero(inside & ~joined[1:])
        per_text = np.diff(np.searchsorted(starts, bounds))
        return cls(
            data[inside], lengths_to_offsets(lasts + 1 - starts), starts, per_text
        )

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def strings(self) -> pa.StringArray:
        """The words as an Arrow column."""
        return to_binary_array(self.letters, self.offsets).view(pa.string())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, summed over its stretches of eight bytes."""
        lengths = np.diff(self.offsets)
        n_stretches = (lengths + 7) // 8
        word, place = expand_counts(n_stretches)
        beyond = np.maximum(8 * place + 8 - lengths[word], 0).astype(np.uint64)
        stretches = (
            sliding_uint64(self.letters)[self.offsets[word] + 8 * place] >> 8 * beyond
        )
        terms = mix64(mix64(stretches) + place.astype(np.uint64))
        return mix64(
            np.add.reduceat(terms, lengths_to_offsets(n_stretches)[:-1])
            + lengths.astype(np.uint64)
        )
