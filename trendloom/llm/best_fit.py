"""Best-fit-decreasing sequence packing of token ids (Ding et al. 2024).

Documents that fit in one sequence are never split. Longer ones are split into full sequences and a
remainder, without dropping tokens. Each task packs its own partition, so there is no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from trendloom.llm.batches import (
    Batches,
    matrix_to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    run_bounds,
    slice_batches,
    expand_counts,
)
from trendloom.llm.byte_pairs import BytePairTokenizer
from trendloom.llm.chunks import CHUNK_SLICE_BYTES
from trendloom.llm.text import select_texts
from trendloom.operators.arrays import group_into_lists
from trendloom.sources.store import new_version

_SEQUENCES_SCHEMA = """
    sequence_id bigint, n_tokens int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<bigint>, doc_starts array<bigint>"""

_POSITION_TYPE = np.dtype("<u2")
_TOKENS_PER_BATCH = 2**20


class FreeSpaceIndex:
    """Index of open sequences by remaining capacity, backed by a segment tree."""

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._sequences = defaultdict(list)

    def add(self, sequence_id: int, free_space: int) -> None:
        """Register a sequence with the given free space."""
        self._sequences[free_space].append(sequence_id)
        self._refresh(free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit ``(sequence_id, free_space)`` for ``size``, or None if nothing fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < size)
        free_space = node - self._first_leaf
        sequence_id = self._sequences[free_space].pop()
        self._refresh(free_space)
        return sequence_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._most_room[node] = free_space if self._sequences[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each segment a zero-based sequence id. Equal sizes are placed in input order."""
    index = FreeSpaceIndex(capacity)
    assignments = np.empty(len(sizes), np.int64)
    n_sequences = 0
    order = np.argsort(-sizes, kind="stable")
    for segment, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        sequence_id, free_space = index.take(size) or (n_sequences, capacity)
        assignments[segment], n_sequences = sequence_id, max(
            n_sequences, sequence_id + 1
        )
        if free_space > size:
            index.add(sequence_id, free_space - size)
    return assignments


def pack_best_fit(
    documents: DataFrame,
    tokenizer: BytePairTokenizer,
    length: int = 2048,
    pool_tokens: int = 2**24,
) -> DataFrame:
    """Tokenize the documents and pack them into one row per sequence of ``length`` tokens.

    ``input_ids`` holds ``n_tokens`` ids of the tokenizer's ``id_type``, padded with its EOS token.
    ``position_ids`` holds ``uint16`` positions that reset at each segment and are 0 for padding.
    ``cu_seqlens`` holds 0 and each segment's end offset. ``doc_ids`` and ``doc_starts`` give each
    segment's source document and its offset there. Sequence ids are unique but not consecutive.

    Each task packs ``pool_tokens`` tokens at a time to bound memory use. Empty or null text yields
    only the EOS token. Duplicate rows are packed separately.
    """
    if not 1 <= length <= 2**16:
        raise ValueError("the length must be between 1 and 65536")

    def pack_partition(batches: Batches) -> Batches:
        next_id = TaskContext.get().partitionId() << 32
        for pool in _iter_pools(batches, tokenizer, pool_tokens):
            for batch in _sequences(pool, length, tokenizer.end_id):
                yield batch.add_column(
                    0, "sequence_id", pa.array(next_id + np.arange(len(batch)))
                )
                next_id += len(batch)

    return select_texts(documents).mapInArrow(pack_partition, _SEQUENCES_SCHEMA)


def write_packed(
    documents: DataFrame, tokenizer: BytePairTokenizer, output: str, length: int = 2048
) -> DataFrame:
    """Write the ``pack_best_fit`` result as a new Parquet version of ``output``; read it back."""
    spark = documents.sparkSession
    packed = pack_best_fit(documents, tokenizer, length)
    with new_version(spark, output) as version:
        packed.write.parquet(version.path)
        version.notes.update(
            length=length, id_type=tokenizer.id_type.str, pad_id=tokenizer.end_id
        )
    return spark.read.schema(packed.schema).parquet(version.path)


def as_matrices(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy matrix views of packed token and position ids for a training data loader."""
    ids, positions = (
        get_bytes_and_offsets(batch[name])[0] for name in ("input_ids", "position_ids")
    )
    id_type = "<u2" if len(ids) == len(positions) else "<u4"
    return ids.view(id_type).reshape(-1, length), positions.view(
        _POSITION_TYPE
    ).reshape(-1, length)


class _DocumentPool(NamedTuple):
    """A group of tokenized documents with their token ids concatenated."""

    doc_ids: np.ndarray
    n_tokens: np.ndarray
    ids: np.ndarray


def _iter_pools(
    batches: Batches, tokenizer: BytePairTokenizer, pool_tokens: int
) -> Iterator[_DocumentPool]:
    encode, buffer = tokenizer.encoder(), []
    for batch in slice_batches(batches, max_bytes=CHUNK_SLICE_BYTES):
        ids, offsets = encode(batch["text"])
        buffer.append(_DocumentPool(np.array(batch["doc_id"]), np.diff(offsets), ids))
        if sum(len(part.ids) for part in buffer) >= pool_tokens:
            yield _DocumentPool(*map(np.concatenate, zip(*buffer, strict=True)))
            buffer = []
    if buffer:
        yield _DocumentPool(*map(np.concatenate, zip(*buffer, strict=True)))


def _sequences(pool: _DocumentPool, length: int, pad_id: int) -> Batches:
    """Pack one document pool and yield its sequences in batches of bounded size."""
    doc_idx, segment_idx = expand_counts(-(-pool.n_tokens // length))
    doc_starts = segment_idx * length
    sizes = np.minimum(pool.n_tokens[doc_idx] - doc_starts, length)
    pool_starts = lengths_to_offsets(pool.n_tokens)[doc_idx] + doc_starts
    sequence_ids = best_fit_decreasing(sizes, length)
    order = np.argsort(sequence_ids, kind="stable")

    for start, end in pairwise(
        run_bounds(sequence_ids[order] * length // _TOKENS_PER_BATCH)
    ):
        segments = order[start:end]
        rows = sequence_ids[segments] - sequence_ids[segments[0]]
        ids = np.full((rows[-1] + 1, length), pad_id, pool.ids.dtype)
        positions = np.zeros(ids.shape, _POSITION_TYPE)
        cu_seqlens = [[0] for _ in ids]
        for row, offset, n_ids in np.stack(
            [rows, pool_starts[segments], sizes[segments]], axis=1
        ).tolist():
            span = slice(cu_seqlens[row][-1], cu_seqlens[row][-1] + n_ids)
            ids[row, span] = pool.ids[offset : offset + n_ids]
            positions[row, span] = np.arange(n_ids)
            cu_seqlens[row].append(span.stop)
        yield pa.record_batch(
            {
                "n_tokens": pa.array([bounds[-1] for bounds in cu_seqlens], pa.int32()),
                "input_ids": matrix_to_binary_array(ids),
                "position_ids": matrix_to_binary_array(positions),
                "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
                "doc_ids": group_into_lists(
                    rows, len(ids), pool.doc_ids[doc_idx[segments]]
                ),
                "doc_starts": group_into_lists(rows, len(ids), doc_starts[segments]),
            }
        )
