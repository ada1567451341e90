"""Chunk-level token caching, to avoid tokenizing the same word repeatedly.

A chunk is a word with its leading space. As long as no token spans a chunk boundary, a text's
token ids are the concatenation of its chunks' token ids.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from trendloom.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    get_bytes_and_offsets,
    lookup_row_indices,
)

# The lookup for each slice scans the entire cache, so larger slices amortize the cost.
CHUNK_SLICE_BYTES = 3 * SLICE_BYTES

CHUNK_IDS_SCHEMA = pa.schema({"key": pa.string(), "ids": pa.list_(pa.int32())})

# Maps bytes to a mask of valid chunk starts, with one entry per offset including the end.
BoundaryFinder = Callable[[np.ndarray], np.ndarray]

# Per-task cache size limit. Once it is reached, uncached chunks are tokenized once per slice.
_MAX_TABLE_BYTES = 48 << 20

# ASCII letters and digits, plus the UTF-8 lead bytes that cannot start a whitespace character.
_STARTS_WORD = np.array(
    [
        bytes([value]).isalnum() or 0xC3 <= value <= 0xE0 or value >= 0xE4
        for value in range(256)
    ]
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking single spaces that precede a word."""
    is_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    is_start[spaces] = (data[spaces - 1] > ord(" ")) & _STARTS_WORD[data[spaces + 1]]
    return is_start


def split_chunks(texts: pa.Array, cuts: BoundaryFinder = word_starts) -> pa.ListArray:
    """Split each text into chunks that concatenate back to the original text."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_start = cuts(data)
    # Do not split at a text's last byte: the word after it belongs to the next text.
    is_start[text_offsets[text_offsets > 0] - 1] = False
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start)
    chunks = to_binary_array(data, offsets).view(pa.string())
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, text_offsets).astype(np.int32), chunks
    )


def framed(ids: pa.ListArray, start_id: int | None, end_id: int | None) -> pa.ListArray:
    """Prepend ``start_id`` (BOS) and append ``end_id`` (EOS) to each id list, if provided."""
    values = ids.values.to_numpy()
    offsets = ids.offsets.to_numpy()
    for special_id, offset_slice in (
        (start_id, slice(None, -1)),
        (end_id, slice(1, None)),
    ):
        if special_id is not None:
            values = np.insert(values, offsets[offset_slice], special_id)
            offsets = offsets + np.arange(len(offsets), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values)


class ChunkTokenCache:
    """Cache of token ids by chunk, seeded with ``initial_entries``. Misses call ``tokenize``."""

    def __init__(
        self,
        tokenize: Callable[[pa.Array], pa.ListArray],
        initial_entries: pa.Table | None = None,
        cuts: BoundaryFinder = word_starts,
    ) -> None:
        self._segment, self._cuts = tokenize, cuts
        self._known = (
            CHUNK_IDS_SCHEMA.empty_table()
            if initial_entries is None
            else initial_entries.cast(CHUNK_IDS_SCHEMA)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text by looking up its chunks and concatenating their token ids in order."""
        chunks = split_chunks(texts, self._cuts)
        dict_encoded = chunks.values.dictionary_encode()
        token_ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(chunks.offsets), token_ids.values
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        table = self._known
        row_indices = lookup_row_indices(table["key"], distinct_chunks)
        if len(misses := np.flatnonzero(row_indices < 0)):
            row_indices[misses] = len(table) + np.arange(len(misses))
            uncached = distinct_chunks.take(misses)
            table = pa.concat_tables(
                [
                    table,
                    pa.table(
                        [uncached, self._segment(uncached)], schema=CHUNK_IDS_SCHEMA
                    ),
                ]
            )
            if table.nbytes <= _MAX_TABLE_BYTES:
                self._known = table
        return table["ids"].take(row_indices).combine_chunks()
