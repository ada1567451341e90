"""Byte-level BPE tokenization using the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from tokenizers import Tokenizer

from trendloom.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    slice_batches,
)
from trendloom.llm.chunks import CHUNK_SLICE_BYTES, ChunkTokenCache, framed, word_starts
from trendloom.llm.text import select_texts

# Concatenate chunks, since the per-call overhead exceeds the cost of tokenizing one word.
_CHUNKS_PER_CALL = 64

_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = np.array([chr(value) in _PUNCTUATION for value in range(256)])
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])


class BytePairTokenizer:
    """BPE tokenizer that appends the EOS token ``end_id`` to each document.

    The vocabulary file is read once and broadcast. Token ids exactly match the library's output
    for the full text without special tokens. This requires a plain byte-level vocabulary; others
    are rejected. ``id_type`` is the smaller of little-endian ``uint16`` and ``uint32`` that fits
    every id.
    """

    def __init__(
        self, spark: SparkSession, vocabulary_file: str | Path, end_id: int
    ) -> None:
        tokenizer_json = Path(vocabulary_file).read_text(encoding="utf-8")
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        unsupported_options = [
            config[step] for step in ("normalizer", "truncation", "padding")
        ]
        for token in config["added_tokens"]:
            boundary_chars = set(token["content"]) & {" ", *_PUNCTUATION}
            unsupported_options += [token["lstrip"], token["rstrip"], boundary_chars]
        if (
            not is_plain
            or pre_tokenizer["add_prefix_space"]
            or any(unsupported_options)
        ):
            raise ValueError(f"{vocabulary_file} is not a plain byte-level vocabulary")

        # In a byte-level vocabulary, each character of a token represents one byte.
        n_bytes = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        n_bytes |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        token_lengths = np.zeros(max(n_bytes) + 1, np.int32)
        token_lengths[list(n_bytes)] = list(n_bytes.values())
        self.end_id = end_id
        self.id_type = np.dtype(
            "<u2" if max(len(token_lengths) - 1, end_id) < 2**16 else "<u4"
        )
        self._vocabulary = spark.sparkContext.broadcast((tokenizer_json, token_lengths))

    def encoder(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Create a per-task function that encodes texts as flat token ids and per-text offsets."""
        tokenizer_json, token_lengths = self._vocabulary.value
        # Each task has one core, so disable the library's multithreading.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        cache = ChunkTokenCache(
            lambda chunks: _segment(tokenizer, token_lengths, chunks), cuts=_cuts
        )

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids = framed(cache.encode(texts), None, self.end_id)
            return ids.values.to_numpy().astype(
                self.id_type
            ), ids.offsets.to_numpy().astype(int)

        return encode

    def encode(
        self, documents: DataFrame, *passthrough_cols: Column | str
    ) -> DataFrame:
        """Tokenize each row into ``doc_id``, ``passthrough_cols``, ``n_tokens``, binary ``ids``."""

        def encode_partition(batches: Batches) -> Batches:
            encode = self.encoder()
            for batch in slice_batches(batches, max_bytes=CHUNK_SLICE_BYTES):
                ids, offsets = encode(batch["text"])
                batch = batch.append_column("n_tokens", pa.array(np.diff(offsets)))
                yield batch.append_column(
                    "ids", to_binary_array(ids, offsets)
                ).drop_columns("text")

        texts = select_texts(documents, *passthrough_cols)
        schema = texts.drop("text").schema.add("n_tokens", "long").add("ids", "binary")
        return texts.mapInArrow(encode_partition, schema)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Mark chunk boundaries at word starts and at punctuation that follows a letter.

    Punctuation never merges with the preceding letter, and splitting there yields fewer distinct
    chunks.
    """
    is_boundary = word_starts(data)
    punctuation_idx = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    is_boundary[punctuation_idx] = _IS_LETTER[data[punctuation_idx - 1]]
    return is_boundary


def _segment(
    tokenizer: Tokenizer, token_lengths: np.ndarray, chunks: pa.Array
) -> pa.ListArray:
    """Return each chunk's token ids. Chunks are concatenated only across valid chunk boundaries."""
    data, chunk_offsets = get_bytes_and_offsets(chunks)
    split_mask = ~_cuts(data)[chunk_offsets] | (
        np.arange(len(chunk_offsets)) % _CHUNKS_PER_CALL == 0
    )
    strings = (
        to_binary_array(data, chunk_offsets[split_mask]).view(pa.string()).to_pylist()
    )
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)
        for text in strings
    )
    ids = np.concatenate(
        [np.array(encoding.ids, np.int32) for (encoding,) in encodings]
    )
    token_offsets = np.searchsorted(
        lengths_to_offsets(token_lengths[ids]), chunk_offsets
    )
    return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)
