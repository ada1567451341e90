"""Language-model scoring with prediction by partial matching (Cleary and Witten 1984; Moffat 1990).

The model is a trie of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from each longer one. Escape probabilities use method C: a context with
``total`` occurrences of ``distinct`` bytes escapes with odds ``distinct`` to ``total``. After an
escape, the bytes that the longer context could have encoded are excluded from the shorter one.

The trie is a Spark table, so it scales with the corpus. A byte sequence is packed into an integer
as a leading 1 bit followed by those bytes. An n-gram is a byte together with its longest context.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.llm.batches import (
    Batches,
    sliding_uint64,
    get_bytes_and_offsets,
    slice_batches,
)
from trendloom.llm.counts import count_keys, most_frequent
from trendloom.llm.text import select_texts
from trendloom.operators.arrays import group_into_lists
from trendloom.operators.skew import salted_join
from trendloom.scratch import materialize
from trendloom.session import share

MAX_ORDER = 6

_ALPHABET_SIZE = 256

# UTF-8 never uses this byte. It pads the context before a text and marks the end of the text.
_BOUNDARY_BYTE = 0xFF

# In out-of-distribution text every byte needs the keys of a full trie path, so scoring processes
# this many bytes at a time, even within a single text.
_SEGMENT_BYTES = 128 << 10


@dataclass(frozen=True)
class PpmModel:
    """A pretrained PPM model with contexts of up to ``order`` bytes.

    ``trie`` has one row per observed (context, next byte) pair, with the packed sequence as
    ``key``, and one row per context, keyed by its negated packed sequence. Each row has a count
    ``n`` and an additive ``term``. A byte's log10 probability is the uniform log10 probability plus
    the terms of all rows on its path, so the terms can be looked up independently and in any
    order. Write the table to save the model.
    """

    trie: DataFrame
    order: int

    def score(self, documents: DataFrame, max_shared_rows: int = 2**20) -> DataFrame:
        """Return the log10 probability ``score`` and ``bits_per_byte`` for each ``doc_id``.

        ASCII letters are lowercased, and the end of the text is encoded as an extra byte, so empty
        texts also get a score. The trie's ``max_shared_rows`` most frequent rows are broadcast and
        the rest are joined, so this limit affects the query plan but never the result. Rows with
        the same id are averaged into one row.
        """
        frequent_rows = (
            most_frequent(self.trie, max_shared_rows).select("key", "term").toArrow()
        )
        broadcast_trie = share(
            documents.sparkSession, _PrunedTrie(frequent_rows, self.order)
        )

        def score_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches, max_bytes=4 * _SEGMENT_BYTES):
                yield from broadcast_trie.value.score(batch)

        schema = "doc_id bigint, n_bytes bigint, term double, rest array<bigint>"
        partial_df = materialize(
            select_texts(documents).mapInArrow(score_batches, schema), "frequent-grams"
        )
        rare_df = partial_df.select("doc_id", F.explode("rest").alias("key"))
        rare_df = salted_join(rare_df, self.trie, ["key"], ["doc_id"]).select(
            "doc_id", "term"
        )

        terms_df = partial_df.drop("rest").unionByName(
            rare_df, allowMissingColumns=True
        )
        return terms_df.groupBy("doc_id").agg(
            (F.sum("term") / F.count("n_bytes")).alias("score"),
            (-F.sum("term") / math.log10(2) / F.sum("n_bytes")).alias("bits_per_byte"),
        )


def fit_ppm(documents: DataFrame, order: int = 5) -> PpmModel:
    """Fit a PPM model on every byte of every document, without pruning the trie.

    Duplicate rows are counted each time they occur. An empty corpus gives a uniform model.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    ngram_counts = count_keys(
        select_texts(documents),
        lambda texts: _extract_ngrams(texts, order)[0],
        "bigint",
    )

    def build_edge(context_length: int) -> Column:
        key, backoff_key = (
            _last_bytes(F.col("key"), n_bytes)
            for n_bytes in (context_length + 1, context_length)
        )
        return F.struct(key.alias("key"), backoff_key.alias("shorter"))

    edges = ngram_counts.select(
        "n", F.inline(F.array(*map(build_edge, range(order + 1))))
    )
    edges = edges.groupBy("key", "shorter").agg(F.sum("n").alias("n"))
    edges = edges.withColumn("context", F.shiftright("key", 8))
    mass = F.sum(F.col("n") + 1).over(Window.partitionBy("context"))
    edges = materialize(edges.withColumn("mass", mass), "edges")
    return PpmModel(materialize(_terms(edges), "trie"), order)


def _terms(edges: DataFrame) -> DataFrame:
    """Compute each trie row's log10 probability adjustment relative to the next shorter context.

    A context's term is its log escape probability, corrected for exclusion: every byte that follows
    it also follows the shorter context, so exactly its own bytes are excluded there. An observed
    byte's term cancels the escape term and replaces the backoff probability with its own. The empty
    context backs off to a uniform distribution in which every byte has a count of one.
    """
    backoff_edges = edges.select("key", "n", "mass").toDF(
        "shorter", "n_below", "mass_below"
    )
    edges = edges.join(backoff_edges, "shorter", "left").fillna(
        {"n_below": 1, "mass_below": _ALPHABET_SIZE}
    )
    context_window = Window.partitionBy("context")
    mass = F.col("mass")
    backoff_mass = F.col("mass_below")

    n_distinct = F.count("*").over(context_window)
    exclusion_factor = backoff_mass / F.greatest(
        backoff_mass - F.sum("n_below").over(context_window), F.lit(1)
    )
    escape_term = F.log10(n_distinct / mass * exclusion_factor)
    byte_term = (
        F.log10(F.col("n") / mass)
        - F.log10(F.col("n_below") / backoff_mass)
        - escape_term
    )

    def build_row(key: Column, count: Column, term: Column) -> Column:
        return F.struct(key.alias("key"), count.alias("n"), term.alias("term"))

    byte_row = build_row(F.col("key"), F.col("n"), byte_term)
    context_row = build_row(-F.col("context"), mass - n_distinct, escape_term)
    is_first = F.col("key") == F.min("key").over(context_window)
    rows = F.when(is_first, F.array(context_row, byte_row)).otherwise(F.array(byte_row))
    return edges.select(rows.alias("rows")).select(F.inline("rows"))


class _PrunedTrie:
    """The most frequent rows of a trie. Each row's full path from the root is also included."""

    def __init__(self, rows: pa.Table, order: int) -> None:
        self._order = order
        self._keys = pd.Index(rows["key"].to_numpy())
        # Both arrays end with a sentinel zero, so missing keys (index -1) contribute nothing.
        self._terms = np.append(rows["term"].to_numpy(), 0.0)
        self._path_sums = np.zeros_like(self._terms)
        ngram_indices = np.flatnonzero(self._keys >= _lead_bit(order + 1))
        for keys in _path(self._keys.to_numpy()[ngram_indices], order):
            self._path_sums[ngram_indices] += self._terms[self._keys.get_indexer(keys)]

    def score(self, rows: pa.RecordBatch) -> Batches:
        """Yield the sum of matched terms and the unmatched keys (``rest``) for each text segment.

        ``n_bytes`` is non-null only for a text's first segment, so counting it counts the texts.
        """
        ngrams, offsets = _extract_ngrams(rows["text"], self._order)
        for start in range(0, len(ngrams), _SEGMENT_BYTES):
            segment = ngrams[start : start + _SEGMENT_BYTES]
            segment_offsets = np.clip(offsets - start, 0, len(segment))
            doc_indices = np.flatnonzero(np.diff(segment_offsets))
            term_sums, unmatched_keys = self._look_up(
                segment, np.append(segment_offsets[doc_indices], len(segment))
            )
            doc_ids = rows["doc_id"].take(doc_indices)
            n_bytes = pa.array(
                np.diff(offsets)[doc_indices], mask=offsets[doc_indices] < start
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_bytes": n_bytes,
                    "term": term_sums,
                    "rest": unmatched_keys,
                }
            )

    def _look_up(
        self, ngrams: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the sum of matched terms and the unmatched keys for each offset range."""
        key_indices = self._keys.get_indexer(ngrams)
        terms = self._path_sums[key_indices]
        rare_indices = np.flatnonzero(key_indices < 0)

        keys = np.column_stack(list(_path(ngrams[rare_indices], self._order)))
        key_indices = self._keys.get_indexer(keys.ravel()).reshape(keys.shape)
        terms[rare_indices] = self._terms[key_indices].sum(axis=1)
        doc_indices = (
            np.searchsorted(
                offsets, rare_indices[np.nonzero(key_indices < 0)[0]], "right"
            )
            - 1
        )
        term_sums = np.add.reduceat(terms, offsets[:-1]) - np.diff(
            offsets
        ) * math.log10(_ALPHABET_SIZE)
        return term_sums, group_into_lists(
            doc_indices, len(term_sums), keys[key_indices < 0]
        )


def _path(ngrams: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the n-grams' context keys and (context, last byte) keys for each context length."""
    for context_length in range(order + 1):
        key = (ngrams & (_lead_bit(context_length + 1) - 1)) | _lead_bit(
            context_length + 1
        )
        yield from (-(key >> 8), key)


def _lead_bit(n_bytes: int) -> int:
    return 1 << 8 * n_bytes


def _last_bytes(sequence: Column, n_bytes: int) -> Column:
    return sequence.bitwiseAND(_lead_bit(n_bytes) - 1).bitwiseOR(_lead_bit(n_bytes))


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed n-gram per byte and end-of-text marker, and each text's n-gram offsets."""
    data, byte_offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    offsets = byte_offsets + np.arange(len(byte_offsets))
    data = np.insert(data, [0] * order + byte_offsets[1:].tolist(), _BOUNDARY_BYTE)
    ngrams = (sliding_uint64(data)[: offsets[-1]] >> 8 * (7 - order)).view(np.int64)
    ngrams |= _lead_bit(order + 1)
    # Overwrite context bytes that belong to the previous text with boundary bytes.
    for position in range(order):
        ngram_indices = offsets[:-1] + position
        ngrams[ngram_indices[ngram_indices < offsets[1:]]] |= _lead_bit(
            order + 1
        ) - _lead_bit(position + 1)
    return ngrams, offsets
