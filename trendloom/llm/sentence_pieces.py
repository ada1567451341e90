"""SentencePiece encoding and decoding. Encoding uses a lookup table of distinct chunks."""

import re
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trendloom.llm.batches import Batches, lengths_to_offsets, slice_batches
from trendloom.llm.chunks import (
    CHUNK_IDS_SCHEMA,
    CHUNK_SLICE_BYTES,
    ChunkTokenCache,
    framed,
    split_chunks,
)
from trendloom.llm.counts import MAX_SHARED_KEY_BYTES, count_keys, most_frequent
from trendloom.llm.text import drop_null_ids, select_texts
from trendloom.scratch import materialize

# The character SentencePiece uses to represent a space.
_WORD_BOUNDARY_MARKER = "▁"


class SentencePieceTokenizer:
    """A SentencePiece tokenizer. The model is read once and broadcast, so executors need no file.

    A model is rejected unless it prepends a word boundary marker to each text and none of its
    pieces span a word boundary.
    """

    def __init__(self, spark: SparkSession, model_file: str | Path) -> None:
        model_bytes = Path(model_file).read_bytes()
        processor = SentencePieceProcessor(model_proto=model_bytes)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        if any(
            re.search(f"[^{_WORD_BOUNDARY_MARKER}]{_WORD_BOUNDARY_MARKER}", piece)
            for piece in pieces
        ):
            raise ValueError(f"{model_file} has pieces that cross white space")
        if not processor.normalize("a").startswith(_WORD_BOUNDARY_MARKER):
            raise ValueError(f"{model_file} does not mark the first word of a text")
        self.start_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self._model = spark.sparkContext.broadcast(model_bytes)

    def chunk_table(self, documents: DataFrame, max_chunks: int) -> DataFrame:
        """Tokenize each of the most frequent chunks once, returning ``key`` and token ``ids``."""
        model_bc = self._model

        def tokenize_chunks(batches: Batches) -> Batches:
            processor = SentencePieceProcessor(model_proto=model_bc.value)
            for batch in batches:
                yield batch.append_column("ids", _segment(processor, batch["key"]))

        counts = count_keys(
            _marked(documents), lambda texts: split_chunks(texts).values, "string"
        )
        counts = materialize(
            counts.filter(F.octet_length("key") <= MAX_SHARED_KEY_BYTES), "chunks"
        )
        frequent_chunks = most_frequent(counts, max_chunks)
        return frequent_chunks.select("key").mapInArrow(
            tokenize_chunks, "key string, ids array<int>"
        )

    def encode(
        self,
        documents: DataFrame,
        add_start: bool = False,
        add_end: bool = True,
        round_trip: bool = False,
        max_shared_chunks: int = 2**19,
    ) -> DataFrame:
        """Return each row's ``doc_id`` and token ``ids``, matching SentencePiece on the full text.

        Up to ``max_shared_chunks`` rows of the chunk table are broadcast and each task caches rarer
        chunks locally, so texts are never shuffled and the limit does not affect results.
        ``round_trip`` adds the ``decoded`` text in the same pass. Empty or null text yields only
        the requested BOS and EOS ids. Duplicate rows are preserved.
        """
        chunk_lookup = (
            self.chunk_table(documents, max_shared_chunks).toArrow().combine_chunks()
        )
        model_bc = self._model
        lookup_bc = documents.sparkSession.sparkContext.broadcast(chunk_lookup)
        start_id = self.start_id if add_start else None
        end_id = self.end_id if add_end else None

        def encode_batches(batches: Batches) -> Batches:
            processor = SentencePieceProcessor(model_proto=model_bc.value)
            cache = ChunkTokenCache(
                lambda chunks: _segment(processor, chunks), lookup_bc.value
            )
            for batch in slice_batches(batches, max_bytes=CHUNK_SLICE_BYTES):
                ids = framed(cache.encode(batch["text"]), start_id, end_id)
                decoded = {"decoded": _decode(processor, ids)} if round_trip else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": ids, **decoded}
                )

        schema = "doc_id bigint, ids array<int>" + (
            ", decoded string" if round_trip else ""
        )
        return _marked(documents).mapInArrow(encode_batches, schema)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the text ``decoded`` from ``ids``, skipping null ids."""
        model_bc = self._model

        def decode_batches(batches: Batches) -> Batches:
            processor = SentencePieceProcessor(model_proto=model_bc.value)
            for batch in batches:
                yield batch.set_column(1, "decoded", _decode(processor, batch["ids"]))

        ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
        valid_df = drop_null_ids(encoded_df).select(
            F.col("doc_id").cast("bigint"), ids.alias("ids")
        )
        return valid_df.mapInArrow(decode_batches, "doc_id bigint, decoded string")


def _marked(documents: DataFrame) -> DataFrame:
    """Replace word boundary markers with spaces and prepend a space to each non-empty text."""
    prefixed_text = F.concat(
        F.lit(" "), F.replace("text", F.lit(_WORD_BOUNDARY_MARKER), F.lit(" "))
    )
    return select_texts(documents).withColumn(
        "text", F.when(F.col("text") != "", prefixed_text).otherwise("")
    )


def _segment(processor: SentencePieceProcessor, chunks: pa.Array) -> pa.ListArray:
    # Strip each chunk's leading space, since the model prepends its own boundary marker.
    stripped_chunks = (
        pc.utf8_slice_codeunits(chunks, 1).to_numpy(zero_copy_only=False).tolist()
    )
    return pa.array(
        processor.encode(stripped_chunks, num_threads=1),
        CHUNK_IDS_SCHEMA.field("ids").type,
    )


def _decode(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.StringArray:
    values = ids.flatten().to_numpy()
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
    texts = [
        processor.decode(values[start:end].tolist()) for start, end in pairwise(offsets)
    ]
    return pa.array(texts, pa.string())
