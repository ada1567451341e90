"""A unigram model with add-one smoothing, used as a baseline for stronger language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.batches import Batches, Words, lookup_row_indices, slice_batches
from trendloom.llm.counts import MAX_SHARED_KEY_BYTES, count_keys, most_frequent
from trendloom.llm.text import select_texts
from trendloom.operators.arrays import group_into_lists
from trendloom.operators.skew import salted_join
from trendloom.scratch import materialize

_PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_known bigint, log_counts double, rest array<string>"


@dataclass(frozen=True)
class UnigramModel:
    """Unigram counts. A text's tokens are its ASCII-lowercased words plus an end-of-text token."""

    word_counts: DataFrame
    n_ends: int
    n_tokens: int
    n_distinct: int

    def score(
        self, documents: DataFrame, max_broadcast_words: int = 2**19
    ) -> DataFrame:
        """Return ``n_tokens``, in-vocabulary count ``n_known`` and log10 ``score`` per ``doc_id``.

        The ``max_broadcast_words`` most frequent words are broadcast and the rest are joined, so
        the limit affects the query plan but not the results. Rows with the same id are averaged
        into one. An empty text has only the end-of-text token.
        """
        short_words = self.word_counts.filter(
            F.octet_length("key") <= MAX_SHARED_KEY_BYTES
        )
        frequent_words = most_frequent(short_words, max_broadcast_words).toArrow()
        lookup_bc = documents.sparkSession.sparkContext.broadcast(
            frequent_words.combine_chunks()
        )

        def score_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                yield _score_frequent_words(batch, lookup_bc.value)

        partial_scores = materialize(
            select_texts(documents).mapInArrow(score_batches, _PARTIAL_SCORES_SCHEMA),
            "frequent-words",
        )
        remaining_words = partial_scores.select(
            "doc_id", F.explode("rest").alias("key")
        )
        remaining_words = salted_join(
            remaining_words, self.word_counts, ["key"], ["doc_id"]
        ).select(
            "doc_id",
            F.lit(1).alias("n_known"),
            F.log10(F.col("n") + 1).alias("log_counts"),
        )

        n_copies = F.count("n_words")
        n_tokens = F.floor(F.avg("n_words")) + 1
        log_counts = F.sum("log_counts") / n_copies + float(np.log10(self.n_ends + 1))
        log_total = float(np.log10(self.n_tokens + self.n_distinct + 1))
        combined_df = partial_scores.drop("rest").unionByName(
            remaining_words, allowMissingColumns=True
        )
        return combined_df.groupBy("doc_id").agg(
            n_tokens.alias("n_tokens"),
            (F.floor(F.sum("n_known") / n_copies) + min(self.n_ends, 1)).alias(
                "n_known"
            ),
            (log_counts - n_tokens * log_total).alias("score"),
        )


def fit_unigrams(documents: DataFrame) -> UnigramModel:
    """Fit a unigram model by counting tokens in all documents, including duplicate rows."""
    texts = select_texts(documents)
    counts = count_keys(
        texts, lambda column: _lower_case_words(column).strings(), "string"
    )
    counts = materialize(counts, "word-counts")
    n_words, n_distinct = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    n_ends = texts.count()
    return UnigramModel(counts, n_ends, n_words + n_ends, n_distinct + min(n_ends, 1))


def _lower_case_words(texts: pa.Array) -> Words:
    return Words.find(pc.ascii_lower(texts))


def _score_frequent_words(
    batch: pa.RecordBatch, frequent_words: pa.Table
) -> pa.RecordBatch:
    """Return each text's partial sums over ``frequent_words`` and a list of its unmatched words."""
    words = _lower_case_words(batch["text"])
    tokens = words.strings()
    doc_indices = words.owners()
    encoded = tokens.dictionary_encode()
    lookup_indices = lookup_row_indices(frequent_words["key"], encoded.dictionary)
    counts = (
        frequent_words["n"]
        .take(pa.array(lookup_indices, mask=lookup_indices < 0))
        .fill_null(0)
        .to_numpy()
    )
    codes = encoded.indices.to_numpy()
    is_frequent = (counts > 0)[codes]
    log_counts = np.bincount(doc_indices, np.log10(counts + 1)[codes], len(batch))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.per_text,
            "n_known": np.bincount(doc_indices[is_frequent], minlength=len(batch)),
            "log_counts": log_counts.astype(float),
            "rest": group_into_lists(
                doc_indices[~is_frequent], len(batch), tokens.filter(~is_frequent)
            ),
        }
    )
