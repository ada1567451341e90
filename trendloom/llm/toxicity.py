"""Sentence-level toxicity detection from document labels using multiple-instance learning.

A logistic model over word, prefix and suffix features gives each sentence's toxicity probability.
A document is toxic if any of its sentences is (noisy-OR; Viola et al. 2005). The model is trained
through this rule on document labels alone, and can then identify the offending sentences.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.batches import (
    Batches,
    Words,
    get_bytes_and_offsets,
    run_starts,
    slice_batches,
)
from trendloom.llm.noisy_or import Bags, NoisyOrModel, fit_noisy_or
from trendloom.llm.samples import hash_sample
from trendloom.llm.text import drop_null_ids, select_texts, sanitized_text
from trendloom.operators.arrays import group_into_lists
from trendloom.scratch import materialize

_IN_WORD = np.array([bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256)])
_ENDS_SENTENCE = np.array([byte in b".!?\n" for byte in range(256)])

# Non-ASCII punctuation, trimmed from words so it does not mask their prefixes and suffixes.
_TYPOGRAPHIC_MARKS = "‘’‚“”„«»‹›…–—¿¡"

# Lengths, in characters, of the prefixes and suffixes used as features alongside the whole word.
_PREFIX_LENGTHS = range(3, 9)
_SUFFIX_LENGTHS = range(3, 6)

# Minimum toxicity odds ratio in the sample for a feature to be considered.
_MIN_ODDS_RATIO = 3

_COUNT_COLUMNS = ["feature", "toxic", "clean"]
_SCORES_SCHEMA = """
    doc_id bigint, score double,
    offending array<struct<start: bigint, end: bigint, probability: double, sentence: string>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """Features that indicate toxicity (``<word>``, ``<prefix``, ``suffix>``) and their weights."""

    features: tuple[str, ...]
    noisy_or: NoisyOrModel

    def score(self, documents: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, toxicity probability ``score`` and ``offending`` sentences.

        Sentences that reach ``min_probability`` are listed with their UTF-8 byte ranges. If only
        the document as a whole reaches it, its highest-scoring sentences are listed. Sentences end
        at ``.``, ``!``, ``?`` and line feeds. Null or empty text gets only the model's small leak
        probability. Duplicate rows are preserved. No shuffle is required.
        """

        def score_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                sentences, probs, scores = self._chances(batch["text"])
                max_probs = np.zeros(len(batch))
                np.maximum.at(max_probs, sentences.owner, probs)
                thresholds = np.where(
                    scores >= min_probability, np.minimum(max_probs, min_probability), 2
                )
                flagged_indices = np.flatnonzero(
                    (probs >= thresholds[sentences.owner]) & (probs > 0)
                )
                spans = sentences.describe(flagged_indices, probs[flagged_indices])
                offending = group_into_lists(
                    sentences.owner[flagged_indices], len(batch), spans
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": scores, "offending": offending}
                )

        return select_texts(documents).mapInArrow(score_batches, _SCORES_SCHEMA)

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep documents that score below ``threshold``, without a shuffle."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate([self._chances(batch["text"])[2] for batch in batches])
            )

        return drop_null_ids(documents).filter(toxicity(sanitized_text()) < threshold)

    def _chances(self, texts: pa.Array) -> tuple["_Sentences", np.ndarray, np.ndarray]:
        sentences = _Sentences(texts)
        return sentences, *self.noisy_or.chances(sentences.bags(self.features))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_features: int = 4096,
) -> ToxicityModel:
    """Fit the model on ``labels``, which has columns ``doc_id`` and ``toxic`` (0 or 1).

    Training uses at most ``max_documents`` labelled documents, sampled by id hash. Spark selects
    the ``max_features`` features most associated with toxicity and matches them in the sample; only
    the matches are collected to the driver. Null labels and labels without a document are ignored,
    and conflicting labels resolve to toxic. Without toxic examples, nothing is classified as toxic.
    """
    texts = select_texts(documents)
    valid_labels = labels.filter(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    valid_labels = materialize(
        valid_labels.join(texts, "doc_id", "left_semi"), "known-labels"
    )
    sampled_labels = hash_sample(
        valid_labels, "doc_id", max_documents, valid_labels.count()
    )
    sample_df = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id"), "labelled-sample"
    )
    features = _select_features(sample_df, max_features)

    def match_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            columns = _Sentences(batch["text"]).bags(features).to_columns()
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "toxic": batch["toxic"], **columns}
            )

    matches = sample_df.mapInArrow(
        match_features, f"doc_id bigint, toxic boolean, {Bags.COLUMNS}"
    )
    matches = matches.toArrow().sort_by("doc_id")
    model = fit_noisy_or(
        Bags.from_columns(matches), matches["toxic"].to_numpy(), len(features)
    )
    nonzero_indices = np.flatnonzero(model.weights)
    return ToxicityModel(
        tuple(features[i] for i in nonzero_indices),
        model._replace(weights=model.weights[nonzero_indices]),
    )


class _Sentences:
    """Sentence boundaries for a text column, plus the features of its distinct words."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self._bounds = get_bytes_and_offsets(texts)
        words = Words.find(texts, _IN_WORD)
        self.text_of_word = words.owners()
        n_terminators_before = np.searchsorted(
            np.flatnonzero(_ENDS_SENTENCE[self._data]), words.starts
        )
        is_first_word = run_starts(self.text_of_word, n_terminators_before)
        self._sentence_of_word = np.cumsum(is_first_word) - 1
        self._starts = words.starts[is_first_word]
        self._ends = (words.starts + np.diff(words.offsets))[np.roll(is_first_word, -1)]
        self.owner = self.text_of_word[is_first_word]

        encoded = words.strings().dictionary_encode()
        self.word_codes = encoded.indices.to_numpy()
        self.n_codes = len(encoded.dictionary)
        normalized = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _TYPOGRAPHIC_MARKS)
        self._marked = pc.binary_join_element_wise("<", normalized, ">", "")

    def word_features(self) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield the dictionary codes of eligible words and their features, per feature type."""
        word_lengths = pc.utf8_length(self._marked).to_numpy() - 2
        yield np.arange(self.n_codes), self._marked
        affix_slices = [(n, 0, n + 1) for n in _PREFIX_LENGTHS] + [
            (n, -n - 1, None) for n in _SUFFIX_LENGTHS
        ]
        for length, start, stop in affix_slices:
            codes = np.flatnonzero(word_lengths >= length)
            yield codes, pc.utf8_slice_codeunits(self._marked.take(codes), start, stop)

    def bags(self, features: tuple[str, ...]) -> Bags:
        """Return the features present in each sentence. Repeats within a sentence count once."""
        vocabulary = pa.array(features, pa.string())
        ids_by_type = []
        for codes, extracted in self.word_features():
            ids_by_type.append(np.full(self.n_codes, -1))
            ids_by_type[-1][codes] = pc.index_in(extracted, vocabulary).fill_null(-1)
        ids_by_code = np.stack(ids_by_type, axis=1)
        word_indices = np.flatnonzero((ids_by_code >= 0).any(axis=1)[self.word_codes])
        ids_by_word = ids_by_code[self.word_codes[word_indices]]
        matches = (
            self._sentence_of_word[word_indices, None] * len(features) + ids_by_word
        )[ids_by_word >= 0]
        n_sentences = np.bincount(self.owner, minlength=len(self._bounds) - 1)
        return Bags(n_sentences, *np.divmod(np.unique(matches), len(features)))

    def describe(self, indices: np.ndarray, probs: np.ndarray) -> pa.StructArray:
        """Return each selected sentence's document-relative byte range, probability and text."""
        starts = self._starts[indices]
        ends = self._ends[indices]
        sentences = [
            self._data[a:b].tobytes().decode()
            for a, b in zip(starts, ends, strict=True)
        ]
        doc_offsets = self._bounds[self.owner[indices]]
        fields = [
            starts - doc_offsets,
            ends - doc_offsets,
            probs,
            pa.array(sentences, pa.string()),
        ]
        return pa.StructArray.from_arrays(
            fields, ["start", "end", "probability", "sentence"]
        )


def _select_features(sample_df: DataFrame, max_features: int) -> tuple[str, ...]:
    """Select the features most significantly overrepresented in toxic documents, by G-test.

    Each word counts once per document, so a single repetitive text cannot skew the result.
    """

    def count_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sentences = _Sentences(batch["text"])
            doc_word_keys = np.sort(
                sentences.text_of_word * sentences.n_codes + sentences.word_codes
            )
            doc_indices, word_codes = np.divmod(
                doc_word_keys[run_starts(doc_word_keys)], sentences.n_codes
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
            toxic_counts = np.bincount(
                word_codes[is_toxic], minlength=sentences.n_codes
            )
            clean_counts = np.bincount(
                word_codes[~is_toxic], minlength=sentences.n_codes
            )
            for codes, features in sentences.word_features():
                feature_counts = pa.table(
                    [features, toxic_counts[codes], clean_counts[codes]], _COUNT_COLUMNS
                )
                by_feature = feature_counts.group_by("feature", use_threads=False)
                partial_sums = by_feature.aggregate(
                    [("toxic", "sum"), ("clean", "sum")]
                )
                yield from partial_sums.rename_columns(_COUNT_COLUMNS).to_batches()

    counts = sample_df.mapInArrow(
        count_features, "feature string, toxic bigint, clean bigint"
    )
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    counts = materialize(counts.groupBy("feature").agg(*sum_exprs), "feature-counts")
    total_toxic, total_clean = (
        1 + (total or 0) for total in counts.agg(*sum_exprs).first()
    )

    toxic, clean = F.col("toxic"), F.col("clean")

    def g_test_term(observed: Column, total: int) -> Column:
        expected = (toxic + clean) * (total / (total_toxic + total_clean))
        return F.coalesce(observed * F.log(observed / expected), F.lit(0.0))

    candidates = counts.filter(
        (toxic > 1) & (toxic / total_toxic >= _MIN_ODDS_RATIO * clean / total_clean)
    )
    g_score = g_test_term(toxic, total_toxic) + g_test_term(clean, total_clean)
    return tuple(
        row.feature
        for row in candidates.orderBy(-g_score, "feature").take(max_features)
    )
