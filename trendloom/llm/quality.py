"""Judging the quality of documents by weak supervision, with built-in functions.

Simple rules vote on each text or abstain. No single rule decides: a label model learns their
accuracies from the corpus, without labels, and turns the votes into a probability.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from trendloom.llm.text import SPACE, once, strip_space, select_texts, words
from trendloom.scratch import materialize

_WINDOW_WORDS = 3


class QualityRule(NamedTuple):
    """Votes good if a measure lies in the ``usual`` range, and bad outside the ``tolerated`` one.

    ``measure`` is a SQL expression over the columns of ``text_signals``. The rule abstains between
    the two ranges, and where the measure is null.
    """

    name: str
    measure: str
    usual: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        """The rule's vote on each row."""
        value = F.expr(self.measure)
        objects = ~value.between(*self.tolerated)
        return (
            F.when(value.between(*self.usual), GOOD)
            .when(objects, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", (0, 0.05), (0, 0.2)),
    QualityRule(
        "non_letters", "try_divide(n_non_letters, word_chars)", (0, 0.1), (0, 0.25)
    ),
    QualityRule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        (0, 0.1),
        (0, 0.25),
    ),
    QualityRule(
        "capitals",
        "try_divide(n_capitals, word_chars - n_non_letters)",
        (0, 0.15),
        (0, 0.5),
    ),
    QualityRule(
        "punctuation_runs",
        "try_divide(n_punctuation_runs, n_words)",
        (0, 0.05),
        (0, 0.3),
    ),
    QualityRule("word_length", "try_divide(word_chars, n_words)", (3, 10), (2, 14)),
    QualityRule(
        "sentence_length", "n_words / greatest(n_sentences, 1)", (4, 50), (2, 150)
    ),
    QualityRule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        (0.75, 1),
        (0.6, 1),
    ),
    QualityRule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.2), (0, 0.5)
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.5)
    ),
)


class QualityResult(NamedTuple):
    """The verdict on each document, and the model of the rules that gave it."""

    verdicts: DataFrame
    model: LabelModel


def score_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> QualityResult:
    """Per row, the ``text_signals`` and ``votes``, ``probability``, ``base_failed`` and ``kept``.

    A text fails the base, and is never kept, with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them in repeated phrases; null and empty texts therefore fail. Any
    other text is kept if it is good with at least ``min_probability``. The model is fitted to the
    votes on all documents. Repeated rows each count and each come back.
    """
    signals = materialize(text_signals(documents), "text-signals")
    voted = signals.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    model = fit_label_model(voted, F.col("votes"), len(rules))

    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    judged = voted.withColumns(
        {"probability": model.probability(F.col("votes")), "base_failed": failed}
    )
    kept = ~F.col("base_failed") & (F.col("probability") >= min_probability)
    return QualityResult(judged.withColumn("kept", kept), model)


def text_signals(documents: DataFrame) -> DataFrame:
    """Per row, ``doc_id`` and the counts that rules can use. Nothing is shuffled.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines with a word, and
    ``n_dup_lines`` those of them that equal an earlier one. ``n_repeat_words`` counts the words in
    any window of three words that occurs more than once.
    """
    text = F.col("text")
    all_words = F.col("words")
    lines = F.col("lines")
    parts = select_texts(documents).withColumns(
        {
            "words": words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: strip_space(line) != ""
            ),
        }
    )

    def matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    signals = {
        "n_words": F.size(all_words),
        "word_chars": F.length(F.concat_ws("", all_words)),
        "n_distinct_words": F.size(F.array_distinct(all_words)),
        "n_repeat_words": _count_repeat_words(all_words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_symbols": matches(r"[#*$%&|<>]"),
        "n_non_letters": matches(rf"[^a-z{SPACE}\p{{L}}\p{{M}}]"),
        "n_capitals": matches(r"\p{Lu}"),
        "n_letterless_words": matches(
            rf"(?:^|[{SPACE}])[^{SPACE}\p{{L}}]++(?![^{SPACE}])"
        ),
        "n_punctuation_runs": matches(r"\p{Punct}\p{Punct}++"),
        "n_sentences": matches(rf"[.!?](?![^{SPACE}])"),
    }
    return parts.select(
        "doc_id", *(n.cast("bigint").alias(name) for name, n in signals.items())
    )


def _count_repeat_words(all_words: Column) -> Column:
    """Sorting numbers is fast, so hashes name the suspects and only those are compared as words."""

    def window(start: Column) -> list[Column]:
        return [F.get(all_words, start + place) for place in range(_WINDOW_WORDS)]

    def hash_then_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), 31).bitwiseOR(start)

    def words_then_start(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def positions(found: Column) -> Column:
        return F.sequence(found["start"], found["start"] + _WINDOW_WORDS - 1)

    starts = F.sequence(F.lit(0), F.size(all_words) - _WINDOW_WORDS)
    suspects = _items_with_duplicate_keys(
        F.transform(starts, hash_then_start), lambda n: F.shiftright(n, 31)
    )
    repeated = _items_with_duplicate_keys(
        F.transform(suspects, words_then_start), lambda found: found["words"]
    )
    covered = F.array_distinct(F.flatten(F.transform(repeated, positions)))
    return F.when(F.size(all_words) > _WINDOW_WORDS, F.size(covered)).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """The items whose ``key`` another item has too, given that items sort by their key."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, place: (key(item) == key(F.get(ordered, place - 1)))
            | (key(item) == key(F.get(ordered, place + 1))),
        )

    return once(F.sort_array(items), beside_an_equal)
