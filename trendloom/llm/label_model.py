"""Label model that estimates rule accuracies from rule agreement alone (Dawid and Skene 1979).

Each rule votes ``GOOD`` or ``BAD``, or abstains. Votes are assumed conditionally independent given
a row's latent class, and abstentions carry no evidence. Each rule has two class-conditional
accuracies, one for good rows and one for bad rows, both excluding abstentions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Rows are aggregated into counts per vote pattern, giving at most 3**MAX_RULES patterns.
MAX_RULES = 12

# Priors, weighted by a pseudo-count of _PRIOR_ROWS: a rule rarely rejects a good row, but detects
# only one of the many kinds of bad row.
_PRIOR_ROWS = 10
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.3

_MAX_STEPS = 500
_TOLERANCE = 1e-9

# Pairs of (vote pattern, row count).
VotePatternCounts = Sequence[tuple[tuple[int, ...], float]]


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good rows and each rule's accuracy on good and bad rows."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        log_odds = F.lit(self._prior_log_odds())
        for rule, weight in enumerate(self._weights()):
            when_good = F.when(votes[rule] == GOOD, weight[GOOD])
            log_odds += when_good.when(votes[rule] == BAD, weight[BAD]).otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))

    def improved(self, pattern_counts: VotePatternCounts) -> "LabelModel":
        """Return the model after one expectation-maximisation step over the vote pattern counts."""
        weights = self._weights()
        good_counts = []
        bad_counts = []
        for votes, n_rows in pattern_counts:
            evidence = sum(
                weight[vote] for weight, vote in zip(weights, votes, strict=True)
            )
            posterior = 1 / (1 + math.exp(-self._prior_log_odds() - evidence))
            good_counts.append((votes, n_rows * posterior))
            bad_counts.append((votes, n_rows * (1 - posterior)))

        def accuracy(
            counts: VotePatternCounts, rule: int, label: int, prior: float
        ) -> float:
            n_correct = sum(n_rows for votes, n_rows in counts if votes[rule] == label)
            n_votes = sum(n_rows for votes, n_rows in counts if votes[rule] != ABSTAIN)
            return _smoothed_rate(n_correct, n_votes, prior)

        rules = range(len(weights))
        good_accuracy = [
            accuracy(good_counts, rule, GOOD, _PRIOR_ON_GOOD) for rule in rules
        ]
        # Constrain each rule to be no worse than chance, which also prevents label switching.
        bad_accuracy = [
            max(accuracy(bad_counts, rule, BAD, _PRIOR_ON_BAD), 1 - good_accuracy[rule])
            for rule in rules
        ]
        n_good, n_total = (
            sum(n_rows for _, n_rows in counts)
            for counts in (good_counts, pattern_counts)
        )
        good_share = _smoothed_rate(n_good, n_total, _PRIOR_GOOD_SHARE)
        return LabelModel(good_share, tuple(good_accuracy), tuple(bad_accuracy))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _weights(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio of good to bad, keyed by vote."""
        return [
            {
                GOOD: math.log(good_acc / (1 - bad_acc)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good_acc) / bad_acc),
            }
            for good_acc, bad_acc in zip(self.on_good, self.on_bad, strict=True)
        ]


def fit_label_model(df: DataFrame, votes: Column, n_rules: int) -> LabelModel:
    """Fit the model to the ``votes`` arrays in one pass over ``df``. Returns the prior if empty."""
    if not 1 <= n_rules <= MAX_RULES:
        raise ValueError(f"there must be between 1 and {MAX_RULES} rules")
    count_rows = df.groupBy(votes.alias("votes")).count().collect()
    pattern_counts = sorted((tuple(pattern), n_rows) for pattern, n_rows in count_rows)
    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
    )
    for _ in range(_MAX_STEPS):
        previous = model
        model = model.improved(pattern_counts)
        if (
            math.dist(previous.on_good + previous.on_bad, model.on_good + model.on_bad)
            < _TOLERANCE
        ):
            break
    return model


def _smoothed_rate(successes: float, trials: float, prior: float) -> float:
    return (successes + _PRIOR_ROWS * prior) / (trials + _PRIOR_ROWS)
