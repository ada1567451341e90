"""Multiple-instance logistic regression: labels only say if a bag contains a positive instance.

Probabilities are represented as hazards, ``-log(1 - p)``, which are additive under a noisy-OR. An
instance's hazard is measured relative to an instance with no features, so bag size alone never
makes a bag positive.
"""

from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendloom.llm.batches import lengths_to_offsets
from trendloom.operators.arrays import group_into_lists

_N_STEPS = 600
_LEARNING_RATE = 0.2

# L1 penalty, in log-likelihood per unit of weight. It drives most feature weights to zero.
_WEIGHT_PENALTY = 0.5

# The log odds of an instance with no features.
_BIAS = -8.0

# Mean and precision of the prior on the leak: the log odds that a bag without features is positive.
_PRIOR_LEAK = -8.0
_PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class Bags:
    """Bag ``sizes`` and an ordered (``instance``, ``feature``) entry for each feature occurrence.

    Instance indices are global across all bags.
    """

    COLUMNS: ClassVar = "size bigint, instances array<bigint>, features array<bigint>"

    sizes: np.ndarray
    instance: np.ndarray
    feature: np.ndarray

    @classmethod
    def from_columns(cls, table: pa.Table) -> "Bags":
        """Deserialise bags from a table of the columns produced by ``to_columns``."""
        sizes = table["size"].to_numpy()
        n_hits = pc.list_value_length(table["instances"]).to_numpy()
        local_idx, feature = (
            pc.list_flatten(table[n]).to_numpy() for n in ("instances", "features")
        )
        return cls(
            sizes,
            np.repeat(lengths_to_offsets(sizes)[:-1], n_hits) + local_idx,
            feature,
        )

    def to_columns(self) -> dict[str, pa.Array | np.ndarray]:
        """Serialise to columns with one row per bag and bag-local instance indices."""
        bag = self.bag_of(self.instance)
        return {
            "size": self.sizes,
            "instances": group_into_lists(
                bag,
                len(self.sizes),
                self.instance - lengths_to_offsets(self.sizes)[bag],
            ),
            "features": group_into_lists(bag, len(self.sizes), self.feature),
        }

    def bag_of(self, instance: np.ndarray) -> np.ndarray:
        """Return the bag index of each given instance."""
        return np.searchsorted(lengths_to_offsets(self.sizes), instance, "right") - 1


class NoisyOrModel(NamedTuple):
    """Per-feature ``weights`` and the bag-level ``leak``, both in log odds."""

    weights: np.ndarray
    leak: float

    def chances(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class probability of each instance and of each bag."""
        n_instances = bags.sizes.sum()
        hazards = _added_hazard(
            np.bincount(bags.instance, self.weights[bags.feature], n_instances)
        )
        bag_hazards = np.bincount(
            bags.bag_of(np.arange(n_instances)), hazards, len(bags.sizes)
        )
        return -np.expm1(-hazards), -np.expm1(-bag_hazards - _softplus(self.leak))


def fit_noisy_or(bags: Bags, is_positive: np.ndarray, n_features: int) -> NoisyOrModel:
    """Maximise the penalised likelihood of bag labels with Adam, keeping weights non-negative."""
    active, instance = np.unique(bags.instance, return_inverse=True)
    bag = bags.bag_of(active)

    def compute_gradient(weights: np.ndarray, leak: float) -> np.ndarray:
        weight_sums = np.bincount(instance, weights[bags.feature], len(active))
        hazard = np.bincount(
            bag, _added_hazard(weight_sums), len(bags.sizes)
        ) + _softplus(leak)
        bag_grad = np.where(is_positive, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        instance_grad = bag_grad[bag] * _sigmoid(_BIAS + weight_sums)
        weight_grad = np.bincount(bags.feature, instance_grad[instance], n_features)
        leak_grad = bag_grad.sum() * _sigmoid(leak) + _PRIOR_STRENGTH * (
            leak - _PRIOR_LEAK
        )
        return np.append(weight_grad + _WEIGHT_PENALTY, leak_grad)

    params = np.append(np.zeros(n_features), _PRIOR_LEAK)
    avg_grad = np.zeros_like(params)
    avg_sq_grad = np.zeros_like(params)
    for step in range(1, _N_STEPS + 1):
        grad = compute_gradient(params[:-1], params[-1])
        avg_grad += 0.1 * (grad - avg_grad)
        avg_sq_grad += 0.01 * (grad**2 - avg_sq_grad)
        direction = (
            avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.99**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - step / _N_STEPS) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return NoisyOrModel(params[:-1], float(params[-1]))


def _added_hazard(weight_sums: np.ndarray) -> np.ndarray:
    return _softplus(_BIAS + weight_sums) - _softplus(_BIAS)


def _softplus(log_odds: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0, log_odds)


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return -np.expm1(-_softplus(log_odds))
