"""The soft-voting classifier: scaler, ensemble members and class names."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.missing import require_columns
from trendloom.ml.labels import LabelCodes
from trendloom.ml.members import Logistic, Member, CachedTreePredictor
from trendloom.ml.scaler import Scaler
from trendloom.operators.arrays import from_matrix, to_matrix

MEMBERS = ("boosted", "forest", "logistic")


@dataclass(frozen=True)
class VotingModel:
    """Predicts the class with the highest unweighted mean probability across members.

    If training used feature selection, ``full_scaler`` also has statistics for dropped features.
    """

    name: str
    scaler: Scaler
    classes: LabelCodes
    members: Mapping[str, Member]
    full_scaler: Scaler | None = None

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the model's unscaled input columns."""
        return self.scaler.features

    def score(self, df: DataFrame) -> DataFrame:
        """Score ``df`` without a shuffle. Raises an error if a feature column is missing.

        Adds ``p_<member>`` and their mean ``probabilities``, all indexed by class code, and the
        prediction as ``predicted_id``, ``predicted`` and ``probability``.
        """
        require_columns(df, self.features, f"the input of model '{self.name}'")
        features = self.scaler.scaled(df)
        prob_cols = {
            f"p_{name}": predict_member_probabilities(member, features)
            for name, member in self.members.items()
        }
        return (
            df.withColumns(prob_cols)
            .withColumn(
                "probabilities",
                average_probabilities(list(prob_cols), len(self.classes)),
            )
            .withColumn("predicted_id", argmax_class("probabilities"))
            .withColumn("predicted", self.classes.decode(F.col("predicted_id")))
            .withColumn("probability", F.array_max("probabilities"))
        )


def predict_member_probabilities(
    member: Member, features: Sequence[Column | str]
) -> Column:
    """Predict one member's class probabilities from scaled feature columns."""
    n_features = len(features)
    predictor = (
        member
        if isinstance(member, Logistic)
        else CachedTreePredictor(member, n_features)
    )

    @F.arrow_udf("array<double>")
    def probabilities(vectors: pa.Array) -> pa.Array:
        return from_matrix(predictor.probabilities(to_matrix(vectors, n_features)))

    return probabilities(F.array(*features))


def average_probabilities(prob_cols: Sequence[str], n_classes: int) -> Column:
    """Return the element-wise mean of the probability array columns."""
    totals = (
        reduce(add, (F.col(name)[code] for name in prob_cols))
        for code in range(n_classes)
    )
    return F.array(*(total / len(prob_cols) for total in totals))


def argmax_class(probabilities: Column | str) -> Column:
    """Return the code of the most probable class, breaking ties by lowest code."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")
