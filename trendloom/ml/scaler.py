"""Feature standardisation using the mean and population standard deviation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from trendloom.functions.missing import require_columns
from trendloom.functions.sums import stable_sum
from trendloom.operators.frames import create_literal_frame

_STATISTICS_SCHEMA = (
    "feature string, n_rows bigint, mean_value double, scale_value double"
)
# At or below this ratio of variance to mean square, cancellation loses too much precision.
_CANCELLATION_THRESHOLD = 1e-4


@dataclass(frozen=True)
class Scaler:
    """A standard scaler that stores the mean and scale of each feature."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit a scaler to the given feature columns of ``df``."""
        return cls.from_statistics(compute_feature_statistics(df, features), features)

    @classmethod
    def from_statistics(
        cls, statistics: DataFrame, features: Sequence[str]
    ) -> "Scaler":
        """Load ``compute_feature_statistics`` output. Features with no values are left unscaled."""
        stats_by_feature = {
            row.feature: (row.mean_value, row.scale_value)
            for row in statistics.collect()
        }
        means, scales = zip(
            *(stats_by_feature.get(name, (0.0, 1.0)) for name in features), strict=True
        )
        return cls(tuple(features), means, scales)

    @property
    def scaled_names(self) -> list[str]:
        return [f"{name}_scaled" for name in self.features]

    def only(self, features: Sequence[str]) -> "Scaler":
        """Return a scaler restricted to the given features."""
        indices = [self.features.index(name) for name in features]
        means, scales = (
            tuple(values[i] for i in indices) for values in (self.means, self.scales)
        )
        return Scaler(tuple(features), means, scales)

    def scaled(self, df: DataFrame) -> list[Column]:
        """Return the standardised feature columns. ``df`` must contain every feature."""
        require_columns(df, self.features, "the input to be scaled")
        statistics = zip(self.features, self.means, self.scales, strict=True)
        return [(F.col(name) - mean) / scale for name, mean, scale in statistics]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``<feature>_scaled`` column for every feature."""
        return df.withColumns(
            dict(zip(self.scaled_names, self.scaled(df), strict=True))
        )


def compute_feature_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean and scale of each feature in a single pass.

    Features with no values are omitted, and constant features get a scale of 1.

    MLlib's scaler uses the sample standard deviation instead. Its floating-point rounding also
    depends on partitioning, which would reorder equidistant neighbours between runs.
    """

    def aggregate_moments(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.count(value).alias("n_rows"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            stable_sum(value).alias("total"),
            stable_sum(value * value).alias("squares"),
            F.var_pop(value).alias("variance"),
        )

    feature_moments = zip(
        features, df.agg(*map(aggregate_moments, features)).first(), strict=True
    )
    statistics = [
        (name, row.n_rows, *_compute_mean_and_scale(row))
        for name, row in feature_moments
        if row.n_rows
    ]
    return create_literal_frame(df.sparkSession, statistics, _STATISTICS_SCHEMA)


def _compute_mean_and_scale(moments: Row) -> tuple[float, float]:
    if moments.low == moments.high:
        return moments.low, 1.0
    mean = moments.total / moments.n_rows
    mean_square = moments.squares / moments.n_rows
    variance = mean_square - mean * mean
    if not variance > _CANCELLATION_THRESHOLD * mean_square:
        variance = moments.variance
    return mean, math.sqrt(variance) or 1.0
