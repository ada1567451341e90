"""Training examples, materialised once and reused across training passes."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from threading import Lock

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.operators.frames import collect_bounded
from trendloom.scratch import materialize

# Maximum number of bin combinations across all features. More features means fewer bins each.
MAX_JOINT_BINS = 2**20

# Quantiles are approximated from a histogram on a fixed grid. Steps are about 1% of the value and
# become linear near zero. _GRID_SIZE steps cover the full range of doubles.
_GRID_UNIT = 1e-3
_GRID_STEP = 0.01
_GRID_SIZE = 150_000


@dataclass(frozen=True)
class BinnedExamples:
    """A sorted histogram with one ``count`` per ``label`` and combination of feature ``bins``.

    Trees cannot distinguish rows in the same bins, so these counts are sufficient for training.
    The size is bounded by the number of bins, regardless of row count. ``bins`` has one row per
    feature, and ``upper_edges`` holds each feature's inclusive upper bound per bin.
    """

    bins: np.ndarray
    label: np.ndarray
    count: np.ndarray
    upper_edges: tuple[np.ndarray, ...]
    n_classes: int

    @property
    def n_bins(self) -> int:
        """The maximum bin count of any feature."""
        return max(map(len, self.upper_edges))


@dataclass(frozen=True)
class Examples:
    """A training dataset of scaled ``features`` and an integer ``label_id``."""

    rows: DataFrame
    features: tuple[str, ...]
    n_classes: int
    n_rows: int
    _cells: dict[int, BinnedExamples] = field(
        default_factory=dict, init=False, repr=False
    )
    _lock: Lock = field(default_factory=Lock, init=False, repr=False)

    @classmethod
    def store(
        cls, df: DataFrame, features: Sequence[str], n_classes: int
    ) -> "Examples":
        """Materialise only the features and ``label_id`` to avoid recomputing them on each pass."""
        materialized_df = materialize(df.select(*features, "label_id"), "examples")
        n_rows = materialized_df.count()
        if not n_rows:
            raise ValueError("there are no rows to fit a model to")
        return cls(materialized_df, tuple(features), n_classes, n_rows)

    def cells(self, max_bins: int) -> BinnedExamples:
        """Return a histogram of all rows with at most ``max_bins`` bins per feature.

        The result is cached and shared by members fitted together. It is built from two integer
        count aggregations, so it does not depend on partitioning.
        """
        n_bins = min(max_bins, math.floor(MAX_JOINT_BINS ** (1 / len(self.features))))
        if n_bins < self.n_classes + 2:
            raise ValueError(
                f"{n_bins} bins per feature are too few for {self.n_classes} classes"
            )
        with self._lock:
            if n_bins not in self._cells:
                self._cells[n_bins] = self._count_cells(n_bins)
            return self._cells[n_bins]

    def _count_cells(self, n_bins: int) -> BinnedExamples:
        bin_cols = [f"{name}_bin" for name in self.features]
        upper_edges = self._edges(n_bins)
        # MLlib bins include their lower edge, whereas tree thresholds are inclusive upper bounds.
        splits = [[-np.inf, *np.nextafter(edges, np.inf)] for edges in upper_edges]
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=self.features, outputCols=bin_cols
        )
        group_keys = [*bin_cols, "label_id"]
        counts = bucketizer.transform(self.rows).groupBy(*group_keys).count()
        counts = collect_bounded(counts, self.n_classes * MAX_JOINT_BINS)
        columns = np.array(
            counts.sort_by([(name, "ascending") for name in group_keys]).columns,
            np.int64,
        )
        return BinnedExamples(columns[:-2], *columns[-2:], upper_edges, self.n_classes)

    def _edges(self, n_bins: int) -> tuple[np.ndarray, ...]:
        """Compute each feature's bin edges from its quantiles and per-class maxima.

        The maxima let a tree split exactly at a class boundary, as it could with unbinned features.
        """
        values = self.rows.select("label_id", F.posexplode(F.array(*self.features)))
        step = F.ceil(F.asinh(F.col("col") / _GRID_UNIT) / _GRID_STEP).alias("step")
        counts = values.groupBy("pos", "label_id", step).agg(
            F.count("*").alias("n_rows"), F.max("col").alias("greatest")
        )
        counts = collect_bounded(
            counts, len(self.features) * self.n_classes * _GRID_SIZE
        )
        ranks = np.linspace(0, self.n_rows, n_bins - self.n_classes + 1)[1:-1]

        def compute_edges(feature_counts: pd.DataFrame) -> np.ndarray:
            histogram = feature_counts.groupby("step").agg(
                {"n_rows": "sum", "greatest": "max"}
            )
            quantiles = histogram.greatest.iloc[
                histogram.n_rows.cumsum().searchsorted(ranks)
            ]
            return np.unique(
                [*quantiles, *feature_counts.groupby("label_id").greatest.max(), np.inf]
            )

        return tuple(
            compute_edges(feature_counts)
            for _, feature_counts in counts.to_pandas().groupby("pos")
        )
