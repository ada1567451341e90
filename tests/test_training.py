"""Tests for the training jobs and for named queries that involve sampling or model fitting."""

import logging
import math
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tests.support import run_sql, collect_sorted_tuples
from trendloom.market.answers import requested_signals
from trendloom.market.training_rows import training_rows
from trendloom.plans import (
    exploration,
    preparation,
    preparation_sql,
)
from trendloom.sources.tables import read_table, read_training_inputs

ID_COLUMNS = ["price_id", "security_id"]
SCALED_COLUMNS = [
    "ret_3m_scaled",
    "ret_6m_scaled",
    "ret_12m_scaled",
    "pe_scaled",
    "roe_scaled",
]


@pytest.fixture(scope="module")
def expected(small_market) -> pd.DataFrame:
    """Compute the expected labelled training rows with DuckDB, indexed by ID."""
    sql = f"""
        FROM ({preparation_sql.PREPARE_TRAINING_TABLE})
        JOIN (SELECT price_id, security_id, label, label_id
              FROM ({preparation_sql.LABEL_TRAINING_ROWS})) USING (price_id, security_id)"""
    return run_sql(sql, small_market).to_pandas().set_index(ID_COLUMNS).sort_index()


@pytest.fixture
def log(caplog):
    caplog.set_level(logging.INFO, logger="trendloom")
    return caplog


def to_pandas_by_id(df) -> pd.DataFrame:
    return df.toPandas().set_index(ID_COLUMNS).sort_index()


def read_csv_folder(path: str) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, Path(path).glob("*.csv")))


def assert_predicts_argmax(pdf: pd.DataFrame, *probability_cols: str) -> np.ndarray:
    member_probabilities = [np.stack(pdf[name]) for name in probability_cols]
    for probabilities in member_probabilities:
        assert probabilities.min() >= 0
        np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    mean = sum(member_probabilities) / len(member_probabilities)
    assert (np.unique(pdf.label)[mean.argmax(axis=1)] == pdf.predicted).all()
    return mean


def held_out_accuracy(pdf: pd.DataFrame) -> float:
    test_pdf = pdf[pdf.subset == "test"]
    assert len(test_pdf) == math.ceil(len(pdf) / 5)
    return (test_pdf.label == test_pdf.predicted).mean()


def mean_recall(y_true: pd.Series, y_pred: pd.Series) -> float:
    return (y_true == y_pred).groupby(y_true).mean().mean()


def test_missing_required_column_raises(spark, small_market):
    inputs = read_training_inputs(spark, small_market)
    with pytest.raises(
        ValueError, match="securities lacks required columns: gics_sector"
    ):
        training_rows(inputs._replace(securities=inputs.securities.drop("gics_sector")))


def test_train_test_export_is_idempotent(spark, small_market, expected, tmp_path):
    first, second = (
        to_pandas_by_id(
            preparation.export_train_test_files(spark, small_market, str(tmp_path))
        )
        for _ in "12"
    )
    pd.testing.assert_frame_equal(first, second, check_exact=True)
    assert (second.subset == "test").sum() == math.ceil(len(expected) / 5)
    assert second.label_id.equals(expected.label_id)
    stored = to_pandas_by_id(preparation.prepare_training_table(spark, small_market))
    pd.testing.assert_frame_equal(
        second[SCALED_COLUMNS], stored[SCALED_COLUMNS], check_exact=True
    )


def fit_reference_weights(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights (one row per feature) by accelerated gradient descent."""
    x = np.column_stack([x, np.ones(len(x))])
    y_one_hot = np.eye(labels.max() + 1)[labels]
    penalty_mask = np.arange(x.shape[1])[:, None] < x.shape[1] - 1
    step_size = 1 / (np.linalg.norm(x, 2) ** 2 / 2 + 1)
    weights = lookahead = np.zeros((x.shape[1], y_one_hot.shape[1]))
    for _ in range(1_500):
        odds = np.exp(x @ lookahead)
        gradient = (
            x.T @ (odds / odds.sum(axis=1, keepdims=True) - y_one_hot)
            + penalty_mask * lookahead
        )
        previous_weights = weights
        weights = lookahead - step_size * gradient
        lookahead = weights + 0.97 * (weights - previous_weights)
    return weights[:-1]


@pytest.mark.parametrize(
    ("query", "n_features", "least_share"),
    [
        (preparation.same_class_neighbors, 3, 1.0),
        (preparation.approx_same_class_neighbors, 5, 0.9),
    ],
)
def test_same_class_neighbors_meet_minimum_recall(
    spark, small_market, expected, query, n_features, least_share
):
    actual = query(spark, small_market).toPandas()
    row_idx = expected.index.get_indexer(actual.set_index(ID_COLUMNS).index)
    neighbor_idx = expected.index.get_indexer(
        actual.set_index([f"neighbor_{name}" for name in ID_COLUMNS]).index
    )
    x = expected[SCALED_COLUMNS[:n_features]].to_numpy()
    labels = expected.label_id.to_numpy()
    distances = np.linalg.norm(x[:, None] - x, axis=2)
    distances[(labels[:, None] != labels) | np.eye(len(x), dtype=bool)] = np.inf

    assert (
        len(set(zip(row_idx, neighbor_idx, strict=True)))
        == len(actual)
        == 5 * len(expected)
    )
    np.testing.assert_allclose(
        actual.distance, distances[row_idx, neighbor_idx], atol=1e-9
    )
    is_among_nearest = actual.distance <= np.sort(distances)[row_idx, 4] + 1e-9
    assert is_among_nearest.groupby(actual.label).mean().min() >= least_share


def test_smote_balances_classes_and_preserves_original_rows(
    spark, small_market, expected
):
    balanced = preparation.balance_classes_smote(spark, small_market).toPandas()
    assert set(balanced.label.value_counts()) == {expected.label.value_counts().max()}
    originals = balanced[~balanced.is_synthetic].set_index(ID_COLUMNS).sort_index()
    pd.testing.assert_frame_equal(
        originals[SCALED_COLUMNS[:3]], expected[SCALED_COLUMNS[:3]]
    )


def test_scatter_sample_preserves_per_class_distribution(spark, small_market, expected):
    sample = to_pandas_by_id(exploration.sample_scatter_points(spark, small_market))
    pd.testing.assert_series_equal(sample.ret_6m, expected.ret_6m[sample.index])
    for label, group in expected.groupby("label"):
        class_sample = sample[sample.label == label]
        assert len(class_sample) == min(500, len(group))
        sample_cdf = np.searchsorted(
            np.sort(class_sample.ret_3m), group.ret_3m, "right"
        ) / len(class_sample)
        assert (
            sample_cdf - group.ret_3m.rank(method="max", pct=True)
        ).abs().max() <= 0.12


def test_approx_quartiles_and_density_cover_all_rows(spark, small_market, expected):
    quartiles = exploration.approx_return_quartiles(spark, small_market).toPandas()
    group_sizes = expected.groupby(["sector", "label"]).size()
    assert dict(quartiles.set_index(["sector", "label"]).n_rows) == dict(group_sizes)
    curves = (
        exploration.approx_return_density(spark, small_market)
        .toPandas()
        .groupby("feature")
    )
    assert dict(curves.x.max()) == dict(expected[["ret_3m", "ret_6m", "ret_12m"]].max())
    assert set(curves.size()) == {200}
