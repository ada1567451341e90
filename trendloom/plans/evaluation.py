"""Queries that score the training rows with the saved trend model and evaluate its performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.jobs.training import write_evaluation
from trendloom.market.training_rows import ROW_ID, training_rows
from trendloom.ml.metrics import (
    accuracy_by,
    calibration,
    confusion_counts,
    voter_accuracy,
)
from trendloom.ml.model import VotingModel
from trendloom.ml.saved_models import TREND_MODEL, read_saved_model
from trendloom.scratch import create_scratch_path
from trendloom.sources.store import new_version
from trendloom.sources.tables import read_training_inputs


def saved_model_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's predicted class with its ensemble and per-member probabilities."""
    model, scored = _load_model_and_score(spark, data_dir)
    member_probs = (
        F.get(f"p_{name}", "predicted_id").alias(f"p_{name}") for name in model.members
    )
    return scored.select(
        *ROW_ID, "predicted_id", "predicted", "probability", *member_probs
    )


def evaluate_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the confusion matrix and the classification report, and return the report."""
    model, scored = _load_model_and_score(spark, data_dir)
    with new_version(
        spark, output or create_scratch_path(spark, "evaluation")
    ) as version:
        return write_evaluation(scored, model.classes, version.path)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by true and predicted class for the confusion matrix heatmap."""
    model, scored = _load_model_and_score(spark, data_dir)
    return confusion_counts(scored, model.classes)


def member_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's accuracy with the ensemble's, to show which members contribute."""
    model, scored = _load_model_and_score(spark, data_dir)
    return voter_accuracy(scored, model)


def accuracy_by_sector_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per sector and year, alongside the majority-class baseline."""
    _, scored = _load_model_and_score(spark, data_dir)
    scored_with_year = scored.withColumn("trade_year", F.year("trade_date"))
    return accuracy_by(scored_with_year, ["sector", "trade_year"])


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ensemble's calibration as accuracy in ten equal-width probability bins."""
    _, scored = _load_model_and_score(spark, data_dir)
    return calibration(scored)


def _load_model_and_score(
    spark: SparkSession, data_dir: str
) -> tuple[VotingModel, DataFrame]:
    model = read_saved_model(spark, data_dir, TREND_MODEL)
    return model, model.score(training_rows(read_training_inputs(spark, data_dir)))
