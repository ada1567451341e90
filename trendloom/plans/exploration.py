"""Chart data and summaries of the labelled training rows."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.market import summaries
from trendloom.market.training_rows import (
    RETURN_COLUMNS,
    ROW_ID,
    ROW_ORDER,
    training_rows,
)
from trendloom.operators import distributions
from trendloom.operators.sampling import stratified_sample
from trendloom.scratch import materialize
from trendloom.sources.tables import read_training_inputs


def sector_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows by sector and class label."""
    return summaries.summarize_labels_by_sector(_load_training_rows(spark, data_dir))


def sector_top_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-performing stocks per sector at each month end."""
    return summaries.get_monthly_top_performers(_load_training_rows(spark, data_dir))


def label_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from each label to the same ticker's label three months later."""
    return summaries.count_label_transitions(
        _materialize_columns(spark, data_dir, "ticker", *ROW_ORDER, "label")
    )


def return_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the three-month return by class, with exact quartiles."""
    return distributions.box_stats(
        _materialize_columns(spark, data_dir, "label", "ret_3m"), "label", "ret_3m"
    )


def approx_return_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of the three-month return by sector and class in a single pass."""
    return distributions.approx_quartiles(
        _load_training_rows(spark, data_dir), ["sector", "label"], "ret_3m"
    )


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the three-month return, choosing the bin count from the data."""
    return distributions.histogram(
        _materialize_columns(spark, data_dir, "ret_3m"), "ret_3m"
    )


def return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-month return's exact density curve, scaled to overlay its histogram."""
    return distributions.density_curve(
        _materialize_columns(spark, data_dir, "ret_3m"), "ret_3m"
    )


def approx_return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density curves of all three returns, accurately enough for plotting."""
    return distributions.approx_density_curves(
        _materialize_columns(spark, data_dir, *RETURN_COLUMNS), RETURN_COLUMNS
    )


def return_scatter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of three- vs. six-month returns by class, in 0.05 by 0.05 bins."""
    return distributions.scatter_cells(
        _load_training_rows(spark, data_dir), "label", "ret_3m", "ret_6m"
    )


def sample_scatter_points(
    spark: SparkSession, data_dir: str, per_class: int = 500
) -> DataFrame:
    """Return a reproducible random sample, stratified by class and sized for a scatter plot."""
    plot_cols = [*ROW_ID, "ret_3m", "ret_6m"]
    rows = _materialize_columns(spark, data_dir, "label", *plot_cols)
    sample = stratified_sample(rows, ROW_ID, "label", per_class)
    return sample.select("label", "draw_no", *plot_cols, "weight")


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(read_training_inputs(spark, data_dir))


def _materialize_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize only the given training columns, for operators that scan them more than once."""
    return materialize(
        _load_training_rows(spark, data_dir).select(*columns), "training-rows"
    )
