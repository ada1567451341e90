"""Build features, labels, splits and balanced classes from prices, fundamentals and securities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.jobs.preparation import (
    TrainingTable,
    read_split_files,
    write_split_files,
)
from trendloom.market import prices
from trendloom.market.companies import (
    PUBLICATION_LAG_DAYS,
    get_first_reports,
    with_company_data,
    with_latest_report,
)
from trendloom.market.training_rows import (
    DETAIL_COLUMNS,
    RETURN_COLUMNS,
    ROW_ID,
    feature_names,
    training_rows,
)
from trendloom.ml.scaler import compute_feature_statistics
from trendloom.operators.neighbors import find_nearest_neighbors, explode_neighbor_pairs
from trendloom.operators.oversampling import balance_classes
from trendloom.operators.sampling import train_test_split
from trendloom.scratch import create_scratch_path
from trendloom.sources.store import VersionedTable, new_version
from trendloom.sources.tables import read_table, read_training_inputs

# Distances below this tolerance are floating-point error between rows with equal returns.
_SAME_POINT = 1e-9


def first_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's first company report in file order, with its report count."""
    return get_first_reports(read_table(spark, data_dir, "fundamentals"))


def join_company_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each dated price row to its company's first report and sector."""
    return with_company_data(read_training_inputs(spark, data_dir))


def point_in_time_fundamentals(
    spark: SparkSession, data_dir: str, lag_days: int = PUBLICATION_LAG_DAYS
) -> DataFrame:
    """As-of join prices to the P/E and ROE of the latest report published before the trade date."""
    table_names = ("prices", "fundamentals", "report_releases")
    return with_latest_report(
        *(read_table(spark, data_dir, name) for name in table_names), lag_days
    )


def horizon_returns(spark: SparkSession, data_dir: str, fill: bool = True) -> DataFrame:
    """Compute trailing 3-, 6- and 12-month returns over the full price history."""
    return prices.horizon_returns(read_table(spark, data_dir, "prices"), fill=fill)


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joined price rows without missing values, with returns and standardised features."""
    table = TrainingTable.prepare(read_training_inputs(spark, data_dir), DETAIL_COLUMNS)
    return table.scaled().drop("label")


def label_training_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each training row's label and label ID, and save the mapping for later decoding."""
    table = TrainingTable.prepare(
        read_training_inputs(spark, data_dir), ["ticker", "trade_date"]
    )
    VersionedTable(spark, output or create_scratch_path(spark, "labels")).replace(
        table.classes.as_table(spark)
    )
    return table.coded(
        table.rows.select(*ROW_ID, "ticker", "trade_date", "ret_3m", "label")
    )


def fit_feature_scaler(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save each feature's mean and scale for use by ``Scaler.from_statistics``."""
    training_df = training_rows(read_training_inputs(spark, data_dir))
    stats_table = VersionedTable(spark, output or create_scratch_path(spark, "scaler"))
    stats_table.replace(
        compute_feature_statistics(training_df, feature_names(training_df))
    )
    return stats_table.read()


def export_train_test_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the training rows 80/20, write features and labels as CSV, and read them back."""
    output = output or create_scratch_path(spark, "split")
    table = TrainingTable.prepare(read_training_inputs(spark, data_dir))
    split = train_test_split(table.coded(table.scaled()), ROW_ID)
    with new_version(spark, output) as version:
        write_split_files(split, table.scaler.scaled_names, version)
    return read_split_files(spark, output)


def same_class_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each training row's five nearest same-class neighbors by the three scaled returns."""
    table = TrainingTable.prepare(read_training_inputs(spark, data_dir))
    feature_cols = table.scaler.only(RETURN_COLUMNS).scaled_names
    neighbors = find_nearest_neighbors(table.scaled(), ROW_ID, "label", feature_cols)
    distance = F.when(F.col("distance") < _SAME_POINT, 0.0).otherwise(F.col("distance"))
    return explode_neighbor_pairs(neighbors, ROW_ID, "label").withColumn(
        "distance", distance
    )


def approx_same_class_neighbors(
    spark: SparkSession, data_dir: str, slack: float = 0.5
) -> DataFrame:
    """Find five approximate same-class neighbors using a pruned search on all scaled features."""
    table = TrainingTable.prepare(read_training_inputs(spark, data_dir))
    feature_cols = table.scaler.scaled_names
    neighbors = find_nearest_neighbors(
        table.scaled(), ROW_ID, "label", feature_cols, slack=slack
    )
    return explode_neighbor_pairs(neighbors, ROW_ID, "label")


def balance_classes_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the training rows with SMOTE so each class matches the majority class size."""
    table = TrainingTable.prepare(read_training_inputs(spark, data_dir))
    return balance_classes(
        table.scaled(), ROW_ID, "label", table.scaler.only(RETURN_COLUMNS).scaled_names
    )
