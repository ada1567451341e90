"""Build the standardised, label-encoded training table and train/test files from raw inputs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendloom.functions.missing import require_columns
from trendloom.jobs.ingest import Deliveries
from trendloom.market.companies import RATIOS
from trendloom.market.training_rows import (
    DETAIL_COLUMNS,
    RETURN_COLUMNS,
    ROW_ID,
    feature_names,
    training_rows,
)
from trendloom.ml.ensemble import TrainingTask
from trendloom.ml.labels import LabelCodes
from trendloom.ml.saved_models import TREND_MODEL
from trendloom.ml.scaler import Scaler, compute_feature_statistics
from trendloom.operators.frames import union_all
from trendloom.operators.profiling import preview
from trendloom.operators.sampling import SUBSETS, filter_subset
from trendloom.scratch import materialize
from trendloom.session import run_concurrently
from trendloom.sources.csv_files import read_csv, read_lines, write_csv
from trendloom.sources.deliveries import as_input_table, header_columns
from trendloom.sources.store import (
    VersionedTable,
    Version,
    get_current_version,
    new_version,
)
from trendloom.sources.tables import ID_COLUMNS, TrainingInputs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingTable:
    """Materialized training data, with statistics and transformers lazily fitted on all rows."""

    rows: DataFrame

    @classmethod
    def prepare(
        cls, inputs: TrainingInputs, detail_cols: Sequence[str] = ()
    ) -> "TrainingTable":
        """Materialize the training rows so later passes do not recompute the joins and windows.

        Only the IDs, features, label and requested ``detail_cols`` are retained.
        """
        df = training_rows(inputs).drop(
            *(name for name in DETAIL_COLUMNS if name not in detail_cols)
        )
        df = materialize(df, "training-rows")
        log.info("prepared rows: %d", df.count())
        return cls(df)

    @cached_property
    def statistics(self) -> DataFrame:
        return compute_feature_statistics(self.rows, feature_names(self.rows))

    @cached_property
    def scaler(self) -> Scaler:
        return Scaler.from_statistics(self.statistics, feature_names(self.rows))

    @cached_property
    def classes(self) -> LabelCodes:
        return LabelCodes.fit(self.rows)

    def scaled(self) -> DataFrame:
        """Return the training rows with standardised feature columns."""
        return self.scaler.transform(self.rows)

    def coded(self, df: DataFrame) -> DataFrame:
        """Add the encoded label as ``label_id``."""
        return df.withColumn("label_id", self.classes.encode())

    def usable_features(self) -> list[str]:
        """List the return features and any ratio features with no missing values."""
        counts = dict(self.statistics.select("feature", "n_rows").collect())
        n_rows = counts.get(RETURN_COLUMNS[0])
        return [name for name in feature_names(self.rows) if counts.get(name) == n_rows]

    def task(self, features: Sequence[str] = RETURN_COLUMNS) -> TrainingTask:
        """Create a training task that predicts the label from the given features."""
        return TrainingTask(
            TREND_MODEL, ROW_ID, self.scaler.only(features), self.classes
        )


def load_training_inputs(
    spark: SparkSession, sources: Sequence[DataFrame | str], staging_dir: str
) -> TrainingInputs:
    """Load prices, fundamentals and securities from DataFrames or CSV paths.

    CSV files are ingested under ``staging_dir``.
    """
    named_sources = zip(TrainingInputs._fields, sources, strict=True)
    load_tasks = [
        partial(_load_input, spark, kind, source, staging_dir)
        for kind, source in named_sources
    ]
    return TrainingInputs(*run_concurrently(spark, load_tasks))


def load_inputs_from_lines(lines: DataFrame, output_dir: str) -> TrainingInputs:
    """Ingest all three training inputs from CSV lines into a new version of ``output_dir``."""
    spark = lines.sparkSession
    with new_version(spark, output_dir) as version:

        def load_table(kind: str) -> DataFrame:
            loaded = Deliveries(spark, f"{version.path}/{kind}", kind).load(lines)
            return as_input_table(loaded.accepted(), kind)

        load_tasks = [partial(load_table, kind) for kind in TrainingInputs._fields]
        return TrainingInputs(*run_concurrently(spark, load_tasks))


def build_training_table_from_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Build and save the labelled training table using only the three inputs in ``lines``.

    Rejected lines are retained under ``output_dir/deliveries``. A rerun overwrites
    ``output_dir/training_table``.
    """
    detail_cols = ["ticker", "trade_date", "sector"]
    prepared = TrainingTable.prepare(
        load_inputs_from_lines(lines, f"{output_dir}/deliveries"), detail_cols
    )
    features = [*RATIOS, *RETURN_COLUMNS, *prepared.scaler.scaled_names]
    df = prepared.scaled().select(*ROW_ID, *detail_cols, *features, "label")
    table = VersionedTable(lines.sparkSession, f"{output_dir}/training_table")
    table.replace(prepared.coded(df))
    return table.read()


def write_split_files(
    split_df: DataFrame, features: list[str], version: Version
) -> None:
    """Write X_train, X_test, y_train and y_test as CSV, with IDs since row order is undefined."""
    counts = dict(split_df.groupBy("subset").count().collect())
    log.info(
        "train rows: %d, test rows: %d", *(counts.get(subset, 0) for subset in SUBSETS)
    )
    columns_by_prefix = {"X": [*ROW_ID, *features], "y": [*ROW_ID, "label_id"]}
    write_tasks = []
    for prefix, columns in columns_by_prefix.items():
        version.notes[f"{prefix}_schema"] = split_df.select(*columns).schema.jsonValue()
        for subset in SUBSETS:
            df = filter_subset(split_df, subset).select(*columns)
            write_tasks.append(
                partial(write_csv, df, f"{version.path}/{prefix}_{subset}")
            )
    run_concurrently(split_df.sparkSession, write_tasks)


def read_split_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current train/test files and join features to labels on row ID and subset."""
    version = get_current_version(spark, output_dir)
    if version is None:
        raise FileNotFoundError(f"no split files have been written to {output_dir}")

    def read_subset(prefix: str, subset: str) -> DataFrame:
        schema = StructType.fromJson(version.notes[f"{prefix}_schema"])
        df = read_csv(spark, f"{version.path}/{prefix}_{subset}", schema)
        return df.withColumn("subset", F.lit(subset))

    features, labels = (
        union_all(read_subset(prefix, subset) for subset in SUBSETS) for prefix in "Xy"
    )
    return features.join(labels, [*ROW_ID, "subset"])


def _load_input(
    spark: SparkSession, kind: str, source: DataFrame | str, path: str
) -> DataFrame:
    """Return the input as a DataFrame, ingesting CSV files if needed, and log a preview."""
    if not isinstance(source, DataFrame):
        lines = read_lines(spark, source, kind)
        columns = header_columns(lines, kind)
        loaded = Deliveries(spark, f"{path}/deliveries/{kind}", kind).load(lines)
        source = as_input_table(loaded.accepted().select(*columns), kind)
    require_columns(source, [ID_COLUMNS[kind]], kind)
    for row in preview(source, ID_COLUMNS[kind]).collect():
        log.info("%s: %s", kind, row.asDict())
    log.info("rows of %s: %d", kind, source.count())
    return source
