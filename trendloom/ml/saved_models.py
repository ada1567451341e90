"""Saving and loading models as rows of a Parquet table.

Each row stores a complete model as nested columns, so it can be inspected with SQL and loaded
without executing serialised code. Locally and externally trained models use the same format.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.ml.labels import LabelCodes
from trendloom.ml.members import BoostedTrees, Forest, Logistic, Member, Tree
from trendloom.ml.model import VotingModel
from trendloom.ml.scaler import Scaler
from trendloom.operators.frames import collect_bounded, create_literal_frame
from trendloom.sources.store import VersionedTable
from trendloom.sources.tables import read_table

# Names of the three-month trend classifier and the daily signal model.
TREND_MODEL = "trend_class"
SIGNAL_MODEL = "daily_signal"

_SPLIT_SCHEMA = "feature int, threshold double, low_child int, high_child int"
SCHEMA = f"""
    model_name string,
    feature_names array<string>, feature_means array<double>, feature_scales array<double>,
    class_names array<string>,
    logistic array<struct<intercept double, weights array<double>>>,
    forest array<struct<nodes array<struct<{_SPLIT_SCHEMA}, shares array<double>>>>>,
    boosted array<struct<class_code int, nodes array<struct<{_SPLIT_SCHEMA}, margin double>>>>,
    full_scaler array<struct<feature string, mean double, scale double>>"""

# The model is serialised and sent to every scoring task. This many tree nodes take about 300 MB.
MAX_NODES = 5_000_000


def load_model(saved_models: DataFrame, name: str | None = None) -> VotingModel:
    """Load the named model from ``saved_models``, or its only model if ``name`` is omitted."""
    matching_models = (
        saved_models
        if name is None
        else saved_models.filter(F.col("model_name") == name)
    )
    row = collect_bounded(matching_models, 1)
    if not row.num_rows:
        raise LookupError(f"there is no saved model named '{name}'")
    name = row["model_name"][0].as_py()
    fields = {
        column: row[column][0].values
        for column in row.column_names
        if column != "model_name"
    }

    def read_tuple(column: str) -> tuple:
        return tuple(fields[column].to_pylist())

    scaler = Scaler(
        read_tuple("feature_names"),
        read_tuple("feature_means"),
        read_tuple("feature_scales"),
    )
    classes = LabelCodes(read_tuple("class_names"))
    full_scaler = fields.get("full_scaler")
    full_scaler = (
        Scaler(*(tuple(values.to_pylist()) for values in full_scaler.flatten()))
        if full_scaler
        else None
    )
    return VotingModel(
        name, scaler, classes, _deserialize_members(fields, len(classes)), full_scaler
    )


def read_saved_model(spark: SparkSession, data_dir: str, name: str) -> VotingModel:
    """Read the named model from the ``saved_models`` table in ``data_dir``."""
    return load_model(read_table(spark, data_dir, "saved_models"), name)


def serialize_model(spark: SparkSession, model: VotingModel) -> DataFrame:
    """Serialise the model to a single-row DataFrame with ``SCHEMA``. Missing members are null."""
    logistic = forest = boosted = None
    if member := model.members.get("logistic"):
        logistic = list(
            zip(member.intercepts.tolist(), member.weights.tolist(), strict=True)
        )
    if member := model.members.get("forest"):
        forest = [(_serialize_nodes(tree),) for tree in member.trees]
    if member := model.members.get("boosted"):
        boosted = list(
            zip(member.class_codes, map(_serialize_nodes, member.trees), strict=True)
        )
    scaler = model.scaler
    full_scaler = model.full_scaler
    statistics = full_scaler and list(
        zip(full_scaler.features, full_scaler.means, full_scaler.scales, strict=True)
    )
    metadata = (
        model.name,
        scaler.features,
        scaler.means,
        scaler.scales,
        model.classes.names,
    )
    return create_literal_frame(
        spark, [(*metadata, logistic, forest, boosted, statistics)], SCHEMA
    )


def save_model(spark: SparkSession, model: VotingModel, path: str) -> None:
    """Write the model to ``path``, atomically replacing any previous version."""
    VersionedTable(spark, path).replace(serialize_model(spark, model))


def read_model(spark: SparkSession, path: str, name: str | None = None) -> VotingModel:
    """Read the latest model that ``save_model`` wrote to ``path``, falling back to plain Parquet."""
    table = VersionedTable(spark, path)
    return load_model(
        table.read() if table.exists() else spark.read.parquet(path), name
    )


def _deserialize_members(
    fields: dict[str, pa.Array], n_classes: int
) -> dict[str, Member]:
    members = {}
    if (boosted := fields["boosted"]) is not None:
        codes = tuple(boosted.field("class_code").to_pylist())
        members["boosted"] = BoostedTrees(
            _deserialize_trees(boosted, "margin"), codes, n_classes
        )
    if (forest := fields["forest"]) is not None:
        members["forest"] = Forest(_deserialize_trees(forest, "shares"))
    if (logistic := fields["logistic"]) is not None:
        weights = np.array(logistic.field("weights").to_pylist())
        members["logistic"] = Logistic(logistic.field("intercept").to_numpy(), weights)
    return members


def _deserialize_trees(trees: pa.StructArray, value_field: str) -> tuple[Tree, ...]:
    def deserialize_tree(nodes: pa.StructArray) -> Tree:
        split_fields = ("feature", "threshold", "low_child", "high_child")
        feature, *split = (
            nodes.field(name).fill_null(-1).to_numpy() for name in split_fields
        )
        leaf_values = np.array(nodes.field(value_field).filter(feature < 0).to_pylist())
        value = np.zeros((len(nodes), *leaf_values.shape[1:]))
        value[feature < 0] = leaf_values
        return Tree(feature, *split, value)

    if len(trees.field("nodes").flatten()) > MAX_NODES:
        raise ValueError(
            f"a member with more than {MAX_NODES} tree nodes is too large to score"
        )
    return tuple(deserialize_tree(nodes.values) for nodes in trees.field("nodes"))


def _serialize_nodes(tree: Tree) -> list[tuple]:
    columns = (
        tree.feature,
        tree.threshold,
        tree.low_child,
        tree.high_child,
        tree.value,
    )
    return [
        (None, None, None, None, value) if feature < 0 else (feature, *split, None)
        for feature, *split, value in zip(
            *(column.tolist() for column in columns), strict=True
        )
    ]
