"""Test that seeded random results are independent of storage order and partitioning."""

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_RUN_CONF, session_settings, collect_sorted_tuples
from trendloom.plans import exploration, preparation
from trendloom.sources.tables import read_training_inputs

SEEDED_QUERIES = [
    preparation.export_train_test_files,
    preparation.balance_classes_smote,
    preparation.same_class_neighbors,
    exploration.sample_scatter_points,
]
ALTERNATE_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


@pytest.fixture(scope="module")
def scattered_market(spark, medium_market, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("scattered")
    for name, df in read_training_inputs(spark, medium_market)._asdict().items():
        shuffled_df = df.repartition(7).sortWithinPartitions(F.rand(1))
        shuffled_df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("query", [*SEEDED_QUERIES])
def test_results_are_identical_across_data_layouts(
    spark, medium_market, scattered_market, query
):
    baseline_rows = collect_sorted_tuples(query(spark, medium_market))
    with session_settings(spark, LARGE_RUN_CONF | ALTERNATE_SPARK_CONF):
        assert (
            baseline_rows
            and collect_sorted_tuples(query(spark, scattered_market)) == baseline_rows
        )


@pytest.mark.parametrize("query", SEEDED_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_market, query):
    assert query(spark, empty_market).isEmpty()
