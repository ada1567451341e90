"""Tests for the shuffle, sort and temporary disk usage of jobs."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import day, collect_sorted_tuples
from trendloom.jobs.price_history import DailyPriceTable
from trendloom.jobs.quote_store import QuoteStore
from trendloom.sources.store import VersionedTable
from trendloom.sources.tables import SCHEMAS


@pytest.fixture
def picking_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of every write that deduplicates by key."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        writer._df.explain()
        if "max_by" in (plan := capsys.readouterr().out):
            plans.append(plan)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans


def test_quote_merge_shuffles_once(
    spark, quotes_of, tmp_path, as_if_large, picking_plans
):
    store = QuoteStore(spark, str(tmp_path))
    store.merge(quotes_of(A={1: 1.0, 2: 2.0}))
    store.merge(quotes_of(A={3: 3.0, 4: 4.0, 2: 5.0}))
    assert [plan.count("Exchange") for plan in picking_plans] == [1, 1]
    closes = dict(
        collect_sorted_tuples(store.table.read().select("quote_date", "close_price"))
    )
    assert closes == {day(1): 1.0, day(2): 5.0, day(3): 3.0, day(4): 4.0}


def test_skewed_key_is_partially_aggregated_before_shuffle(
    spark, quotes_of, tmp_path, monkeypatch, picking_plans
):
    monkeypatch.setattr("trendloom.sources.store._MAX_TASK_ROWS", 10)
    downloads = quotes_of(A={n: float(n) for n in range(30)})
    store = QuoteStore(spark, str(tmp_path))
    store.merge(downloads.withColumn("quote_date", F.trunc("quote_date", "month")))
    (plan,) = picking_plans
    assert plan.rindex("Exchange") < plan.index("partial_max_by")
    assert collect_sorted_tuples(store.table.read().select("close_price")) == [(29.0,)]


def test_initial_price_history_load_shuffles_once(
    spark, frame, tmp_path, picking_plans
):
    prices = [(n, "A", day(n // 2), *[float(n)] * 5) for n in range(4)]
    history = DailyPriceTable(spark, str(tmp_path))
    history.start(frame(SCHEMAS["prices"], prices))
    assert [plan.count("Exchange") for plan in picking_plans] == [1]
    assert collect_sorted_tuples(
        history.table.read().select("source_id", "outcome")
    ) == [(1, "kept"), (3, "kept")]


def test_unkeyed_append_uses_concurrent_file_writers(spark, tmp_path, monkeypatch):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def capture_writer_limit(writer, path):
        writer_limits.append(int(spark.conf.get(config_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_writer_limit)
    table = VersionedTable(spark, str(tmp_path), part=F.col("id") % 6)
    table.append(spark.range(100))
    assert writer_limits[0] > len(table.parts()) == 6
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        spark.range(100)
    )
    assert spark.conf.get(config_key) == "0"
