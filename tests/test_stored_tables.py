"""Test file loads and merges into stored tables, including failure recovery and idempotency."""

import gzip
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F
from tests.support import (
    assert_same_rows,
    day,
    count_written_rows,
    run_sql,
    stop_before_writing,
    collect_sorted_tuples,
)
from trendloom.jobs.price_history import DailyPriceTable, ReturnsTable
from trendloom.jobs.quote_store import QuoteStore, SignalTable
from trendloom.jobs.schedule import run_update
from trendloom.market.quotes import current_quotes
from trendloom.market.signals import compute_daily_signals
from trendloom.ml.saved_models import SIGNAL_MODEL, read_saved_model
from trendloom.plans.deliveries import load_price_files
from trendloom.plans.requests import DEFAULT_CUT_OFFS
from trendloom.plans.requests_sql import RUN_SCHEDULED_UPDATE
from trendloom.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module")
def delivered(spark, awkward_market):
    return load_price_files(spark, awkward_market)


@pytest.fixture
def two_loads(spark, awkward_market):
    downloads = read_table(spark, awkward_market, "quotes")
    is_early = F.col("fetched_at") < datetime(2024, 1, 1, tzinfo=UTC)
    return downloads.filter(is_early), downloads.filter(~is_early)


def test_price_merge_recovers_from_failure_and_is_idempotent(
    spark, awkward_market, delivered, tmp_path
):
    baseline, retried = (
        DailyPriceTable(spark, f"{tmp_path}/{name}") for name in ("once", "disturbed")
    )
    for price_table in (baseline, retried):
        price_table.start(read_table(spark, awkward_market, "prices"))
    baseline.merge(delivered)
    with stop_before_writing("prices"), pytest.raises(InterruptedError):
        retried.merge(delivered)
    retried.merge(delivered)
    retried.merge(delivered)

    assert_same_rows(retried.table.read(), baseline.table.read())
    assert_same_rows(retried.unplaced.read(), baseline.unplaced.read())
    assert collect_sorted_tuples(
        baseline.unplaced.read().select("outcome").distinct()
    ) == [("added",), ("kept",)]


def test_appending_returns_preserves_existing_rows(
    spark, awkward_market, delivered, tmp_path
):
    returns = ReturnsTable(spark, str(tmp_path))
    returns.start(read_table(spark, awkward_market, "prices"))
    existing_df = returns.table.read()
    appended_df = returns.append(delivered)
    assert not appended_df.isEmpty() and returns.append(delivered).isEmpty()
    assert set(existing_df.inputFiles()) < set(returns.table.read().inputFiles())
    assert_same_rows(returns.table.read(), existing_df.unionByName(appended_df))


def test_quote_merge_is_order_independent_and_idempotent(spark, two_loads, tmp_path):
    early_df, late_df = two_loads
    store = QuoteStore(spark, str(tmp_path))
    for batch_df in (late_df, early_df, late_df, early_df):
        store.merge(batch_df)
    assert_same_rows(store.table.read(), current_quotes(early_df.union(late_df)))


def test_signal_refresh_recovers_from_failure_between_table_writes(
    spark, awkward_market, two_loads, tmp_path
):
    early_df, late_df = two_loads
    model = read_saved_model(spark, awkward_market, SIGNAL_MODEL)
    store = QuoteStore(spark, f"{tmp_path}/quotes")
    signals = SignalTable(spark, f"{tmp_path}/signals")
    store.start(early_df)
    signals.rebuild(store.table.read(), model)
    with stop_before_writing("signals"), pytest.raises(InterruptedError):
        signals.refresh(store, late_df, model)

    changes_df = signals.refresh(store, late_df, model)
    assert {change.change_kind for change in changes_df.collect()} == {
        "delete",
        "insert",
        "update",
    }
    assert_same_rows(
        signals.table.read(),
        compute_daily_signals(current_quotes(early_df.union(late_df)), model),
    )
    assert signals.refresh(store, late_df, model).isEmpty()


def test_old_months_are_read_only_for_tickers_that_need_them(spark, frame, tmp_path):
    fetched_at = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (
            n,
            ticker,
            day(n),
            *[None if ticker == "GAP" and n > 5 else 1.0] * 5,
            1,
            fetched_at,
        )
        for ticker in ("DAILY", "GAP", "LATE", "ABSENT")
        for n in range(360)
    ]
    store = QuoteStore(spark, str(tmp_path))
    store.start(frame(SCHEMAS["quotes"], rows))
    batch = [("DAILY", day(359)), ("GAP", day(359)), ("LATE", day(100))]
    history_df = store.history_behind(frame("ticker string, quote_date date", batch))
    min_dates_df = history_df.groupBy("ticker").agg(F.min("quote_date"))
    assert collect_sorted_tuples(min_dates_df) == [
        ("DAILY", day(273)),
        ("GAP", day(0)),
        ("LATE", day(0)),
    ]


def test_scheduled_update_recovers_from_failure_and_is_idempotent(
    spark, awkward_market, tmp_path
):
    downloads, requests = (
        read_table(spark, awkward_market, name) for name in ("quotes", "form_requests")
    )
    model = read_saved_model(spark, awkward_market, SIGNAL_MODEL)
    run = partial(run_update, downloads, requests, model, str(tmp_path))
    first_cutoff, second_cutoff, third_cutoff = DEFAULT_CUT_OFFS
    run(first_cutoff)
    run(second_cutoff)
    with stop_before_writing("unanswered"), pytest.raises(InterruptedError):
        run(third_cutoff)
    outputs = run()
    n_rows = count_written_rows(tmp_path)
    run()
    run(second_cutoff)
    assert count_written_rows(tmp_path) == n_rows

    expected = run_sql(RUN_SCHEDULED_UPDATE, awkward_market)
    assert_same_rows(outputs.answers.read().select(expected.column_names), expected)
    n_answered = len(expected["request_id"].unique())
    assert n_answered + outputs.unanswered.read().count() == requests.count()
    signals = SignalTable(spark, f"{tmp_path}/signals").table.read()
    assert_same_rows(signals, compute_daily_signals(current_quotes(downloads), model))
