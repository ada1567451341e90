"""Test audits and sector summaries on small inputs with hand-computed expected results."""

import pytest

from tests.markets import PRICE_HEADER, make_price_lines, write_market
from tests.support import assert_same_rows, day, collect_sorted_tuples
from trendloom.market.summaries import (
    count_label_transitions,
    summarize_labels_by_sector,
    get_monthly_top_performers,
)
from trendloom.plans import audits, deliveries, preparation

TRAINING_SCHEMA = """
    sector string, ticker string, trade_date date, price_id bigint, security_id bigint,
    ret_3m double, label string"""


@pytest.fixture
def market(small_market, tmp_path):
    """Return a function that writes tables to a data directory, adding zero-based row IDs."""

    def write_tables(**tables: list[tuple]) -> str:
        tables_with_ids = {
            name: [(n, *row) for n, row in enumerate(rows)]
            for name, rows in tables.items()
        }
        return write_market(tmp_path, small_market, tables_with_ids)

    return write_tables


def make_price_row(
    symbol: str, day_offset: int, close: float | None = 1.0, volume: float | None = 1.0
) -> tuple:
    return symbol, day(day_offset), 1.0, close, 1.0, 1.0, volume


def report(ticker: str, period: int = 0, pe: float | None = 1.0) -> tuple:
    return ticker, day(period), 1.0, 1.0, 1.0, 1.0, 1.0, pe, 1.0


def listing(ticker: str, sector: str | None = "Food") -> tuple:
    return ticker, "Name", sector, "Trade", "Seat", day(0)


def test_attrition_and_stage_counts(spark, market):
    single_row_tickers = ["UNREPORTED", "UNLISTED", "GAPPY", "NOSECTOR", "SHORT"]
    prices = [make_price_row("KEPT", n, 2.0 if n == 257 else 1.0) for n in range(258)]
    prices += [make_price_row("NOVOLUME", n, volume=None) for n in range(253)]
    prices += [make_price_row(ticker, 0) for ticker in single_row_tickers]
    reports = [
        *map(report, ["KEPT", "KEPT", "NOVOLUME", "UNLISTED", "NOSECTOR", "SHORT"])
    ]
    listings = [
        *map(listing, ["KEPT", "NOVOLUME", "UNREPORTED", "GAPPY", "SHORT", "SHORT"])
    ]
    data_dir = market(
        prices=prices,
        fundamentals=[*reports, report("GAPPY", pe=None)],
        securities=[*listings, listing("NOSECTOR", None)],
    )
    assert collect_sorted_tuples(audits.ticker_attrition(spark, data_dir)) == [
        ("GAPPY", 1, 1, 0, "incomplete_fundamentals"),
        ("KEPT", 258, 258, 6, "kept"),
        ("NOSECTOR", 1, 1, 0, "no_sector"),
        ("NOVOLUME", 253, 253, 0, "missing_values"),
        ("SHORT", 1, 2, 0, "short_history"),
        ("UNLISTED", 1, 0, 0, "no_listing"),
        ("UNREPORTED", 1, 0, 0, "no_fundamentals"),
    ]
    input_counts = {
        "prices": 516,
        "fundamentals": 7,
        "securities": 7,
        "first_fundamentals": 6,
    }
    training_counts = {
        "joined": 515,
        "prepared": 6,
        "train": 4,
        "test": 2,
        "balanced": 10,
    }
    assert (
        dict(collect_sorted_tuples(audits.stage_counts(spark, data_dir)))
        == input_counts | training_counts
    )


def test_price_history_audit_counts_data_quality_issues(spark, market):
    prices = [
        make_price_row("A", 0),
        make_price_row("A", 5),
        make_price_row("A", 1, 0.0),
        make_price_row("A", 5, None),
        make_price_row("B", 3),
    ]
    assert collect_sorted_tuples(
        audits.price_history_audit(spark, market(prices=prices))
    ) == [
        ("A", 4, 3, day(0), day(5), 1, 1, 1, 2),
        ("B", 1, 1, day(3), day(3), 0, 0, 0, 0),
    ]


def test_missing_value_profile_and_input_preview(spark, market):
    prices = [
        make_price_row("A", 0, None),
        make_price_row("A", 1, float("nan"), None),
        *[make_price_row("A", 2)] * 4,
    ]
    data_dir = market(prices=prices)
    profile_df = audits.missing_value_profile(spark, data_dir).filter("n_null > 0")
    assert collect_sorted_tuples(profile_df) == [
        ("prices", "close_price", 6, 1, 1, 1),
        ("prices", "volume", 6, 1, 0, 0),
    ]
    preview_rows = [
        row[:3] for row in collect_sorted_tuples(audits.preview_inputs(spark, data_dir))
    ]
    assert preview_rows == [("prices", index + 1, index) for index in range(5)]


def test_fundamentals_timing_audit(spark, market):
    prices = [make_price_row("A", day_offset) for day_offset in (9, 10, 11, 20, 21)]
    data_dir = market(
        prices=prices, fundamentals=[report("A", 10), report("A", 0), report("A", 20)]
    )
    assert collect_sorted_tuples(audits.fundamentals_timing_audit(spark, data_dir)) == [
        ("A", day(10), 5, 2, 1, 2)
    ]


def test_point_in_time_join_uses_reports_only_after_release(spark, market):
    # In ID order: an original filing, its restatement, a filing with no release date, one dated
    # before its period ends, and a restatement of the first period released after the second.
    reports = [
        report("A", 0),
        report("A", 0),
        report("A", 0),
        report("A", 100),
        report("A", 0),
    ]
    releases = [(day(30),), (day(60),), (None,), (day(99),), (day(200),)]
    expected_id_by_day = {
        1: None,
        30: None,
        31: 0,
        60: 0,
        61: 1,
        190: 1,
        191: 3,
        201: 3,
    }
    prices = [make_price_row("A", day_offset) for day_offset in expected_id_by_day]
    data_dir = market(prices=prices, fundamentals=reports, report_releases=releases)
    rows = (
        preparation.point_in_time_fundamentals(spark, data_dir)
        .orderBy("trade_date")
        .collect()
    )
    assert [row.fundamental_id for row in rows] == list(expected_id_by_day.values())


def test_csv_load_report_and_rejected_lines(spark, market):
    # The last three lines are intentionally malformed.
    lines = [PRICE_HEADER, *make_price_lines("A", [1.0]), ""]
    lines += [PRICE_HEADER, "cut,off", "soon,A,1,1,1,1,1"]
    data_dir = market(
        csv_lines=[("a", "prices", *line) for line in enumerate(lines, start=1)]
    )
    assert collect_sorted_tuples(deliveries.csv_load_report(spark, data_dir)) == [
        ("a", "prices", 5, *[1] * 5, True)
    ]
    reasons_df = deliveries.rejected_csv_lines(spark, data_dir).select(
        "line_no", "reason"
    )
    assert collect_sorted_tuples(reasons_df) == [
        (4, "repeated_header"),
        (5, "bad_shape"),
        (6, "bad_value"),
    ]


def test_sector_label_shares_and_top_performers(frame):
    returns = [("A", 0, 0.5, "Buy"), ("A", 9, 0.0, "Hold")]
    returns += [("B", 1, 0.1, "Hold"), ("C", 2, 0.1, "Hold")]
    df = frame(
        TRAINING_SCHEMA,
        [("Food", ticker, day(n), n, 0, *rest) for ticker, n, *rest in returns],
    )
    expected_shares = [
        ("Food", "Buy", 1, 1, 0.25, 0.5),
        ("Food", "Hold", 3, 3, 0.75, 0.2 / 3),
    ]
    assert_same_rows(summarize_labels_by_sector(df), expected_shares)
    assert collect_sorted_tuples(
        get_monthly_top_performers(df, count=2).select("place", "ticker")
    ) == [(1, "B"), (2, "C")]


def test_counts_three_month_label_transitions(frame):
    labels = ["Buy"] * 3 + ["Hold"] * 62 + ["Sell"]
    df = frame(
        TRAINING_SCHEMA,
        [("Food", "A", day(n), n, 0, 0.0, x) for n, x in enumerate(labels)],
    )
    assert_same_rows(
        count_label_transitions(df),
        [("Buy", "Hold", 2, 2 / 3), ("Buy", "Sell", 1, 1 / 3)],
    )
