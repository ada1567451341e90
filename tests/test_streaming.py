"""Test that streaming jobs match their batch equivalents across micro-batches and restarts."""

import random
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.markets import PRICE_HEADER, make_price_lines, random_walk
from tests.support import (
    assert_same_rows,
    day,
    count_written_rows,
    run_sql,
    stop_before_writing,
    collect_sorted_tuples,
)
from trendloom.market.signals import compute_daily_signals
from trendloom.ml.labels import LabelCodes
from trendloom.ml.saved_models import SIGNAL_MODEL, read_saved_model
from trendloom.plans import deliveries_sql, quotes_sql, requests_sql
from trendloom.sources.store import VersionedTable, get_current_version
from trendloom.sources.tables import SCHEMAS, read_table, read_table_stream
from trendloom.streaming.prices import (
    label_arriving_prices,
    merge_price_lines,
    stream_price_files,
)
from trendloom.streaming.quotes import (
    keep_basket_totals,
    stream_quote_upserts,
    keep_signal_board,
)
from trendloom.streaming.requests import answer_requests
from trendloom.streaming.retraining import (
    retrain_on_quote_growth,
    score_with_newest_model,
)

LATE_FILE = [PRICE_HEADER, *make_price_lines("A", [1.0], first_day=300)]


class StreamReplayer:
    """Replay a table as micro-batches, restarting the query for each one.

    The last batch fails once with an injected error and is then retried.
    """

    def __init__(self, spark, data_dir: str, work_dir: Path) -> None:
        self.spark = spark
        self.market = data_dir
        self.output = str(work_dir / "output")
        self.landing = work_dir / "landing"
        self.landing.mkdir()

    def table(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.market}/{name}.parquet")

    def stream(self, name: str):
        return read_table_stream(self.spark, str(self.landing), name)

    def land(self, batch: pa.Table) -> None:
        staging_path = self.landing / ".draft"
        pq.write_table(batch, staging_path)
        staging_path.rename(
            self.landing / f"{len(list(self.landing.iterdir()))}.parquet"
        )

    def run(self, writer, batches: list[pa.Table], fail_at: str) -> None:
        writer = writer.trigger(availableNow=True)
        for batch in batches:
            self.land(batch)
            if batch is batches[-1]:
                with stop_before_writing(fail_at), pytest.raises(
                    StreamingQueryException
                ):
                    writer.start().awaitTermination()
            writer.start().awaitTermination()

    def result(self, name: str):
        return VersionedTable(self.spark, f"{self.output}/{name}").read()


@pytest.fixture
def replay(spark, awkward_market, tmp_path):
    return StreamReplayer(spark, awkward_market, tmp_path)


@pytest.fixture
def model(spark, awkward_market):
    return read_saved_model(spark, awkward_market, SIGNAL_MODEL)


def cut(table: pa.Table, *offsets: int) -> list[pa.Table]:
    return [
        table[start:end]
        for start, end in zip([0, *offsets], [*offsets, len(table)], strict=True)
    ]


def test_quote_upserts_match_batch_query(replay):
    writer = stream_quote_upserts(replay.stream("quotes"), replay.output)
    replay.run(writer, cut(replay.table("quotes"), 0, 1, 700), fail_at="quotes")
    assert_same_rows(
        replay.result("quotes"), run_sql(quotes_sql.CURRENT_QUOTES, replay.market)
    )


def test_signal_snapshot_matches_batch_query(replay, model):
    writer = keep_signal_board(replay.stream("quotes"), model, replay.output)
    replay.run(writer, cut(replay.table("quotes"), 700, -3), fail_at="board")
    expected_sql = f"""
        SELECT ticker, quote_date, ret_1d, moving_avg, volatility, signal
        FROM ({quotes_sql.QUOTE_INDICATORS})
        LEFT JOIN ({quotes_sql.SCORE_ALL_QUOTES}) USING (ticker, quote_date)
        QUALIFY quote_date = max(quote_date) OVER (PARTITION BY ticker)"""
    assert_same_rows(replay.result("board"), run_sql(expected_sql, replay.market))


def test_basket_totals_match_batch_query(replay, spark):
    requests = read_table(spark, replay.market, "form_requests")
    writer = keep_basket_totals(replay.stream("quotes"), requests, replay.output)
    replay.run(writer, cut(replay.table("quotes"), 700, -3), fail_at="totals")
    assert_same_rows(
        replay.result("totals"), run_sql(requests_sql.BASKET_TOTALS, replay.market)
    )


def test_each_request_is_answered_or_marked_unanswered_exactly_once(
    replay, spark, model
):
    quotes = read_table(spark, replay.market, "quotes")
    requests = replay.table("form_requests")
    writer = answer_requests(
        replay.stream("form_requests"), quotes, model, replay.output
    )
    replay.run(writer, cut(requests, 1, 100), fail_at="unanswered")

    answers = run_sql(requests_sql.FORM_ANSWERS, replay.market)
    assert_same_rows(replay.result("answers"), answers)
    unanswered = requests.filter(
        ~pc.field("request_id").isin(answers["request_id"].unique())
    )
    assert_same_rows(replay.result("unanswered"), unanswered)


def test_price_labels_preserve_symbol_history_across_batches(replay, as_if_large):
    prices = replay.table("prices").sort_by("price_id")
    writer = label_arriving_prices(replay.stream("prices"), replay.output)
    replay.run(writer, cut(prices, 30, 1_500, 1_600), fail_at="history")

    pdf = prices.to_pandas().dropna(subset="symbol")
    filled_close = pdf.groupby("symbol").close_price.ffill()
    lagged_close = filled_close.groupby(pdf.symbol).shift(63)
    pdf = pdf.assign(ret_3m=filled_close / lagged_close - 1)[
        lagged_close.fillna(0) != 0
    ]
    expected = zip(pdf.price_id, pdf.symbol, pdf.trade_date, pdf.ret_3m, strict=True)
    assert_same_rows(replay.result("labels").drop("label"), expected)


def test_out_of_order_price_files_are_merged_exactly_once(replay):
    lines = replay.table("csv_lines")
    is_late = pc.field("file_name").isin(["new.csv", "broken.csv"])
    writer = merge_price_lines(replay.stream("csv_lines"), replay.output)
    replay.run(
        writer, [lines.filter(~is_late), lines.filter(is_late)], fail_at="prices"
    )

    expected_sql = f"""
        SELECT * EXCLUDE (line_id, file_name), line_id, file_name, count(*) OVER same_day
        FROM ({deliveries_sql.LOAD_PRICE_FILES}) WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
        WINDOW same_day AS (PARTITION BY symbol, trade_date)
        QUALIFY line_id = max(line_id) OVER same_day"""
    assert_same_rows(replay.result("prices"), run_sql(expected_sql, replay.market))
    is_record = (pc.field("line_no") > 1) & (pc.field("line_text") != "")
    n_merged = replay.result("prices").agg(F.sum("n_lines")).first()[0]
    n_records = len(lines.filter(is_record & (pc.field("file_kind") == "prices")))
    assert n_merged + replay.result("rejected").count() == n_records


def test_landing_csv_files_are_parsed_with_per_file_headers(replay, spark):
    writer = stream_price_files(spark, str(replay.landing), replay.output).trigger(
        availableNow=True
    )
    # The line "cut,off" is intentionally malformed.
    files = {
        "z.csv": [PRICE_HEADER, *make_price_lines("A", [1.0, 2.0]), "cut,off"],
        "correction.csv": ["close,date,symbol", f"5,{day(1)},A"],
    }
    for name, lines in files.items():
        (replay.landing / name).write_text("\n".join(lines))
        writer.start().awaitTermination()
    writer.start().awaitTermination()

    prices = replay.result("prices").select(
        "trade_date", "close_price", "volume", "n_lines"
    )
    assert collect_sorted_tuples(prices) == [
        (day(0), 1.0, 10.0, 1),
        (day(1), 5.0, None, 2),
    ]
    assert collect_sorted_tuples(
        replay.result("rejected").select("line_no", "reason")
    ) == [(4, "bad_shape")]


@pytest.mark.parametrize(
    ("source", "job", "most_rows"),
    [
        ("quotes", keep_signal_board, 2),
        ("quotes", score_with_newest_model, 2),
        ("quotes", keep_basket_totals, 20),
        ("prices", label_arriving_prices, 2),
        ("csv_lines", merge_price_lines, 1),
    ],
)
def test_small_batch_has_bounded_write_amplification(
    spark, medium_market, tmp_path, model, source, job, most_rows
):
    replay = StreamReplayer(spark, medium_market, tmp_path)
    table = replay.table(source)
    if source == "csv_lines":
        late_rows = [
            (2**40 + n, "late.csv", "prices", n + 1, text)
            for n, text in enumerate(LATE_FILE)
        ]
        batches = [
            table,
            pa.table(list(zip(*late_rows, strict=True)), schema=table.schema),
        ]
    else:
        batches = cut(
            table.sort_by("quote_date" if source == "quotes" else "price_id"), -1
        )
    extra_args = {
        keep_signal_board: [model],
        score_with_newest_model: [model, f"{tmp_path}/models"],
        keep_basket_totals: [read_table(spark, medium_market, "form_requests")],
    }
    writer = job(
        replay.stream(source), *extra_args.get(job, []), replay.output
    ).trigger(availableNow=True)
    row_counts = []
    for batch in batches:
        replay.land(batch)
        writer.start().awaitTermination()
        row_counts.append(count_written_rows(replay.output))
    assert row_counts[0] > 5_000 and 0 < row_counts[1] - row_counts[0] <= most_rows


@pytest.fixture
def downloads(frame):
    """Return quotes for six stocks over 260 days, ordered by date."""
    rng = random.Random(4)
    fetched_at = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (
            day_offset * 10 + stock_id,
            f"S{stock_id}",
            day(day_offset),
            *[close] * 5,
            1,
            fetched_at,
        )
        for stock_id in range(6)
        for day_offset, close in enumerate(random_walk(rng, 260))
    ]
    return frame(SCHEMAS["quotes"], sorted(rows))


def test_rejected_model_does_not_trigger_refit_on_next_batch(
    replay, spark, downloads, model, tmp_path, monkeypatch
):
    mock_fit = Mock(return_value=replace(model, classes=LabelCodes(("x", "y", "z"))))
    monkeypatch.setattr("trendloom.streaming.retraining.fit_signal_model", mock_fit)
    writer = retrain_on_quote_growth(
        replay.stream("quotes"), f"{tmp_path}/models", replay.output
    )
    fit_counts = []
    for batch in cut(downloads.toArrow(), 6 * 140, 6 * 141):
        replay.land(batch)
        writer.trigger(availableNow=True).start().awaitTermination()
        fit_counts.append(mock_fit.call_count)
    assert (
        fit_counts == [1, 1, 2]
        and get_current_version(spark, f"{tmp_path}/models") is None
    )
