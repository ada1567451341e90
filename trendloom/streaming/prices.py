"""Streaming jobs that label price rows and ingest price files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trendloom.functions.dates import format_year_month
from trendloom.functions.missing import all_not_null, nan_to_null
from trendloom.functions.returns import HORIZONS, return_label
from trendloom.jobs.price_history import DAY_KEY, PRICE_BAR_COLUMNS
from trendloom.market.prices import add_trailing_returns
from trendloom.operators.frames import cached
from trendloom.operators.picks import last_per_key
from trendloom.operators.skew import split_in_order
from trendloom.operators.windows import get_series_tails
from trendloom.sources.csv_files import number_lines, watch_csv_files
from trendloom.sources.deliveries import ACCEPTED, REJECTIONS, check_lines
from trendloom.sources.store import VersionedTable
from trendloom.streaming.batches import foreach_batch

# Line ids are offset by the batch id times this, so that later files take precedence.
_LINE_IDS_PER_BATCH = 2**40


def label_arriving_prices(prices: DataFrame, output: str) -> DataStreamWriter:
    """Append each price row's three-month return and label to ``output/labels``.

    Batches must arrive in ``price_id`` order. The state is the tail of each symbol's series, stored
    in ``output/history``; unlike per-key state, a table lets a skewed symbol be split across tasks.
    A batch reads and writes only the state of the symbols it contains.
    """
    spark = prices.sparkSession
    labels_table = VersionedTable(spark, f"{output}/labels")
    history_table = VersionedTable(spark, f"{output}/history", keys=["ticker"])
    order_by = ["price_id"]
    lookback = HORIZONS["ret_3m"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ticker = F.col("symbol").alias("ticker")
        is_new = F.lit(True).alias("is_new")
        rows = nan_to_null(batch).select(
            "price_id", ticker, "trade_date", "close_price", is_new
        )
        rows = rows.filter(F.col("ticker").isNotNull())
        if history_table.exists():
            history = history_table.read_like(rows, "ticker").select(
                "ticker", F.inline("tail")
            )
            rows = rows.unionByName(history, allowMissingColumns=True)

        series = split_in_order(rows, ["ticker"], order_by)
        labelled = (
            add_trailing_returns(series, order_by, {"ret_3m": lookback})
            .filter(F.col("is_new") & F.col("ret_3m").isNotNull())
            .select("price_id", "ticker", "trade_date", "ret_3m")
            .withColumn("label", return_label(F.col("ret_3m")))
        )
        # Update the history last, so a replayed batch never writes labels using itself as history.
        labels_table.append(labelled, batch_id)
        tails = get_series_tails(
            rows, ["ticker"], order_by, lookback, filled="close_price"
        )
        tail = F.collect_list(F.struct("price_id", "close_price")).alias("tail")
        history_table.upsert(tails.groupBy("ticker").agg(tail), batch_id=batch_id)

    return foreach_batch(prices, output, process_batch)


def stream_price_files(
    spark: SparkSession, landing_dir: str, output: str
) -> DataStreamWriter:
    """Merge each price CSV file that arrives under ``landing_dir``; see ``merge_price_lines``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(
            batch, "prices", first_id=batch_id * _LINE_IDS_PER_BATCH + 1
        )
        _merge_lines(lines, output, batch_id)

    return foreach_batch(watch_csv_files(spark, landing_dir), output, process_batch)


def merge_price_lines(lines: DataFrame, output: str) -> DataStreamWriter:
    """Merge a stream of complete price files, given as numbered lines, into ``output/prices``.

    The table has one row per symbol and day, taken from the line with the highest ``line_id``, and
    counts that day's lines in ``n_lines``. Invalid lines are written to ``output/rejected``.
    """
    return foreach_batch(
        lines, output, lambda batch, batch_id: _merge_lines(batch, output, batch_id)
    )


def _merge_lines(lines: DataFrame, output: str, batch_id: int) -> None:
    spark = lines.sparkSession
    prices_table = VersionedTable(
        spark, f"{output}/prices", format_year_month("trade_date"), DAY_KEY
    )
    rejected_table = VersionedTable(spark, f"{output}/rejected")

    status = F.col("status")
    is_valid = (status == ACCEPTED) & all_not_null(DAY_KEY)
    reason = (
        F.when(status == ACCEPTED, "no_symbol_or_date")
        .otherwise(status)
        .alias("reason")
    )
    line_count = F.lit(1).cast("bigint").alias("n_lines")
    with cached(check_lines(lines, "prices")) as checked_lines:
        invalid_lines = checked_lines.filter(
            status.isin(ACCEPTED, *REJECTIONS) & ~is_valid
        )
        rejected_table.append(
            invalid_lines.select("file_name", "line_no", reason, "line_text"), batch_id
        )
        columns = [*DAY_KEY, *PRICE_BAR_COLUMNS, "line_id", "file_name", line_count]
        prices_table.merge(
            checked_lines.filter(is_valid).select(*columns),
            _deduplicate_daily_prices,
            batch_id,
        )


def _deduplicate_daily_prices(rows: DataFrame) -> DataFrame:
    deduplicated = last_per_key(
        rows, DAY_KEY, ["line_id"], F.sum("n_lines").alias("total")
    )
    return deduplicated.withColumn("n_lines", F.col("total")).drop("total")
