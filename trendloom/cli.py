"""Command-line interface. Cluster configuration comes from ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from trendloom.jobs.ingest import Deliveries, InferredFiles
from trendloom.jobs.price_history import DailyPriceTable, ReturnsTable
from trendloom.jobs.quote_store import QuoteStore, SignalTable
from trendloom.jobs.schedule import run_update
from trendloom.jobs.scoring import evaluate_trained_model
from trendloom.jobs.training import train_signal_model, train_trend_model
from trendloom.market import answers
from trendloom.market.quotes import current_quotes
from trendloom.ml.metrics import accuracy_by
from trendloom.ml.saved_models import SIGNAL_MODEL, read_model
from trendloom.operators.frames import create_literal_frame
from trendloom.plans.catalog import discover_queries
from trendloom.session import build_session
from trendloom.sources.deliveries import LAYOUTS
from trendloom.sources.tables import SCHEMAS, TrainingInputs
from trendloom.streaming.prices import stream_price_files

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# Named query parameters that can be set from the command line.
_QUERY_OPTIONS = ("output", "as_of", "cut", "fill")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save the resulting DataFrame, if any."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trendloom").setLevel(logging.INFO)
    result = options.command(build_session(), options)
    if result is None:
        return
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = discover_queries()[options.name]
    values = vars(options)
    query_kwargs = {
        name: values[name] for name in _QUERY_OPTIONS if values[name] is not None
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters:
        flags = ", ".join(f"--{name.replace('_', '-')}" for name in sorted(unsupported))
        raise SystemExit(f"{options.name} does not take {flags}")
    return query(spark, options.data_dir, **query_kwargs)


def _load_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    loader = Deliveries if options.kind in LAYOUTS else InferredFiles
    return (
        loader(spark, options.table, options.kind).load_files(options.files).rejected()
    )


def _merge_prices(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    history = DailyPriceTable(spark, options.store)
    history.merge(_load_delivered_prices(spark, options, history))
    return history.table.read().groupBy("outcome").count()


def _append_returns(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    returns = ReturnsTable(spark, f"{options.store}/returns")
    return returns.append(_load_delivered_prices(spark, options, returns))


def _load_delivered_prices(
    spark: SparkSession,
    options: argparse.Namespace,
    target: DailyPriceTable | ReturnsTable,
) -> DataFrame:
    """Load price files and return accepted rows, first bootstrapping a new target from history."""
    if not target.table.exists():
        if not options.history:
            raise SystemExit(f"{options.store} is new, so it needs --history")
        target.start(spark.read.parquet(options.history))
    deliveries = Deliveries(spark, f"{options.store}/deliveries", "prices")
    return deliveries.load_files(options.files).accepted()


def _merge_quotes(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    store = QuoteStore(spark, f"{options.store}/quotes")
    downloads = spark.read.parquet(options.quotes)
    if not options.model:
        return store.merge(downloads)
    model = read_model(spark, options.model, SIGNAL_MODEL)
    return SignalTable(spark, f"{options.store}/signals").refresh(
        store, downloads, model
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    downloads, requests = map(spark.read.parquet, (options.quotes, options.requests))
    model = read_model(spark, options.model, SIGNAL_MODEL)
    return run_update(
        downloads, requests, model, options.store, options.cut_off
    ).answers.read()


def _watch_prices(spark: SparkSession, options: argparse.Namespace) -> None:
    writer = stream_price_files(spark, options.landing, options.output)
    trigger = {"availableNow": True} if options.once else {"processingTime": "1 minute"}
    writer.trigger(**trigger).start().awaitTermination()


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result = train_trend_model(
        spark, *_resolve_training_inputs(spark, options), options.output
    )
    return accuracy_by(result.scored, ["subset"])


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    inputs = _resolve_training_inputs(spark, options)
    result = evaluate_trained_model(spark, options.trained, *inputs, options.output)
    return accuracy_by(result.scored.dropna(subset="predicted"), [])


def _resolve_training_inputs(
    spark: SparkSession, options: argparse.Namespace
) -> list[DataFrame | str]:
    paths = (getattr(options, name) for name in TrainingInputs._fields)
    return [
        spark.read.parquet(path) if path.endswith(".parquet") else path
        for path in paths
    ]


def _train_signals(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    quotes = current_quotes(spark.read.parquet(options.quotes))
    return accuracy_by(train_signal_model(quotes, options.output).scored, ["subset"])


def _answer_form(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    fields = (
        1,
        options.form,
        options.tickers,
        options.start,
        options.end,
        datetime.now(UTC),
    )
    request = create_literal_frame(spark, [fields], SCHEMAS["form_requests"])
    quotes = spark.read.parquet(options.quotes)
    if options.form == "signals":
        model = read_model(spark, options.model, SIGNAL_MODEL)
        signals = answers.requested_signals(request, quotes, model)
        return signals.select("ticker", "quote_date", "signal").orderBy(
            "ticker", "quote_date"
        )
    build_series = (
        answers.index_series if options.form == "index" else answers.basket_series
    )
    return build_series(request, quotes).drop("request_id").orderBy("quote_date")


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trendloom", description="Equity analytics on Spark."
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the whole result as Parquet instead"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, help_text: str, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    query = add_command("query", _run_query, "run a named query over a data folder")
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="keep the table or model that the query stores here"
    )
    query.add_argument(
        "--as-of", type=date.fromisoformat, help="the day that ends a trailing year"
    )
    query.add_argument(
        "--cut", type=date.fromisoformat, help="the first day of a forecast's test"
    )
    help_text = "carry the last close over gaps when taking returns"
    query.add_argument("--fill", action=argparse.BooleanOptionalAction, help=help_text)

    load = add_command(
        "load",
        _load_files,
        "add CSV files to a typed table and list the rejected lines",
    )
    load.add_argument(
        "kind", choices=[*LAYOUTS, "any"], help="'any' infers each file's columns"
    )
    load.add_argument("files")
    load.add_argument("table")

    price_commands = {
        "merge-prices": (
            _merge_prices,
            "merge price CSV files into a lasting daily history",
        ),
        "append-returns": (
            _append_returns,
            "extend lasting trailing returns with price CSV files",
        ),
    }
    for name, spec in price_commands.items():
        command = add_command(name, *spec, "files", "store")
        command.add_argument(
            "--history", help="the price table that a new store starts from"
        )

    help_text = "merge downloaded quotes into a lasting store"
    merge = add_command("merge-quotes", _merge_quotes, help_text, "quotes", "store")
    merge.add_argument(
        "--model", help="also refresh the store's signals, and list what changed"
    )

    help_text = "take in new quotes, refresh the signals and answer new requests"
    update = add_command(
        "update", _update, help_text, "quotes", "requests", "model", "store"
    )
    update.add_argument(
        "--cut-off",
        type=_parse_timestamp,
        help="leave later rows to the next run; in UTC",
    )

    help_text = "merge price CSV files into a daily table as they arrive"
    watch = add_command("watch-prices", _watch_prices, help_text, "landing", "output")
    watch.add_argument(
        "--once", action="store_true", help="stop when no new file is left"
    )

    help_text = "train and evaluate the trend model from CSV files or .parquet tables"
    add_command("train", _train, help_text, *TrainingInputs._fields, "output")
    help_text = "score and evaluate other inputs with the model in an output of 'train'"
    add_command(
        "evaluate", _evaluate, help_text, "trained", *TrainingInputs._fields, "output"
    )
    add_command(
        "train-signals",
        _train_signals,
        "train the daily signal model",
        "quotes",
        "output",
    )

    forms = {
        "index": ("show the market index's closes", "quotes"),
        "basket": ("sum the closes of comma-separated tickers", "quotes", "tickers"),
        "signals": (
            "give daily signals for comma-separated tickers",
            "quotes",
            "model",
            "tickers",
        ),
    }
    for name, spec in forms.items():
        form = add_command(name, _answer_form, *spec)
        form.add_argument(
            "--start", type=date.fromisoformat, help="default: 365 days ago"
        )
        form.add_argument(
            "--end", type=date.fromisoformat, help="excluded; default: today"
        )
        form.set_defaults(form=name, tickers=None)
    return parser
