import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.markets import make_edge_case_tables, write_market
from tests.support import LARGE_RUN_CONF, day, session_settings
from trendloom.operators.frames import create_literal_frame
from trendloom.session import build_session
from trendloom.sources.tables import SCHEMAS

_NOW = datetime(2023, 6, 1, tzinfo=UTC)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_market() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_market() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory: pytest.TempPathFactory, small_market: str) -> str:
    return write_market(
        tmp_path_factory.mktemp("awkward"), small_market, make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory: pytest.TempPathFactory, small_market: str) -> str:
    return write_market(tmp_path_factory.mktemp("empty"), small_market, {})


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build a DataFrame from a schema and rows."""
    return lambda schema, rows: create_literal_frame(spark, rows, schema)


@pytest.fixture(scope="session")
def quotes_of(frame: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Build a quotes DataFrame from each ticker's closing prices, keyed by day number."""

    def build(**closes: dict[int, float | None]) -> DataFrame:
        quotes = [
            (ticker, *quote)
            for ticker, series in closes.items()
            for quote in series.items()
        ]
        rows = [
            (i, ticker, day(n), *[close] * 5, 1, _NOW)
            for i, (ticker, n, close) in enumerate(quotes)
        ]
        return frame(SCHEMAS["quotes"], rows)

    return build


@pytest.fixture(scope="session")
def requests_of(frame: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Build requests for one form from (raw ticker list, start day number) pairs."""

    def build(form: str, *requests: tuple[str, int]) -> DataFrame:
        indexed = enumerate(requests)
        rows = [
            (i, form, tickers, day(start), None, _NOW)
            for i, (tickers, start) in indexed
        ]
        return frame(SCHEMAS["form_requests"], rows)

    return build


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    configure(LARGE_RUN_CONF)
