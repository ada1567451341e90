import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples
from trendloom.functions.dates import to_utc_date
from trendloom.functions.missing import all_not_null, nan_to_null, require_columns
from trendloom.functions.returns import return_label, simple_return
from trendloom.functions.sums import stable_sum


def evaluate(frame, data_type, cases, column_fn):
    df = frame(f"place int, x {data_type}", list(enumerate(cases)))
    results = dict(df.select("place", column_fn(F.col("x"))).collect())
    return {case: results[index] for index, case in enumerate(cases)}


def test_return_label_thresholds_are_exclusive(frame):
    expected = {
        0.21: "StrongBuy",
        0.2: "Buy",
        0.1: "Hold",
        -0.1: "Hold",
        -0.2: "Sell",
        -0.21: "StrongSell",
        math.nan: "Hold",
        None: "Hold",
    }
    assert evaluate(frame, "double", expected, return_label) == expected


def test_return_from_100_to_110_is_buy_and_return_from_zero_is_null(frame):
    def compute_return(base_price):
        return simple_return(F.lit(110.0), base_price)

    expected = {100.0: 0.10000000000000009, 0.0: None, None: None}
    assert evaluate(frame, "double", expected, compute_return) == expected
    assert evaluate(
        frame, "double", [100.0], lambda x: return_label(compute_return(x))
    ) == {100.0: "Buy"}


def test_to_utc_date_ignores_session_time_zone(frame, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    expected = {
        datetime(2024, 1, 1, 23, 59, 59, 999_999, tzinfo=UTC): date(2024, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC): date(1969, 12, 31),
    }
    assert (
        evaluate(frame, "timestamp", expected, lambda _: to_utc_date("x")) == expected
    )


def test_drops_null_and_nan_rows_with_dotted_column_name(frame):
    df = frame(
        "`a.b` double, text string",
        [(None, ""), (math.nan, ""), (0.0, ""), (1.0, None)],
    )
    assert collect_sorted_tuples(nan_to_null(df).filter(all_not_null(df.columns))) == [
        (0.0, "")
    ]


def test_require_columns_reports_missing_columns(frame):
    with pytest.raises(ValueError, match="prices lacks required columns: b, c"):
        require_columns(frame("a int", []), ["a", "b", "c"], "prices")


def test_stable_sum_is_independent_of_partitioning(frame):
    rng = random.Random(1)
    values = [rng.gauss(0, 1) * 10 ** rng.randint(-4, 4) for _ in range(5_000)]
    df = frame("x double", [(value,) for value in values])
    sums = {df.repartition(n).agg(stable_sum(F.col("x"))).first()[0] for n in (1, 3, 7)}
    assert len(sums) == 1
    assert sums.pop() == pytest.approx(math.fsum(values), rel=1e-15)
