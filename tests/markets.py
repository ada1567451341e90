"""A small synthetic market dataset with every data quality issue the jobs must handle.

The data is skewed: one symbol has over a third of the price rows, most of them on a single day.
IDs use all 64 bits and are unrelated to storage order. The malformed CSV lines are intentional.
"""

import random
from datetime import UTC, date, datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import day

NAN = float("nan")

PRICE_HEADER = "date,symbol,open,close,low,high,volume"
REPORT_HEADER = (
    "Ticker Symbol,Period Ending,Total Revenue,Net Income,Total Equity,"
    "Earnings Per Share,Shares Outstanding"
)
LISTING_HEADER = (
    "Ticker symbol,Security,GICS Sector,GICS Sub Industry,Headquarters,Date first added"
)


def write_market(
    output_dir: Path, template_dir: str, tables: dict[str, list[tuple]]
) -> str:
    """Write Parquet tables using the schemas in ``template_dir`` and copy its saved models."""
    training_inputs = ("prices", "fundamentals", "report_releases", "securities")
    for name in (*training_inputs, "quotes", "form_requests", "csv_lines"):
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        random.Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    models = pq.read_table(f"{template_dir}/saved_models.parquet")
    pq.write_table(models, output_dir / "saved_models.parquet")
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the synthetic market rows, keyed by table name."""
    rng = random.Random(7)
    tables = {
        "prices": _with_ids(_make_prices(rng), rng),
        "fundamentals": _with_ids(_make_fundamentals(), rng),
        "securities": _with_ids(_make_securities(), rng),
        "quotes": _make_quotes(rng),
        "form_requests": _with_ids(_make_requests(), rng),
        "csv_lines": _with_ids(_make_csv_lines(rng), rng),
    }
    release_dates = cycle([day(95), None, day(10), day(400), day(385)])
    releases = [
        (report[0], next(release_dates)) for report in tables["fundamentals"][1:]
    ]
    return tables | {"report_releases": releases}


def random_walk(
    rng: random.Random, length: int, volatility: float = 0.025
) -> list[float]:
    """Generate a random walk of closing prices, rounded to the nearest cent."""
    price, closes = 100.0, []
    for _ in range(length):
        price *= 1 + rng.gauss(0, volatility)
        closes.append(round(price, 2))
    return closes


def make_price_lines(symbol: str, closes: list[float], first_day: int = 0) -> list[str]:
    """Return CSV lines whose columns match ``PRICE_HEADER``."""
    return [
        f"{day(first_day + i)},{symbol},1,{close},1,1,10"
        for i, close in enumerate(closes)
    ]


def _with_ids(rows: list[tuple], rng: random.Random) -> list[tuple]:
    ids = sorted(rng.getrandbits(64) - 2**63 for _ in rows)
    return [(row_id, *row) for row_id, row in zip(ids, rows, strict=True)]


def _maybe_corrupt(
    value: float | None, rng: random.Random, error_rate: float
) -> float | None:
    return rng.choice([None, NAN, 0.0]) if rng.random() < error_rate else value


def _make_prices(rng: random.Random) -> list[tuple]:
    lengths = {
        "PLAIN": 420,
        "TWICE": 200,
        "plain": 300,
        "NOREPORT": 260,
        "UNLISTED": 30,
    }
    lengths |= {
        "GAPPY": 260,
        "NOSECTOR": 20,
        "JUSTSHORT": 252,
        "JUSTLONG": 253,
        None: 20,
    }
    series = {
        symbol: list(enumerate(random_walk(rng, n))) for symbol, n in lengths.items()
    }
    series["FLAT"] = [(i, 5.0) for i in range(330)]
    series["BLANK"] = [(i, None) for i in range(270)]
    hot_key_closes = random_walk(rng, 1_700)
    hot_key_closes[500:1_000] = [None] * 500
    series["BUSY"] = [
        (i // 4 if i < 400 or i > 1_500 else 100, p)
        for i, p in enumerate(hot_key_closes)
    ]

    rows = []
    for symbol, closes in series.items():
        error_rate = 0 if symbol in ("JUSTSHORT", "JUSTLONG") else 0.02
        for day_offset, close in closes:
            trade_date = None if rng.random() < error_rate / 2 else day(day_offset)
            open_price, close_price, volume = (
                _maybe_corrupt(value, rng, error_rate) for value in (1.0, close, 9.0)
            )
            delay = rng.choice([0] * 30 + [3])
            arrival_time = day_offset + delay + rng.random() * (symbol != "BUSY")
            rows.append(
                (
                    arrival_time,
                    (symbol, trade_date, open_price, close_price, 1.0, 1.0, volume),
                )
            )
    return [row for _, row in sorted(rows, key=lambda pair: pair[0])]


def _make_fundamentals() -> list[tuple]:
    financials = (1e9, 1e8, 5e8, 2.5, 4e7)
    tickers = [
        "PLAIN",
        "TWICE",
        "UNLISTED",
        "NOSECTOR",
        "JUSTSHORT",
        "JUSTLONG",
        "FLAT",
        "BLANK",
    ]
    rows = [
        (ticker, day(60), *financials, 10.0 + i, 0.1 * i)
        for i, ticker in enumerate(tickers)
    ]
    return [
        *rows,
        ("GAPPY", day(0), *financials, NAN, 0.2),
        ("GAPPY", day(100), *financials, 12.0, 0.2),
        ("plain", None, *financials, 8.0, 0.2),
        ("BUSY", day(100), *financials, -40.0, 3.0),
        *(
            ("BUSY", period, *financials, 1.0, 1.0)
            for period in (day(5), day(380), day(380), None)
        ),
        ("PLAIN", day(200), *financials, 99.0, None),
        (None, day(0), *financials, 1.0, 1.0),
    ]


def _make_securities() -> list[tuple]:
    sectors = [
        ("PLAIN", "Energy"),
        ("TWICE", "Energy"),
        ("TWICE", "ENERGY "),
        ("TWICE", None),
    ]
    sectors += [
        ("plain", "Energy"),
        ("NOREPORT", "Energy"),
        ("GAPPY", None),
        ("GAPPY", "Energy"),
    ]
    sectors += [
        ("NOSECTOR", None),
        ("JUSTSHORT", "Food"),
        ("JUSTLONG", "Food"),
        ("BLANK", "Food"),
    ]
    sectors += [("FLAT", "Food"), ("FLAT", "Food"), ("BUSY", "Énergie"), (None, "Food")]
    return [
        (ticker, 'Name, "quoted"', sector, None, "", None) for ticker, sector in sectors
    ]


def _make_quotes(rng: random.Random) -> list[tuple]:
    rows = []
    lengths = {
        "^NYA": 130,
        "PLAIN": 130,
        "plain": 60,
        "TWICE": 130,
        "GAPPY": 130,
        "Łódź": 21,
    }
    for ticker, length in (lengths | {"BRIEF": 20, "FLAT": 60}).items():
        error_rate = {"GAPPY": 0.04, "Łódź": 0}.get(ticker, 0.005)
        for i, close in enumerate(
            random_walk(rng, length, 0 if ticker == "FLAT" else 0.025)
        ):
            quote_date = day(390 - length + i)
            n_downloads = 4 if ticker == "^NYA" else rng.choice([1, 1, 1, 2])
            for _ in range(0 if rng.random() < error_rate else n_downloads):
                delay = timedelta(days=rng.choice([0, 0, 0, 0, 0, 45]), hours=22)
                fetched_at = (
                    datetime.combine(quote_date, datetime.min.time(), UTC) + delay
                )
                price = (
                    close if ticker == "FLAT" else rng.choice([close, close, close + 1])
                )
                bar = (
                    1.0,
                    1.0,
                    1.0,
                    _maybe_corrupt(price, rng, error_rate),
                    _maybe_corrupt(price, rng, error_rate),
                    100,
                )
                rows.append((ticker, quote_date, *bar, fetched_at))
    late_null_update = (
        "PLAIN",
        day(340),
        *[None] * 6,
        datetime(2024, 6, 1, tzinfo=UTC),
    )
    rng.shuffle(rows)
    rows = _with_ids([*rows, late_null_update], rng)
    return rows + rows[::25]


def _make_requests() -> list[tuple]:
    end_of_day = datetime(2024, 1, 10, 23, 59, 59, 999_999, tzinfo=UTC)
    ticker_lists = [
        "PLAIN",
        " PLAIN ,TWICE,,PLAIN, ",
        "GAPPY,PLAIN",
        "NOPE,PLAIN,nope,NOPE",
        "\tPLAIN",
    ]
    ticker_lists += ["Łódź,BRIEF,FLAT,plain", "FLAT,FLAT", "^NYA", " , ", "", None]
    date_ranges = [
        (None, None),
        (day(300), None),
        (None, day(330)),
        (day(330), day(330)),
    ]
    date_ranges += [
        (day(350), day(300)),
        (date(1900, 1, 1), date(9999, 1, 1)),
        (day(0), day(9)),
    ]
    rows = [
        (form, tickers, *date_range, end_of_day)
        for form in ("basket", "signals")
        for tickers in ticker_lists
        for date_range in date_ranges
    ]
    rows += [
        ("index", "IGNORED", *date_range, end_of_day) for date_range in date_ranges
    ]
    rows += [
        ("signals", "GAPPY", day(i), day(i + 30), end_of_day) for i in range(260, 360)
    ]
    return [*rows, ("Basket", "PLAIN,NOPE", None, None, end_of_day)]


def _make_csv_lines(rng: random.Random) -> list[tuple]:
    numbers = [
        "1e3",
        "+.5",
        "5.",
        "-1E-2",
        "1e999",
        "1d",
        "0x10",
        " 1",
        "١٢",
        "Infinity",
        "NA",
    ]
    numbers += ['"N/A"', '"7"', "1.2.3", "9" * 18, "9" * 19, "9" * 400, "-", "nan"]
    dates = [
        "2023-02-30",
        "2023-2-03",
        "0000-01-01",
        "2024-02-29",
        "2024-02-29 ",
        "null",
    ]
    dates += ["20230101"]
    symbols = ['"A', 'A"B', '"A"B', '"A""B"', "", '""']
    report = "2022-12-31,1,2,3,4,5"
    files = {
        ("new.csv", "prices"): [
            PRICE_HEADER,
            *make_price_lines("NEW", random_walk(rng, 330)),
            *make_price_lines("BARE", random_walk(rng, 300)),
            *make_price_lines("HOLED", random_walk(rng, 260)),
        ],
        ("known.csv", "prices"): [
            PRICE_HEADER,
            *make_price_lines("PLAIN", random_walk(rng, 30), first_day=410),
            *make_price_lines("BUSY", random_walk(rng, 9), first_day=422) * 2,
            *make_price_lines("BLANK", [1.0, 2.0], first_day=280),
        ],
        ("broken.csv", "prices"): [
            PRICE_HEADER,
            *(f"{day(500)},PLAIN,1,{number},1,1,1" for number in numbers),
            *(f"{text},PLAIN,1,1,1,1,1" for text in dates),
            *(f"{day(501)},{symbol},1,1,1,1,1" for symbol in symbols),
            *["", PRICE_HEADER, ",,,,,,", ",,,,,,,", f"{day(1)},CUT"],
        ],
        ("reordered.csv", "prices"): [
            '"close","a.b",close,symbol,"date"',
            f"1,x,junk,ODD,{day(1)}",
        ],
        ("no-close.csv", "prices"): ["date,symbol,Close,n", f"{day(1)},ODD,junk,+12"],
        ("bad-header.csv", "prices"): ['date,"symbol', 'date,"symbol', "a,b"],
        ("blank-header.csv", "prices"): ["", "", "a"],
        ("no-header.csv", "prices"): [None, f"{day(1)},ODD,1,1,1,1,1", ""],
        ("only-header.csv", "prices"): [PRICE_HEADER],
        ("bare.csv", "fundamentals"): [REPORT_HEADER, f"BARE,{report}"],
        ("full.csv", "fundamentals"): [
            f"{REPORT_HEADER},P/E,ROE",
            *(f"NEW,{report},{pe},0.1" for pe in ("x", 9, 1)),
            f"HOLED,{report},NA,0.1",
            f"BARE,{report},5,0.3",
        ],
        ("listed.csv", "securities"): [
            LISTING_HEADER,
            f'NEW,"{'Société ""A"", ' * 3_000}",Food,,"Town, Land",2001-02-03',
            *(f"{ticker}, padded ,Energy,NA,," for ticker in ("BARE", "HOLED", "NEW")),
        ],
        ("notes.csv", "other"): ["a,b", "1,", "2,3"],
    }
    return [
        (file_name, kind, line_no, text)
        for (file_name, kind), lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]
