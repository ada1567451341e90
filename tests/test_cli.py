import pyarrow.parquet as pq
import pytest

from tests.markets import PRICE_HEADER, make_price_lines
from tests.support import assert_matches_sql
from trendloom.cli import main
from trendloom.plans import quotes_sql
from trendloom.sources.store import VersionedTable

pytestmark = pytest.mark.usefixtures("spark")

DECEMBER_ARGS = ["--start", "2023-12-01", "--end", "2024-01-01"]


def test_index_basket_and_signals_commands(spark, awkward_market, tmp_path):
    quotes_path, models_path = (
        f"{awkward_market}/{name}.parquet" for name in ("quotes", "saved_models")
    )
    args_by_form = {
        "index": [quotes_path],
        "basket": [quotes_path, "FLAT, FLAT"],
        "signals": [quotes_path, models_path, "FLAT,?"],
    }
    for form, args in args_by_form.items():
        main(["--save", f"{tmp_path}/{form}", form, *args, *DECEMBER_ARGS])
    index, basket, signals = (
        spark.read.parquet(f"{tmp_path}/{form}").toPandas() for form in args_by_form
    )
    assert (len(index), len(basket), len(signals)) == (31, 31, 11)
    assert basket.basket_close.max() == 200


def test_query_prints_result(awkward_market, capsys):
    main(["--show", "50", "query", "ticker_attrition", awkward_market])
    assert "short_history" in capsys.readouterr().out


def test_query_accepts_output_and_date_options(spark, awkward_market, tmp_path):
    main(
        [
            "query",
            "fit_feature_scaler",
            awkward_market,
            "--output",
            f"{tmp_path}/scaler",
        ]
    )
    assert VersionedTable(spark, f"{tmp_path}/scaler").read().count() == 5
    as_of_args = ["trailing_year_quotes", awkward_market, "--as-of", "2023-10-01"]
    main(["--save", f"{tmp_path}/year", "query", *as_of_args])
    assert (
        str(max(pq.read_table(f"{tmp_path}/year")["quote_date"].to_pylist()))
        == "2023-09-30"
    )
    with pytest.raises(SystemExit, match="does not take --cut"):
        main(["query", *as_of_args, "--cut", "2023-10-01"])


def test_evaluates_trained_model_on_different_dataset(
    small_market, medium_market, tmp_path
):
    def get_input_paths(data_dir):
        return [
            f"{data_dir}/{name}.parquet"
            for name in ("prices", "fundamentals", "securities")
        ]

    main(["train", *get_input_paths(small_market), f"{tmp_path}/trained"])
    evaluate_args = [
        "evaluate",
        f"{tmp_path}/trained",
        *get_input_paths(medium_market),
        f"{tmp_path}/evaluated",
    ]
    main(["--save", f"{tmp_path}/result", *evaluate_args])
    (result,) = pq.read_table(f"{tmp_path}/result").to_pylist()
    assert result["n_rows"] > 10_000 and result["accuracy"] > 0.9


def test_merges_two_quote_batches_into_persistent_store(
    spark, awkward_market, tmp_path
):
    quotes = pq.read_table(f"{awkward_market}/quotes.parquet")
    model_args = ["--model", f"{awkward_market}/saved_models.parquet"]
    batches = [("one", quotes[:700], []), ("two", quotes[700:], model_args)]
    for name, batch, options in batches:
        pq.write_table(batch, tmp_path / name)
        main(["merge-quotes", f"{tmp_path}/{name}", f"{tmp_path}/store", *options])
    expected = {
        "quotes": quotes_sql.CURRENT_QUOTES,
        "signals": quotes_sql.SCORE_ALL_QUOTES,
    }
    for name, sql in expected.items():
        assert_matches_sql(
            VersionedTable(spark, f"{tmp_path}/store/{name}").read(),
            sql,
            awkward_market,
        )


def test_scheduled_update_defers_rows_from_cutoff_onward(
    spark, awkward_market, tmp_path
):
    input_paths = [
        f"{awkward_market}/{name}.parquet"
        for name in ("quotes", "form_requests", "saved_models")
    ]
    main(
        [
            "update",
            *input_paths,
            str(tmp_path),
            "--cut-off",
            "2024-01-10T23:59:59.999999",
        ]
    )
    assert VersionedTable(spark, f"{tmp_path}/answers").read().isEmpty()
    assert not VersionedTable(spark, f"{tmp_path}/signals").read().isEmpty()


@pytest.mark.parametrize(
    ("command", "table"), [("merge-prices", "prices"), ("append-returns", "returns")]
)
def test_loads_price_files_incrementally(
    spark, awkward_market, tmp_path, command, table
):
    args = [command, f"{tmp_path}/new.csv", f"{tmp_path}/store"]
    with pytest.raises(SystemExit, match="needs --history"):
        main(args)
    for first_day, options in (
        (0, ["--history", f"{awkward_market}/prices.parquet"]),
        (1, []),
    ):
        (tmp_path / "new.csv").write_text(
            "\n".join([PRICE_HEADER, *make_price_lines("A", [0.125], first_day)])
        )
        main([*args, *options])
    stored_df = VersionedTable(spark, f"{tmp_path}/store/{table}").read()
    assert stored_df.where("close_price = 0.125").count() == 2 < stored_df.count()


def test_load_and_watch_commands_ingest_files(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The last line is intentionally malformed.
    (landing_dir / "a.csv").write_text(
        "\n".join([PRICE_HEADER, *make_price_lines("A", [1.0]), "cut,off"])
    )
    main(["load", "prices", str(landing_dir), f"{tmp_path}/loaded"])
    assert "bad_shape" in capsys.readouterr().out
    main(["watch-prices", str(landing_dir), f"{tmp_path}/watched", "--once"])
    assert VersionedTable(spark, f"{tmp_path}/watched/prices").read().count() == 1
