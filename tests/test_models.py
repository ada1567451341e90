"""Test voting classifier scoring, input validation and persistence."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_sorted_tuples
from trendloom.market.answers import requested_signals
from trendloom.ml.labels import LabelCodes
from trendloom.ml.members import BoostedTrees, Forest, Tree
from trendloom.ml.model import VotingModel
from trendloom.ml.saved_models import (
    SIGNAL_MODEL,
    TREND_MODEL,
    load_model,
    serialize_model,
    read_model,
    read_saved_model,
    save_model,
)
from trendloom.ml.scaler import Scaler
from trendloom.sources.tables import read_table

STUMP = Tree(
    feature=np.array([0, -1, -1]),
    threshold=np.array([1.0, 0.0, 0.0]),
    low_child=np.array([2, -1, -1]),
    high_child=np.array([1, -1, -1]),
    value=np.array([[0, 0, 0], [0.1, 0.2, 0.7], [0.2, 0.4, 0.4]]),
)
MODEL = VotingModel(
    name="stump",
    scaler=Scaler(features=("x",), means=(10.0,), scales=(2.0,)),
    classes=LabelCodes(("a", "b", "c")),
    members={"forest": Forest((STUMP,))},
)


def test_threshold_value_goes_to_low_child_and_tie_picks_lowest_label_code(frame):
    scored_df = MODEL.score(frame("x double", [(12.0,), (12.5,)]))
    expected = [(12.0, "b", 0.4), (12.5, "c", 0.7)]
    assert_same_rows(scored_df.select("x", "predicted", "probability"), expected)


def test_rejects_input_with_missing_feature_column(frame):
    with pytest.raises(ValueError, match="model 'stump' lacks required columns: x"):
        MODEL.score(frame("y double", []))


def test_signals_require_model_with_indicator_features(spark, small_market):
    requests_df = read_table(spark, small_market, "form_requests")
    quotes_df = read_table(spark, small_market, "quotes")
    with pytest.raises(ValueError, match="signals are made from"):
        requested_signals(
            requests_df, quotes_df, read_saved_model(spark, small_market, TREND_MODEL)
        )


def test_unknown_model_raises_lookup_error(spark, small_market):
    with pytest.raises(LookupError, match="absent"):
        read_saved_model(spark, small_market, "absent")


@pytest.mark.parametrize("name", [TREND_MODEL, SIGNAL_MODEL])
def test_model_serialization_round_trips(spark, small_market, name):
    original_df = read_table(spark, small_market, "saved_models").filter(
        f"model_name = '{name}'"
    )
    serialized_df = serialize_model(spark, read_saved_model(spark, small_market, name))
    assert collect_sorted_tuples(
        serialized_df.select(original_df.columns)
    ) == collect_sorted_tuples(original_df)


def test_save_overwrites_existing_model(spark, frame, tmp_path):
    save_model(spark, replace(MODEL, name="earlier"), str(tmp_path))
    save_model(spark, MODEL, str(tmp_path))
    loaded = read_model(spark, str(tmp_path))
    df = frame("x double", [(12.0,), (12.5,)])
    assert (loaded.name, loaded.scaler, loaded.classes) == (
        MODEL.name,
        MODEL.scaler,
        MODEL.classes,
    )
    assert collect_sorted_tuples(loaded.score(df)) == collect_sorted_tuples(
        MODEL.score(df)
    )


def test_boosted_member_without_trees_predicts_uniform_probabilities(spark, frame):
    members = {**MODEL.members, "boosted": BoostedTrees((), (), n_classes=3)}
    loaded = load_model(serialize_model(spark, replace(MODEL, members=members)))
    scored_df = loaded.score(frame("x double", [(20.0,)]))
    assert_same_rows(scored_df.select("probability"), [((0.7 + 1 / 3) / 2,)])
