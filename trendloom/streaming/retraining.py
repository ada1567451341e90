"""Streaming scoring and retraining, with new models hot-swapped into the scorer.

Scoring and training are separate streams over the same downloads that share only a model
directory. New models are published atomically, and the scorer checks for one before each batch.
If training is slow or fails, scoring continues with the previous model.
"""

import logging
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trendloom.functions.dates import format_year_month
from trendloom.jobs.quote_store import QuoteStore
from trendloom.jobs.training import fit_signal_model
from trendloom.market.quotes import QUOTE_KEY, is_scorable, labelled_quotes
from trendloom.market.signals import validate_signal_model
from trendloom.ml.ensemble import EnsembleSettings
from trendloom.ml.labels import LabelCodes
from trendloom.ml.metrics import accuracy_by
from trendloom.ml.model import VotingModel
from trendloom.ml.saved_models import read_model, save_model
from trendloom.operators.oversampling import find_undersized_classes
from trendloom.operators.sampling import (
    count_rows_per_class,
    filter_subset,
    train_test_split,
)
from trendloom.scratch import materialize
from trendloom.sources.store import VersionedTable, get_current_version, new_version
from trendloom.streaming.batches import foreach_batch

log = logging.getLogger(__name__)


def score_with_newest_model(
    downloads: DataFrame, first_model: VotingModel, models: str, output: str
) -> DataStreamWriter:
    """Upsert daily signals into ``output/signals``, each tagged with its ``model_version``.

    ``first_model`` is version 0 and is used until a newer one is published to ``models``. A model
    swap does not backfill existing signals; a day is rescored only if a new download affects it.
    """
    validate_signal_model(first_model)
    spark = downloads.sparkSession
    store = QuoteStore(spark, f"{output}/quotes")
    signals_table = VersionedTable(
        spark, f"{output}/signals", format_year_month("quote_date"), QUOTE_KEY
    )

    @lru_cache(maxsize=1)
    def load_model(path: str) -> VotingModel:
        model = read_model(spark, f"{path}/model")
        validate_signal_model(model)
        log.info("now scoring with %s", path)
        return model

    def process_batch(batch: DataFrame, _: int) -> None:
        version = get_current_version(spark, models)
        model = load_model(version.path) if version else first_model
        store.merge(batch)
        scored = model.score(store.indicators_reached_by(batch)).select(
            *QUOTE_KEY,
            F.when(is_scorable(), F.col("predicted")).alias("signal"),
            "probability",
            F.lit(version.number if version else 0).alias("model_version"),
        )
        signals_table.upsert(scored, delete=F.col("signal").isNull())

    return foreach_batch(downloads, output, process_batch)


def retrain_on_quote_growth(
    downloads: DataFrame,
    models: str,
    output: str,
    growth_factor: float = 1.75,
    settings: EnsembleSettings = EnsembleSettings(),
) -> DataStreamWriter:
    """Retrain whenever the quote count grows by ``growth_factor``, and publish to ``models``.

    Growth is measured from the last training attempt, so a rejected model does not trigger a refit
    on the next batch. ``output/growth`` stores the count at that attempt and an upper bound on the
    current count, which lets most batches skip counting the store.
    """
    spark = downloads.sparkSession
    store = QuoteStore(spark, f"{output}/quotes")
    state_path = f"{output}/growth"

    def process_batch(batch: DataFrame, _: int) -> None:
        store.merge(batch)
        state = get_current_version(spark, state_path)
        last_attempt_count, count_upper_bound = (
            (state.notes["n_tried"], state.notes["at_most"]) if state else (0, 0)
        )
        count_upper_bound += batch.count()
        if count_upper_bound > growth_factor * last_attempt_count:
            count_upper_bound = store.table.read().count()
        if count_upper_bound > growth_factor * last_attempt_count:
            last_attempt_count = count_upper_bound
            labelled = materialize(
                labelled_quotes(store.table.read()), "labelled-quotes"
            )
            _train_and_publish_if_above_baseline(
                spark, labelled, models, last_attempt_count, settings
            )
        with new_version(spark, state_path) as version:
            version.notes.update(n_tried=last_attempt_count, at_most=count_upper_bound)

    return foreach_batch(downloads, output, process_batch)


def _train_and_publish_if_above_baseline(
    spark: SparkSession,
    labelled: DataFrame,
    models: str,
    n_quotes: int,
    settings: EnsembleSettings,
) -> None:
    """Train a model and publish it if its held-out mean recall exceeds the random baseline."""
    split = train_test_split(labelled, QUOTE_KEY, seed=settings.seed)
    train = filter_subset(split, "train")
    test = filter_subset(split, "test")
    class_counts = count_rows_per_class(train, "label")
    if len(class_counts) < 2 or find_undersized_classes(class_counts):
        log.info("too few labelled quotes to train on yet: %s", class_counts)
        return

    model = fit_signal_model(train, LabelCodes(tuple(class_counts)), settings)
    recall_by_class = accuracy_by(
        model.score(test).withColumn("truth", F.col("label")), ["truth"]
    )
    mean_recall = recall_by_class.agg(F.avg("accuracy")).first()[0]
    if mean_recall <= 1 / len(class_counts):
        log.warning(
            "not publishing a model whose mean recall is only %.4f", mean_recall
        )
        return
    with new_version(spark, models) as version:
        save_model(spark, model, f"{version.path}/model")
        version.notes.update(n_quotes=n_quotes, mean_recall=mean_recall)
    log.info(
        "published model version %d with mean recall %.4f", version.number, mean_recall
    )
