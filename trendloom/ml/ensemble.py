"""Training the members of the soft-voting ensemble on a shared dataset."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from trendloom.functions.draws import SEED
from trendloom.ml.boosting import BoostingSettings, fit_boosting
from trendloom.ml.examples import Examples
from trendloom.ml.forest import ForestSettings, fit_forest
from trendloom.ml.labels import LabelCodes
from trendloom.ml.logistic import LogisticSettings, logistic_fits
from trendloom.ml.members import Member
from trendloom.ml.model import MEMBERS, VotingModel
from trendloom.ml.scaler import Scaler
from trendloom.operators.oversampling import balance_classes
from trendloom.scratch import scratch_scope
from trendloom.session import run_concurrently

MemberSettings = BoostingSettings | ForestSettings | LogisticSettings


@dataclass(frozen=True)
class EnsembleSettings:
    """Hyperparameters for the three members, and the random seed used throughout training."""

    boosting: BoostingSettings = BoostingSettings()
    forest: ForestSettings = ForestSettings()
    logistic: LogisticSettings = LogisticSettings()
    seed: int = SEED


@dataclass(frozen=True)
class TrainingTask:
    """A task to predict ``label`` from the scaler's features, on rows keyed by ``row_id``."""

    name: str
    row_id: tuple[str, ...]
    scaler: Scaler
    classes: LabelCodes
    label: str = "label"

    def examples(self, df: DataFrame) -> Examples:
        """Build scaled training examples without resampling."""
        return self._store(self.scaler.transform(df))

    def balanced_examples(self, df: DataFrame, seed: int = SEED) -> Examples:
        """Build scaled training examples, oversampling each class to the majority class size."""
        features = self.scaler.scaled_names
        scaled_df = self.scaler.transform(df)
        return self._store(
            balance_classes(scaled_df, self.row_id, self.label, features, seed=seed)
        )

    def model(self, members: dict[str, Member]) -> VotingModel:
        """Build a voting model from fitted members and this task's scaler and classes."""
        return VotingModel(self.name, self.scaler, self.classes, members)

    def _store(self, scaled_df: DataFrame) -> Examples:
        encoded_df = scaled_df.withColumn("label_id", self.classes.encode(self.label))
        return Examples.store(encoded_df, self.scaler.scaled_names, len(self.classes))


def fit_members(
    examples: Examples, member_settings: Sequence[MemberSettings], seed: int = SEED
) -> list[Member]:
    """Fit one member per settings object concurrently. Logistic fits share one cache."""

    def fit_member(settings: MemberSettings) -> Member:
        if isinstance(settings, BoostingSettings):
            return fit_boosting(examples, settings, seed)
        if isinstance(settings, ForestSettings):
            return fit_forest(examples, settings, seed)
        return fit_logistic(settings)

    with logistic_fits(examples) as fit_logistic:
        fit_jobs = [partial(fit_member, settings) for settings in member_settings]
        return run_concurrently(examples.rows.sparkSession, fit_jobs)


def fit_ensemble(
    task: TrainingTask, df: DataFrame, settings: EnsembleSettings = EnsembleSettings()
) -> VotingModel:
    """Balance the classes in ``df`` and fit the soft-voting ensemble."""
    member_settings = [settings.boosting, settings.forest, settings.logistic]
    with scratch_scope():
        members = fit_members(
            task.balanced_examples(df, settings.seed), member_settings, settings.seed
        )
    return task.model(dict(zip(MEMBERS, members, strict=True)))
