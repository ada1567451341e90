"""Output tables for the answers to form requests."""

from pyspark.sql import Column, DataFrame, SparkSession

from trendloom.market.answers import build_form_answers
from trendloom.scratch import materialize
from trendloom.sources.store import VersionedTable


class AnswerLog:
    """Append-only tables of ``answers`` to served requests and of ``unanswered`` requests."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.answers = VersionedTable(spark, f"{path}/answers")
        self.unanswered = VersionedTable(spark, f"{path}/unanswered")

    def serve(
        self,
        requests: DataFrame,
        closes: DataFrame,
        signals: DataFrame,
        batch_id: int,
        *metadata_cols: Column,
    ) -> None:
        """Append answers and unanswered requests with metadata. Idempotent per ``batch_id``."""
        answers = materialize(build_form_answers(requests, closes, signals), "answers")
        self.answers.append(answers.select("*", *metadata_cols), batch_id)
        answered_ids = answers.select("request_id").distinct()
        unanswered = requests.join(answered_ids, "request_id", "left_anti")
        self.unanswered.append(unanswered.select("*", *metadata_cols), batch_id)
