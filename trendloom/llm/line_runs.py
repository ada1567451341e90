"""A persistent index of line hashes, stored as an LSM tree of sorted runs (O'Neil et al. 1996).

Each run is a bucketed Parquet table, sorted by hash, that stores the document frequency of each
line. Spark can sort-merge join a batch with a run without shuffling the run.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.frames import create_literal_frame, union_all
from trendloom.session import get_parallelism
from trendloom.sources.store import get_current_version, new_version

# The high and low 64 bits of a line's 128-bit hash.
HASH_COLUMNS = ["high", "low"]

_RUN_SCHEMA = "high bigint, low bigint, n_docs bigint"


class LineFrequencyIndex:
    """An index stored at ``path`` that finds lines occurring in at least ``min_docs`` documents.

    Each batch adds a run at level 0. Once a level has ``fan_in`` runs, they are compacted into one
    run at the next level, so write amplification is logarithmic. Writes are atomic. An existing
    index is reopened, and raises ``ValueError`` if it was built with a different ``min_docs``.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_docs: int, fan_in: int = 3
    ) -> None:
        if min_docs < 1 or fan_in < 2:
            raise ValueError("min_docs must be at least 1 and fan_in at least 2")
        self._spark = spark
        self._path = path
        self._fan_in = fan_in
        self._is_frequent = F.col("n_docs") >= min_docs
        current_version = get_current_version(spark, path)
        initial_state = {
            "min_docs": min_docs,
            "n_buckets": get_parallelism(spark),
            "batch": -1,
            "runs": {},
        }
        self._state = current_version.notes if current_version else initial_state
        if self._state["min_docs"] != min_docs:
            raise ValueError(
                f"{path} was built with min_docs={self._state['min_docs']}"
            )

    @property
    def levels(self) -> dict[str, int]:
        """The level of each active run, keyed by directory name."""
        return self._state["runs"]

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index the line hashes of new documents, skipping batch ids at or below the last one.

        Lines that are already frequent within a run need no further counting. They are removed by
        a sort-merge anti-join with each run, and the remaining counts are written as a new run.
        """
        if batch_id <= self._state["batch"]:
            return
        n_docs = F.count_distinct("doc_id").alias("n_docs")
        counts = self._bucketed(lines.groupBy(*HASH_COLUMNS).agg(n_docs))
        for run in self.levels:
            frequent_lines = self._read(run).filter(self._is_frequent)
            counts = counts.join(
                frequent_lines.hint("merge"), HASH_COLUMNS, "left_anti"
            )
        self._write(counts, level=0, replaced=[], batch_id=batch_id)
        self._compact()

    def frequent(self) -> DataFrame:
        """Return the frequent line hashes. Counting stops early, so ``n_docs`` is a lower bound."""
        if not self.levels:
            return create_literal_frame(self._spark, [], _RUN_SCHEMA)
        return self._merged(list(self.levels)).filter(self._is_frequent)

    def _compact(self) -> None:
        level = 0
        while level <= max(self.levels.values()):
            runs = [run for run, run_level in self.levels.items() if run_level == level]
            level += 1
            if len(runs) >= self._fan_in:
                self._write(
                    self._bucketed(self._merged(runs)),
                    level,
                    runs,
                    self._state["batch"],
                )

    def _merged(self, runs: list[str]) -> DataFrame:
        # Spark 4.1 reports that a union preserves bucketing, but it does not for bare columnar
        # scans. This no-op filter forces a row-based union.
        all_counts = union_all(
            self._read(run).filter(F.col("n_docs") > 0) for run in runs
        )
        return all_counts.groupBy(*HASH_COLUMNS).agg(F.sum("n_docs").alias("n_docs"))

    def _bucketed(self, counts: DataFrame) -> DataFrame:
        return counts.repartition(self._state["n_buckets"], *HASH_COLUMNS)

    def _write(
        self, counts: DataFrame, level: int, replaced: list[str], batch_id: int
    ) -> None:
        with new_version(
            self._spark, self._path
        ) as version, self._table_name() as table:
            writer = counts.write.bucketBy(
                self._state["n_buckets"], *HASH_COLUMNS
            ).sortBy(*HASH_COLUMNS)
            writer.saveAsTable(table, format="parquet", path=version.path)
            runs = {run: self.levels[run] for run in self.levels if run not in replaced}
            version.notes.update(
                self._state, batch=batch_id, runs={**runs, version.name: level}
            )
        self._state = version.notes

    def _read(self, run: str) -> DataFrame:
        bucket_spec = f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self._state['n_buckets']}"
        location = f"{self._path}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Cleanup keeps the files."""
        table = f"line_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
