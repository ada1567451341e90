"""Versioned outputs with atomic commits, so failed or retried jobs cannot corrupt them.

A job never modifies files that may have readers. It writes a new version directory and adds a
commit marker as its last step; readers use the latest committed version. An interrupted job
therefore has no visible effect, and a rerun replaces the earlier result. Nothing is deleted, and
each output supports only one writer at a time.
"""

import json
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendloom.folders import HadoopFolder
from trendloom.functions.draws import SEED, random_below
from trendloom.operators.frames import filter_by_keys
from trendloom.scratch import materialize, scratch_scope
from trendloom.session import session_default, compute_task_count

# A partition is compacted once it has more folders than this.
MAX_FOLDERS = 8

_COMMIT_MARKER = "_COMPLETE.json"
_PARTITION_COLUMN = "part"
_VERSION_COLUMN = "_written_in"
_TOMBSTONE_COLUMN = "_deleted"

# Versions per parent directory, so that finding the latest does not require listing them all.
_SHELF = 100

# Row count bounds for tasks that deduplicate and write, sized so that they sort in memory.
_MIN_TASK_ROWS = 50_000
_MAX_TASK_ROWS = 500_000
_KEY_BUCKETS = 8_192

# Concurrent file writers let a task write a few partitions without buffering and sorting its rows.
_MAX_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "8")


@dataclass(frozen=True)
class Version:
    """A numbered version directory of an output, with its commit metadata in ``notes``."""

    root: str
    number: int
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"v{self.number // _SHELF:06d}/{self.number % _SHELF:02d}"

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"


def _iter_versions(root: HadoopFolder) -> Iterator[Version]:
    """Yield all versions, including uncommitted ones, newest first."""
    for parent_dir in reversed(root.names()):
        if re.fullmatch(r"v\d{6}", parent_dir):
            for version_dir in filter(str.isdigit, reversed(root.names(parent_dir))):
                yield Version(
                    root.path, int(parent_dir[1:]) * _SHELF + int(version_dir)
                )


def get_current_version(spark: SparkSession, output: str) -> Version | None:
    """Return the latest committed version of an output, or None if there is none."""
    root = HadoopFolder(spark, output)
    for version in _iter_versions(root):
        if root.has(f"{version.name}/{_COMMIT_MARKER}"):
            version.notes.update(
                json.loads(root.read_text(f"{version.name}/{_COMMIT_MARKER}"))
            )
            return version
    return None


@contextmanager
def new_version(spark: SparkSession, output: str) -> Iterator[Version]:
    """Yield a new version to write to, and commit it if the block succeeds."""
    root = HadoopFolder(spark, output)
    latest = next(_iter_versions(root), None)
    version = Version(root.path, latest.number + 1 if latest else 1)
    yield version
    root.write_text(f"{version.name}/{_COMMIT_MARKER}", json.dumps(version.notes))


class VersionedTable:
    """A merge-on-read Parquet table with atomic commits that write only the changed rows.

    ``part`` is the partition expression, such as a row's month. ``keys`` is the primary key and
    must determine the partition; files are sorted by it, so a filter on the first key column skips
    most of a file. Updates are written alongside older row versions, which are filtered out on
    read. A partition's newest folders are periodically compacted, rewriting a row only when its
    folder can grow by at least half.

    Streaming jobs pass ``batch_id`` to make a write idempotent. The id is stored with the commit,
    so a batch that is replayed after a restart is detected and skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        part: Column | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._part = F.lit("all") if part is None else part
        self._keys = list(keys)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._notes())

    def parts(self) -> list[str]:
        """Return the table's partition values in sorted order."""
        return sorted(self._notes().get("folders", {}))

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return [part for (part,) in rows.select(self._part).distinct().collect()]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions; later commits are not visible."""
        return self._read(partitions, lambda df: df)

    def read_like(
        self, rows: DataFrame, key: str, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a snapshot filtered to the rows whose ``key`` value occurs in ``rows``."""
        return self._read(partitions, lambda df: filter_by_keys(df, key, rows))

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, {}, batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows without checking for duplicates; their keys must be new."""
        self._write(rows, self._notes().get("folders", {}), batch_id)
        self._compact()

    def upsert(
        self, rows: DataFrame, delete: Column | None = None, batch_id: int | None = None
    ) -> None:
        """Upsert ``rows`` by key; where ``delete`` is true, delete the key instead."""
        if not self._keys:
            raise ValueError(f"the rows of {self.path} need keys to be changed")
        rows = rows.withColumn(
            _TOMBSTONE_COLUMN, F.lit(False) if delete is None else delete
        )
        self._write(rows, self._notes().get("folders", {}), batch_id, overrides=True)
        self._compact()

    def merge(
        self,
        rows: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Union ``rows`` with the existing rows that match on key, deduplicate and upsert.

        ``deduplicate`` must return one row per key and accept its own output as input. ``rows`` is
        read more than once.
        """
        if not self.exists():
            self.rebuild(rows, deduplicate, batch_id)
            return
        with scratch_scope():
            candidates = self.read_like(rows, self._keys[0], self.parts_of(rows))
            # Join on the key columns first to avoid shuffling the existing rows when few match.
            matched_keys = candidates.select(self._keys).join(
                rows, self._keys, "left_semi"
            )
            matched_rows = candidates.join(
                materialize(matched_keys, "contested"), self._keys, "left_semi"
            )
            rows = rows.select(matched_rows.columns).unionByName(
                materialize(matched_rows, "rivals")
            )
            self._write_resolved(rows, deduplicate, self._notes()["folders"], batch_id)
        self._compact()

    def rebuild(
        self,
        rows: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the table with ``deduplicate(rows)``, which must return one row per key.

        ``rows`` is read more than once.
        """
        self._write_resolved(rows, deduplicate, {}, batch_id)

    def superseded(self) -> list[str]:
        """Return the paths of older, unreferenced versions, which the caller can expire."""
        current = get_current_version(self.spark, self.path)
        if current is None:
            return []
        folders = chain.from_iterable(current.notes["folders"].values())
        referenced = {folder.rpartition("/")[0] for folder in folders}
        unreferenced = (
            v
            for v in _iter_versions(HadoopFolder(self.spark, self.path))
            if v.name not in referenced
        )
        return [v.path for v in unreferenced if v.number < current.number]

    def _notes(self) -> dict[str, Any]:
        version = get_current_version(self.spark, self.path)
        return version.notes if version else {}

    def _read(
        self,
        partitions: Iterable[str] | None,
        filter_rows: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        metadata = self._notes()
        if not metadata:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        selected_partitions = metadata["folders"] if partitions is None else partitions
        folders = [
            folder
            for part in selected_partitions
            for folder in metadata["folders"].get(part, [])
        ]
        rows = self._newest(
            filter_rows(self._scan(metadata, folders)), metadata, folders
        )
        return rows.filter(~F.col(_TOMBSTONE_COLUMN)).select(
            StructType.fromJson(metadata["schema"]).names
        )

    def _scan(self, metadata: dict[str, Any], folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"]).add(
            _TOMBSTONE_COLUMN, "boolean"
        )
        reader = self.spark.read.schema(schema.add(_VERSION_COLUMN, "integer"))
        paths = (f"{self.path}/{folder}" for folder in folders)
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def _newest(
        self, rows: DataFrame, metadata: dict[str, Any], folders: list[str]
    ) -> DataFrame:
        """Drop rows superseded by a later update or delete within ``folders``."""
        delta_folders = [
            folder for folder in metadata["overriding"] if folder in folders
        ]
        if not delta_folders:
            return rows
        updates = self._scan(metadata, delta_folders)
        key_conditions = [rows[key] == updates[key] for key in metadata["keys"]]
        return rows.join(
            updates,
            [*key_conditions, rows[_VERSION_COLUMN] < updates[_VERSION_COLUMN]],
            "left_anti",
        )

    def _write_resolved(
        self,
        rows: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        retained_folders: dict[str, list[str]],
        batch_id: int | None,
    ) -> None:
        """Deduplicate and write in one shuffle, range-partitioned by the last key, such as the day.

        Deduplication gets its own earlier shuffle only if a hot key exceeds the per-task row limit.
        """
        bucket_counts = rows.groupBy(
            random_below(_KEY_BUCKETS, SEED, "keys", *self._keys)
        ).count()
        n_rows, max_bucket_rows = bucket_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        if is_spread := bool(
            self._keys and n_rows and max_bucket_rows <= _MAX_TASK_ROWS
        ):
            n_tasks = compute_task_count(self.spark, n_rows, _MIN_TASK_ROWS, waves=1)
            n_tasks = max(n_tasks, math.ceil(n_rows / _MAX_TASK_ROWS))
            rows = rows.repartitionByRange(n_tasks, *reversed(self._keys))
        self._write(
            deduplicate(rows),
            retained_folders,
            batch_id,
            overrides=True,
            is_spread=is_spread,
        )

    def _write(
        self,
        rows: DataFrame,
        retained_folders: dict[str, list[str]],
        batch_id: int | None,
        overrides: bool = False,
        is_spread: bool = False,
    ) -> None:
        """Commit a version made up of each partition's ``retained_folders``, then ``rows``."""
        previous_metadata = self._notes()
        last_batch_id = previous_metadata.get("batch_id", -1)
        if batch_id is not None and batch_id <= last_batch_id:
            return
        keys = self._keys or (previous_metadata["keys"] if retained_folders else [])
        if _TOMBSTONE_COLUMN not in rows.columns:
            rows = rows.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        delta_folders = sorted(
            set(previous_metadata.get("overriding", []))
            & set(chain(*retained_folders.values()))
        )

        with new_version(self.spark, self.path) as version:
            output_df = rows.withColumns(
                {_VERSION_COLUMN: F.lit(version.number), _PARTITION_COLUMN: self._part}
            )
            if self._keys:
                output_df = (
                    output_df
                    if is_spread
                    else output_df.hint("rebalance", _PARTITION_COLUMN)
                )
                output_df = output_df.sortWithinPartitions(_PARTITION_COLUMN, *keys)
            with (
                nullcontext()
                if self._keys
                else session_default(rows.sparkSession, *_MAX_WRITERS_CONF)
            ):
                output_df.write.partitionBy(_PARTITION_COLUMN).parquet(version.path)
            for name in HadoopFolder(self.spark, version.path).names():
                if name.startswith(f"{_PARTITION_COLUMN}="):
                    folders = retained_folders.setdefault(
                        name.removeprefix(f"{_PARTITION_COLUMN}="), []
                    )
                    folders.append(f"{version.name}/{name}")
                    if overrides and len(folders) > 1:
                        delta_folders.append(folders[-1])
            version.notes.update(
                schema=rows.drop(_TOMBSTONE_COLUMN, _VERSION_COLUMN).schema.jsonValue(),
                keys=keys,
                folders=retained_folders,
                overriding=delta_folders,
                batch_id=last_batch_id if batch_id is None else batch_id,
            )

    def _compact(self) -> None:
        metadata = self._notes()
        retained_folders, to_compact = dict(metadata["folders"]), []
        for part, folders in metadata["folders"].items():
            if len(folders) > MAX_FOLDERS:
                sizes = [
                    HadoopFolder(self.spark, f"{self.path}/{folder}").size()
                    for folder in folders
                ]
                n_retained = len(folders) - 2
                while n_retained and sizes[n_retained - 1] <= 2 * sum(
                    sizes[n_retained:]
                ):
                    n_retained -= 1
                retained_folders[part], to_compact = (
                    folders[:n_retained],
                    to_compact + folders[n_retained:],
                )
        if to_compact:
            rows = self._newest(self._scan(metadata, to_compact), metadata, to_compact)
            # Keep a tombstone for as long as an older folder may still contain the deleted row.
            has_older_folders = self._part.isin(
                [part for part, folders in retained_folders.items() if folders]
            )
            overrides = any(folder in metadata["overriding"] for folder in to_compact)
            self._write(
                rows.filter(has_older_folders | ~F.col(_TOMBSTONE_COLUMN)),
                retained_folders,
                None,
                overrides,
            )
