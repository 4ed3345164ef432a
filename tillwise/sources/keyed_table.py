"""Merge-on-read upserts on plain Parquet, for jobs that change a few rows of a large table at a time.

Each version is a folder containing only the changed rows, and readers take the latest row per key.
A folder is committed once its marker exists and is immutable afterwards, so an interrupted job leaves
the last committed version readable. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tillwise.sources import files
from tillwise.sources.literals import create_literal_table
from tillwise.sources.ranges import RANGE_FILTER_TYPES, build_range_filter

TOMBSTONE_COLUMN = "is_deleted_row"

# Tiered compaction: this many versions are merged into one folder, this many of those into a larger one,
# and so on. Read and write amplification both grow only logarithmically.
MERGE_FACTOR = 8


class _Commit(NamedTuple):
    """A committed folder with the changes for a version range, named `<serial>.<first>.<last>.<unique id>`."""

    first: int
    last: int
    name: str


class KeyedTable:
    """A persistent table with one row per `key`. Only `nullable` columns may be null; they use null-safe equality."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        nullable: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.nullable = nullable
        self._seen: list[_Commit] = []

    def next_version(self) -> int:
        return max((commit.last + 1 for commit in self._commits()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`."""
        commits = self._live_commits(before)
        return (
            _drop_tombstones(self._newest(commits))
            if commits
            else create_literal_table(self.spark, [], self.schema)
        )

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the stored rows that match a row of `keys` on all its columns. `keys` should be cheap to read."""
        return self._join_on_key(
            self.near(keys.select(keys.columns[0]), before), keys, "left_semi"
        )

    def near(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of the rows whose IDs and timestamps occur in `keys`, using pushed-down range filters."""
        stored_df = self.read(before)
        for field in keys.schema if self._live_commits(before) else []:
            if field.dataType in RANGE_FILTER_TYPES:
                stored_df = stored_df.where(build_range_filter(keys, field.name))
        return stored_df

    def write(
        self,
        version: int,
        df: DataFrame,
        deleted: Column | None = None,
        note: Any = None,
    ) -> DataFrame:
        """Upsert rows with unique keys, delete the keys where `deleted` is true, and return the upserted rows.

        Rewriting the latest version replaces it, so a job that derives a version from `read(before=...)`
        is safe to retry. `note` is JSON-serializable metadata committed together with the rows.
        """
        if version + 1 < self.next_version():
            raise ValueError(f"{self.folder} is already past version {version}.")
        self._merge_versions(before=version)
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        changes_df = df.select(
            *columns,
            (F.lit(False) if deleted is None else deleted).alias(TOMBSTONE_COLUMN),
        )
        return _drop_tombstones(
            self._rows_of(self._commit(version, version, changes_df, note))
        )

    def note(self, before: int | None = None) -> Any:
        """Return the latest version's metadata, or None if there are no versions."""
        commits = self._live_commits(before)
        return (
            json.loads(
                files.read_text(self.spark, f"{self.folder}/{commits[-1].name}/_note")
            )
            if commits
            else None
        )

    def superseded_folders(self) -> list[str]:
        """List folders a retention job can delete: those not needed to read the table or retry its latest version."""
        retained_commits = self._live_commits() + self._live_commits(
            before=self.next_version() - 1
        )
        return [
            f"{self.folder}/{commit.name}"
            for commit in self._commits()
            if commit not in retained_commits
        ]

    def _merge_versions(self, before: int) -> None:
        span = 1
        while before and before % (span * MERGE_FACTOR) == 0:
            span *= MERGE_FACTOR
        to_compact = [
            commit
            for commit in self._live_commits(before)
            if commit.first >= before - span
        ]
        if len(to_compact) > 1:
            merged_df = self._newest(to_compact)
            # Keep tombstones as long as an older commit may still contain the deleted rows.
            merged_df = (
                merged_df
                if to_compact[0].first
                else merged_df.where(~F.col(TOMBSTONE_COLUMN))
            )
            self._commit(
                to_compact[0].first, to_compact[-1].last, merged_df, self.note(before)
            )

    def _commit(
        self, first_version: int, last_version: int, df: DataFrame, note: Any
    ) -> _Commit:
        name = f"{len(self._commits()):010d}.{first_version}.{last_version}.{uuid.uuid4().hex}"
        df.sortWithinPartitions(*self.key).write.parquet(f"{self.folder}/{name}")
        files.write_text(self.spark, f"{self.folder}/{name}/_note", json.dumps(note))
        files.mark(self.spark, f"{self.folder}/_commits/{name}")
        return _Commit(first_version, last_version, name)

    def _commits(self) -> list[_Commit]:
        """Return all commits in order. Commits are immutable, so only new ones are fetched after the first listing."""
        commits = self._seen
        markers_folder = f"{self.folder}/_commits"
        while names := files.list_entry_names(
            self.spark, markers_folder, f"{len(commits):010d}.*" if commits else "*"
        ):
            # Copy on write, because a streaming query writes in one thread while its caller reads in another.
            self._seen = commits = commits + [
                _Commit(*map(int, name.split(".")[1:3]), name) for name in names
            ]
        return commits

    def _live_commits(self, before: int | None = None) -> list[_Commit]:
        """Return the snapshot's commits, oldest first. A commit supersedes earlier ones for the same versions."""
        live: list[_Commit] = []
        for commit in self._commits():
            if before is None or commit.last < before:
                live = [
                    *(earlier for earlier in live if earlier.last < commit.first),
                    commit,
                ]
        return live

    def _rows_of(self, commit: _Commit) -> DataFrame:
        schema = StructType(
            [*self.schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{commit.name}")

    def _newest(self, commits: list[_Commit]) -> DataFrame:
        """Return the latest row per key. Only keys from commits after the first are shuffled to find it."""
        base_df, *delta_dfs = [
            self._rows_of(commit).withColumn("version", F.lit(commit.last))
            for commit in commits
        ]
        if not delta_dfs:
            return base_df.drop("version")
        changes_df = reduce(DataFrame.union, delta_dfs)
        last_versions_df = changes_df.groupBy(*self.key).agg(
            F.max("version").alias("last_version")
        )
        is_outdated = F.col("version") < F.col("last_version")
        return self._join_on_key(
            base_df.union(changes_df), last_versions_df, "left_anti", is_outdated
        ).drop("version")

    def _join_on_key(
        self, left_df: DataFrame, right_df: DataFrame, how: str, *conditions: Column
    ) -> DataFrame:
        aliases = {
            column: f"other_{column}"
            for column in right_df.columns
            if column in self.schema.names
        }
        key_conditions = [
            (
                F.col(column).eqNullSafe(F.col(alias))
                if column in self.nullable
                else F.col(column) == F.col(alias)
            )
            for column, alias in aliases.items()
        ]
        return left_df.join(
            right_df.withColumnsRenamed(aliases), [*key_conditions, *conditions], how
        )


class AppendOnlyTable(KeyedTable):
    """A keyed table whose writer only inserts new keys, so reads can skip deduplication."""

    def _newest(self, commits: list[_Commit]) -> DataFrame:
        return reduce(DataFrame.union, map(self._rows_of, commits))


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
