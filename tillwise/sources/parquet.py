"""Read and write folders of Parquet tables.

A source table is `<name>.parquet`, either a file or a folder of files. A table written by these jobs is a series of
folders under `<name>.versions`. A version is committed and immutable once its marker exists, so readers see the
last committed version, even during a write or after a failed one. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.task_sizes import get_rows_per_task
from tillwise.schemas import TABLES
from tillwise.session import run_concurrently
from tillwise.sources import files

# Parquet v2 uses delta encoding for IDs and timestamps.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class MissingTable(FileNotFoundError):
    """Raised when a table has no source files or committed version."""


def table_path(folder: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{folder}/{name}.parquet"


def list_stored_versions(spark: SparkSession, folder: str, name: str) -> list[str]:
    """List the folders of a table's committed versions, oldest first."""
    root = _versions_folder(folder, name)
    return [
        f"{root}/{version}"
        for version in files.list_entry_names(spark, f"{root}/_complete")
    ]


def list_superseded_versions(spark: SparkSession, folder: str, name: str) -> list[str]:
    """List the folders older than the current version, committed or not, for a retention job to delete."""
    root = _versions_folder(folder, name)
    committed = list_stored_versions(spark, folder, name)
    candidates = [
        version
        for version in files.list_entry_names(spark, root, "[0-9]*")
        if int(version[:8]) < len(committed)
    ]
    return [
        path for version in candidates if (path := f"{root}/{version}") != committed[-1]
    ]


def find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of a table's current version, falling back to its source files, or None if neither exists."""
    if versions := list_stored_versions(spark, folder, name):
        return versions[-1]
    return (
        table_path(folder, name)
        if files.exists(spark, table_path(folder, name))
        else None
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the folder, using its declared schema if it has one."""
    if not (path := find_table(spark, folder, name)):
        raise MissingTable(f"{folder} has no complete table {name}.")
    return (
        spark.read.schema(TABLES[name].schema) if name in TABLES else spark.read
    ).parquet(path)


def read_version_metadata(spark: SparkSession, folder: str, name: str) -> Any:
    """Return the metadata stored with a table's current version, or None if there is none."""
    path = f"{find_table(spark, folder, name)}/_note"
    return (
        json.loads(files.read_text(spark, path)) if files.exists(spark, path) else None
    )


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Register a temporary view for `spark.sql` and `spark.table` without writing any data."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    note: Callable[[DataFrame], Any] | None = None,
) -> DataFrame:
    """Atomically replace an entire table in the folder and return the stored data.

    `note` computes JSON-serializable metadata from the stored rows, which is saved with the version.
    """
    spark = df.sparkSession
    root = _versions_folder(folder, name)
    version = f"{len(list_stored_versions(spark, folder, name)):08d}-{uuid.uuid4().hex}"
    path = f"{root}/{version}"
    # Limit the row group size, because readers can only split a file at row group boundaries.
    writer = df.write.options(**COMPACT_WRITE_OPTIONS).option(
        "parquet.block.row.count.limit", get_rows_per_task(spark)
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    if partition_by and not files.list_entry_names(spark, path, "*=*"):
        # An empty partitioned write produces no data files, so add one for schema inference.
        df.limit(0).write.parquet(path, mode="append")
    stored_df = spark.read.schema(df.schema).parquet(path).select(df.columns)
    if note:
        files.write_text(spark, f"{path}/_note", json.dumps(note(stored_df)))
    files.mark(spark, f"{root}/_complete/{version}")
    return stored_df


def _versions_folder(folder: str, name: str) -> str:
    return f"{folder}/{name}.versions"


def snapshot_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write an unmodified snapshot of each table and return the snapshots by name."""
    snapshots = run_concurrently(
        spark, lambda name: materialize_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, snapshots))


def audit_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one (table_name, row_count) row per table. For Parquet, only the footers are read."""
    count_dfs = (
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)
