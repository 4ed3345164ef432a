"""Load a CSV export into six typed tables, enforcing the source database's constraints.

A file belongs to a table if it is named after it, such as `products.csv` or `products_2024-02.csv.gz`, or else is
at any depth under a folder named after it. The target can be used as the source folder of a refresh.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.schemas import ORDERS, SOURCE_TABLES, TableSpec
from tillwise.session import run_concurrently
from tillwise.sources import files
from tillwise.sources.csv_files import list_files, read_records
from tillwise.sources.literals import create_literal_table
from tillwise.sources.parquet import (
    audit_row_counts,
    materialize_table,
    snapshot_tables,
)
from tillwise.sources.scratch import checkpoint

log = logging.getLogger(__name__)

REJECTED_RECORDS = "rejected_records"
DELIVERED_FILES = "delivered_files"

# Rejection reasons in priority order. A record gets the first one that applies.
MALFORMED, MISSING_VALUE, DUPLICATE_KEY, ORPHAN = REASONS = (
    "malformed",
    "missing_value",
    "duplicate_key",
    "orphan",
)

# Maps each accepted file or folder name prefix to its table.
TABLES_BY_FILE_NAME = {**{name: name for name in SOURCE_TABLES}, "orders": ORDERS.name}


class LoadRejected(ValueError):
    """Raised when no export is found, or a strict load finds rejected records, unmatched files or missing tables."""


def load_exports(
    spark: SparkSession, csv_folder: str, target: str, strict: bool = False
) -> DataFrame:
    """Overwrite the target tables with the export's valid records and return loaded and rejected counts per table.

    Records are deduplicated by primary key, keeping the first. A record whose parent was not loaded is an orphan,
    so rejections cascade. Rejected records are written to `rejected_records` with their location and reason.
    `delivered_files` lists every file with its table, or null if it matches none. A table with no files
    becomes empty. A strict load fails on any rejected record, unmatched file or missing table. It then writes
    only those two reports, and leaves all six tables unchanged so that they stay consistent with each other.
    """
    table_by_file = _map_files_to_tables(spark, csv_folder)
    manifest = create_literal_table(
        spark, table_by_file.items(), "file_name string, table_name string"
    )
    materialize_table(manifest.coalesce(1), target, DELIVERED_FILES)
    _validate_export_files(table_by_file, strict)

    def read_table(table: TableSpec) -> DataFrame:
        paths = [path for path, name in table_by_file.items() if name == table.name]
        return read_records(spark, csv_folder, table, paths)

    parsed_dfs = run_concurrently(spark, read_table, SOURCE_TABLES.values())
    valid_tables: dict[str, DataFrame] = {}
    rejected_dfs: list[DataFrame] = []
    for table, records in zip(SOURCE_TABLES.values(), parsed_dfs):
        # Validation shuffles only keys. If there are few rejections, the full records are never shuffled.
        rejections = checkpoint(_find_rejected_records(records, table, valid_tables))
        valid_tables[table.name] = records.join(
            rejections, "line_id", "left_anti"
        ).select(*table.columns)
        rejected_dfs.append(
            records.join(rejections, "line_id").select(
                F.lit(table.name).alias("table_name"),
                "file_name",
                "line_number",
                "line_text",
                "reason",
            )
        )

    all_rejected = materialize_table(
        reduce(DataFrame.unionByName, rejected_dfs), target, REJECTED_RECORDS
    )
    if strict and (
        counts := dict(all_rejected.groupBy("table_name").count().collect())
    ):
        raise LoadRejected(
            f"Records were rejected, see {REJECTED_RECORDS} in {target}: {counts}"
        )

    reason_counts = all_rejected.groupBy("table_name").agg(
        *[F.count_if(F.col("reason") == reason).alias(reason) for reason in REASONS]
    )
    return (
        audit_row_counts(snapshot_tables(spark, valid_tables, target))
        .withColumnRenamed("row_count", "loaded")
        .join(reason_counts, "table_name", "left")
        .fillna(0)
        .select(
            "table_name",
            sum(map(F.col, REASONS), F.col("loaded")).alias("records"),
            "loaded",
            *REASONS,
        )
    )


def _map_files_to_tables(spark: SparkSession, csv_folder: str) -> dict[str, str | None]:
    """Map each file to its table, matching on the CSV file name first, then on parent folders from the innermost."""
    table_pattern = re.compile(rf"({'|'.join(TABLES_BY_FILE_NAME)})(?![a-z])")
    root = files.qualify_path(spark, csv_folder)

    def resolve_table(uri: str) -> str | None:
        *folders, name = unquote(uri).removeprefix(f"{root}/").lower().split("/")
        matches = map(
            table_pattern.match, [name if ".csv" in name else "", *reversed(folders)]
        )
        return next((TABLES_BY_FILE_NAME[match[1]] for match in matches if match), None)

    table_by_file = {uri: resolve_table(uri) for uri in list_files(spark, csv_folder)}
    if not any(table_by_file.values()):
        raise LoadRejected(
            f"No file in {csv_folder} is named after one of: {', '.join(SOURCE_TABLES)}"
        )
    return table_by_file


def _validate_export_files(
    table_by_file: Mapping[str, str | None], strict: bool
) -> None:
    errors = [
        f"No file came for {name}."
        for name in SOURCE_TABLES
        if name not in table_by_file.values()
    ]
    if unmatched := [path for path, name in table_by_file.items() if not name]:
        errors.append(
            f"{len(unmatched)} files belong to no table, such as {unmatched[0]}; see {DELIVERED_FILES}."
        )
    if errors and strict:
        raise LoadRejected(" ".join(errors))
    for error in errors:
        log.warning(error)


def _find_rejected_records(
    records: DataFrame, table: TableSpec, loaded_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return (line_id, reason) for each rejected record. Foreign keys are checked against `loaded_tables`."""
    is_incomplete = reduce(or_, [F.col(column).isNull() for column in table.required])
    reason = F.when(~F.col("is_well_formed"), MALFORMED).when(
        is_incomplete, MISSING_VALUE
    )

    first_per_key = (
        records.where(reason.isNull())
        .groupBy(table.key)
        .agg(F.min("line_id").alias("line_id"))
    )
    records = records.join(
        first_per_key.select("line_id", F.lit(True).alias("is_first")),
        "line_id",
        "left",
    )
    reason = reason.when(F.col("is_first").isNull(), DUPLICATE_KEY)

    for column, parent in table.parents.items():
        parent_keys = loaded_tables[parent].select(
            F.col(SOURCE_TABLES[parent].key).alias(f"known_{column}")
        )
        records = records.join(
            parent_keys, F.col(column) == F.col(f"known_{column}"), "left"
        )
        reason = reason.when(F.col(f"known_{column}").isNull(), ORPHAN)
    return records.select("line_id", reason.alias("reason")).dropna()
