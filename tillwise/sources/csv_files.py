"""Read CSV files with a declared schema. Columns are mapped by position; the header is skipped, not validated."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.schemas import TableSpec
from tillwise.sources.csv_records import parse_records
from tillwise.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# A large file may arrive in chunks with headers. The path encodes the source file and the first record's line number.
CHUNK_PATH_PATTERN = r"/file=([^/]+)/line=([0-9]+)/[^/]+$"


class MalformedRecordsError(ValueError):
    """Raised when a strict read finds records that violate the CSV format or the column types."""


class CsvReadResult(NamedTuple):
    rows: DataFrame
    malformed: int


def load_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Trusted CSV files in a single lazy pass, failing on the first value that cannot be read.

    `multiline` allows line breaks inside quotes, at the price of one task per file.
    """
    # Without a custom nullValue, Spark also reads quoted empty strings as null.
    return spark.read.csv(
        path,
        schema,
        header=True,
        mode="FAILFAST",
        escape='"',
        nullValue="\0",
        multiLine=multiline,
    )


def read_csv(
    spark: SparkSession, path: str, table: TableSpec, strict: bool = False
) -> CsvReadResult:
    """Return the well-formed records and malformed count of untrusted files. Constraints are not enforced."""
    records_df = read_records(spark, path, table)
    malformed_df = records_df.where(~F.col("is_well_formed"))
    malformed_count, first_error = malformed_df.agg(
        F.count("*"), F.min(F.struct("file_name", "line_number"))
    ).first()
    if malformed_count:
        message = f"{malformed_count} malformed {table.name} records, the first at {first_error.file_name}:{first_error.line_number}"
        if strict:
            raise MalformedRecordsError(message)
        log.warning("Skipped %s", message)
    return CsvReadResult(
        records_df.where("is_well_formed").select(*table.columns), malformed_count
    )


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the file URIs under a path, excluding hidden and empty files."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return sorted(
        uri
        for (uri,) in files_df.where("length > 0")
        .select("_metadata.file_path")
        .collect()
    )


def read_records(
    spark: SparkSession,
    path: str,
    table: TableSpec,
    file_uris: Sequence[str] | None = None,
) -> DataFrame:
    """Parse every non-header line and return it with its `file_name`, `line_number` and `line_text`.

    `line_id` numbers the lines across all files, ordered by file name. Chunks report the name and line
    numbers of their source file. `file_uris` restricts the read to a subset of `list_files`. Large files
    are read and parsed once, in parallel blocks; line numbers are then derived from per-block line counts,
    without shuffling the lines.
    """
    lines_df = (
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        .where(
            F.lit(True)
            if file_uris is None
            else F.col("_metadata.file_path").isin(list(file_uris))
        )
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.when(
                F.col("value").endswith("\r"), F.left("value", F.length("value") - 1)
            )
            .otherwise(F.col("value"))
            .alias("line_text"),
        )
    )
    records_df = checkpoint(parse_records(lines_df, table))

    # These windows process only one row per block.
    file_window = Window.partitionBy("file_name").orderBy("block")
    global_window = Window.orderBy("file_name", "block")
    blocks_df = records_df.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    is_chunk = F.col("file_name").rlike(CHUNK_PATH_PATTERN)
    offsets_df = blocks_df.select(
        "file_name",
        "block",
        (F.sum("lines").over(file_window) - F.col("last")).alias("line_number"),
        (F.sum("lines").over(global_window) - F.col("last")).alias("line_id"),
        F.when(
            is_chunk,
            _url_decode(
                _url_decode(F.regexp_extract("file_name", CHUNK_PATH_PATTERN, 1))
            ),
        ).alias("whole_file"),
        F.when(
            is_chunk,
            F.regexp_extract("file_name", CHUNK_PATH_PATTERN, 2).cast("long") - 2,
        )
        .otherwise(0)
        .alias("lines_before"),
    )
    return (
        records_df.join(checkpoint(offsets_df), ["file_name", "block"])
        .withColumns(
            {
                column: F.col(column) + F.col("serial")
                for column in ("line_number", "line_id")
            }
        )
        .where(F.col("line_number") > 1)
        .withColumn("file_name", F.coalesce("whole_file", "file_name"))
        .withColumn("line_number", F.col("line_number") + F.col("lines_before"))
        .drop("block", "serial", "whole_file", "lines_before")
    )


def _url_decode(text: Column) -> Column:
    """Decode one layer of percent-encoding. File names are encoded twice: as a partition value and in the URI."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
