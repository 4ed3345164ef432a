from __future__ import annotations

import gzip
import uuid
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests import shops
from tests.shops import at, csv_line, usd
from tests.support import assert_same_rows, get_physical_plan, rows
from tillwise.schemas import ORDER_ITEMS, ORDERS, PRODUCTS, SESSIONS
from tillwise.session import run_concurrently, temporary_settings
from tillwise.sources import files, keyed_table, scratch
from tillwise.sources.csv_files import (
    MalformedRecordsError,
    load_csv,
    read_csv,
    read_records,
)
from tillwise.sources.csv_records import parse_records
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.literals import create_literal_table
from tillwise.sources.lookups import load_seed
from tillwise.sources.ranges import build_range_filter

NEW_YEAR = "2024-01-01 00:00:00"


def parse_lines(spark, table, lines) -> list[tuple | None]:
    records = parse_records(
        create_literal_table(spark, zip(lines), "line_text string"), table
    ).collect()
    return [
        (
            tuple(record[column] for column in table.columns)
            if record.is_well_formed
            else None
        )
        for record in records
    ]


def to_csv_with_header(table, records, line_terminator="\n") -> str:
    return "".join(
        line + line_terminator
        for line in [",".join(table.columns), *map(csv_line, records)]
    )


def test_parser_preserves_nulls_empty_strings_whitespace_and_quotes(spark):
    cases = {
        "": None,
        '""': "",
        "NULL": "NULL",
        " a\\ ": " a\\ ",
        '"a,""b"""': 'a,"b"',
        '"' + '""x' * 9000 + '"': '"x' * 9000,
    }
    assert parse_lines(spark, PRODUCTS, [f"1,,{field}" for field in cases]) == [
        (1, None, text) for text in cases.values()
    ]


def test_parser_accepts_boundary_values(spark):
    line = (
        '"-9223372036854775808",0001-01-01 00:00:00.5,007,-0,32767,99999999.99,"-0.5"'
    )
    expected = (
        -(2**63),
        datetime(1, 1, 1, 0, 0, 0, 500_000),
        7,
        0,
        32767,
        usd(99_999_999.99),
        usd(-0.5),
    )
    assert parse_lines(spark, ORDER_ITEMS, [line]) == [expected]


def test_parser_flags_malformed_records(spark):
    # Synthetic lines, each with a single defect.
    lines = [
        *["", "1,", "1,,a,b", '1,,"a', '1,,a"b', '1,,"a"b', '1,, "a"'],
        *[
            f"{number},,a"
            for number in ('""', "+1", " 1", "1.0", "1e3", "٧", "9223372036854775808")
        ],
        *[
            f"1,{timestamp},a"
            for timestamp in (
                "2024-01-01",
                "2023-02-29 00:00:00",
                "2024-01-01 00:00:60",
                f"{NEW_YEAR}Z",
                f"{NEW_YEAR}.",
            )
        ],
    ]
    assert parse_lines(spark, PRODUCTS, lines) == [None] * len(lines)


def test_sessions_round_trip_through_both_csv_readers(spark, tmp_path):
    sessions = shops.make_edge_case_tables()[SESSIONS.name]
    (tmp_path / "a.csv").write_bytes(
        to_csv_with_header(SESSIONS, sessions[:50], "\r\n").encode()
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(to_csv_with_header(SESSIONS, sessions[50:]).encode())
    )
    (tmp_path / "c.csv").touch()
    assert_same_rows(
        read_csv(spark, str(tmp_path), SESSIONS, strict=True).rows, sessions
    )
    assert_same_rows(load_csv(spark, str(tmp_path), SESSIONS.schema), sessions)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{number},{NEW_YEAR},{name}\n" for number in range(1, 301))
        )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records_df = read_records(spark, str(tmp_path), PRODUCTS).orderBy("line_id")
    expected = [(name, number, number) for name in "ab" for number in range(2, 301)]
    assert (
        rows(records_df.select("product_name", "product_id", "line_number")) == expected
    )


def test_chunk_reports_original_file_name_and_line_numbers(spark, tmp_path):
    chunk_df = create_literal_table(
        spark,
        [("header\nbroken", "a+b/c 100%.csv", 700)],
        "text string, file string, line long",
    )
    chunk_df.write.partitionBy("file", "line").text(str(tmp_path / "pieces"))
    records_df = read_records(spark, str(tmp_path), PRODUCTS)
    assert rows(records_df.select("file_name", "line_number")) == [
        ("a+b/c 100%.csv", 700)
    ]


def test_read_csv_counts_malformed_records_or_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "products.csv").write_text(
        f"header\n1,{NEW_YEAR},Kite\n\nx,{NEW_YEAR},Vase\n"
    )
    result = read_csv(spark, str(tmp_path), PRODUCTS)
    assert (rows(result.rows), result.malformed) == ([(1, at("01-01"), "Kite")], 2)
    with pytest.raises(MalformedRecordsError, match="products.csv:3"):
        read_csv(spark, str(tmp_path), PRODUCTS, strict=True)


def test_load_seed_applies_declared_schema(spark, tmp_path):
    (tmp_path / "steps.csv").write_text(
        'number,name,pattern\n1,"two\nlines",/a\\b\n2,all,""\n'
    )
    assert rows(load_seed(spark, str(tmp_path / "steps.csv"))) == [
        (1, "two\nlines", "/a\\b"),
        (2, "all", ""),
    ]


def create_embedded_database(spark, table, records, table_name) -> str:
    """Load the records into a new process-local, in-memory Derby database and return its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    df = create_literal_table(spark, records, table.schema).withColumn(
        "created_at", F.col("created_at").cast("string")
    )
    writer = df.toDF(*map(str.upper, table.columns)).write.option(
        "createTableColumnTypes", "CREATED_AT TIMESTAMP"
    )
    writer.jdbc(f"{url};create=true", table_name)
    return url


STOCK_SCHEMA = "item string, units int"


@pytest.fixture
def stock(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(spark, str(tmp_path), STOCK_SCHEMA, ["item"], nullable=["item"])
    table.write(
        0,
        create_literal_table(
            spark, [("kite", 1), ("vase", 2), (None, 3)], STOCK_SCHEMA
        ),
        note={"read": 7},
    )
    return table


def test_new_version_applies_upserts_and_deletes(spark, stock):
    stock.write(
        1,
        create_literal_table(
            spark, [(None, 4), ("vase", 0), ("stool", 5)], STOCK_SCHEMA
        ),
        deleted=F.col("units") == 0,
    )
    assert dict(rows(stock.read())) == {"kite": 1, None: 4, "stool": 5}
    assert dict(rows(stock.read(before=1))) == {"kite": 1, "vase": 2, None: 3}
    assert (stock.note(before=1), stock.note(), stock.next_version()) == (
        {"read": 7},
        None,
        2,
    )


def test_only_latest_version_can_be_overwritten(spark, stock):
    stock.write(1, create_literal_table(spark, [("stool", 5)], STOCK_SCHEMA))
    stock.write(1, create_literal_table(spark, [("kite", 6)], STOCK_SCHEMA))
    assert dict(rows(stock.read())) == {"kite": 6, "vase": 2, None: 3}
    with pytest.raises(ValueError, match="past version 0"):
        stock.write(0, stock.read())


def test_failed_write_leaves_previous_version_readable(spark, stock):
    with pytest.raises(Exception, match="disk full"):
        stock.write(1, stock.read().withColumn("units", F.raise_error("disk full")))
    assert (stock.read().count(), stock.next_version()) == (3, 1)


def test_compaction_preserves_deletes_and_limits_directories_scanned(
    spark, stock, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MERGE_FACTOR", 2)
    expected = {"kite": 1, "vase": 2, None: 3}
    updates = [
        ("kite", 4),
        ("vase", 0),
        ("stool", 1),
        (None, 0),
        ("kite", 5),
        ("vase", 6),
    ]
    for version, (item, units) in enumerate(updates, 1):
        stock.write(
            version,
            create_literal_table(spark, [(item, units)], STOCK_SCHEMA),
            deleted=F.col("units") == 0,
        )
        expected[item] = units
        assert_same_rows(stock.read(), [row for row in expected.items() if row[1]])
    scanned_dirs = {Path(file).parent.name for file in stock.read().inputFiles()}
    superseded_dirs = {Path(folder).name for folder in stock.superseded_folders()}
    assert (
        len(scanned_dirs) == 3
        and superseded_dirs
        and not scanned_dirs & superseded_dirs
    )


@pytest.mark.parametrize(
    "ids", [[], [None, -5, 7, 2**40], [block << 30 for block in range(70)]]
)
def test_lookup_by_id_pushes_down_range_filters(spark, tmp_path, ids):
    stored_ids = {None, -5, 6, 7, 2**40, *(block << 30 for block in range(99))}
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"], nullable=["id"])
    table.write(0, create_literal_table(spark, zip(stored_ids), "id long"))
    matched_df = table.lookup(create_literal_table(spark, zip(ids), "id long"))
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        assert (
            not ids
            or f"LessThanOrEqual(id,{ids[-1]})"
            in get_physical_plan(matched_df).split("PushedFilters")[1]
        )
    assert_same_rows(matched_df, zip(ids))


def test_outlier_id_does_not_widen_range_filter_to_full_table(spark):
    keys_df = create_literal_table(spark, zip([3, *range(99_000, 100_000)]), "id long")
    assert spark.range(100_000).where(build_range_filter(keys_df, "id")).count() == 1001


def test_reader_sees_new_versions_from_another_writer(spark, stock):
    reader = KeyedTable(spark, stock.folder, STOCK_SCHEMA, ["item"], nullable=["item"])
    assert reader.read().count() == 3
    for version in (1, 2):
        stock.write(
            version, create_literal_table(spark, [(f"new {version}", 1)], STOCK_SCHEMA)
        )
    assert reader.read().count() == 5


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    checkpointed_df = scratch.checkpoint(spark.range(3))
    assert all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path)
        for file in checkpointed_df.inputFiles()
    )
    assert sorted(rows(checkpointed_df)) == [(0,), (1,), (2,)]


def test_cached_coalesces_small_result_and_unpersists_on_exit(spark):
    with scratch.cached(
        spark.range(100).groupBy(F.col("id") % 50).count()
    ) as counts_df:
        assert counts_df.select(F.spark_partition_id()).distinct().count() == 1
    assert not counts_df.is_cached


def test_cluster_requires_shared_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(cluster_session)


def test_make_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))


def test_overlapping_temporary_settings_restore_original_conf(spark):
    first, second = (
        temporary_settings(spark, {"spark.tillwise.example": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.tillwise.example") == "on"
    assert spark.conf.get("spark.tillwise.example", None) is None


def test_cleanup_deletes_checkpoints_but_not_other_directories(spark, tmp_path):
    checkpointed_df = scratch.checkpoint(spark.range(3))
    file, *_ = checkpointed_df.inputFiles()
    scratch.release_checkpoints(checkpointed_df)
    assert not files.exists(spark, file)
    files.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
