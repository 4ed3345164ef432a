"""Test that streaming results match batch results despite out-of-order input and mid-batch restarts."""

from __future__ import annotations

import os
import random
from datetime import timedelta
from pathlib import Path

import pytest

from tests import shops
from tests.shops import at, usd
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb,
    get_physical_plan,
    rows,
    statement,
    stopping_at_commit,
)
from tillwise.schemas import PAGEVIEWS
from tillwise.session import temporary_settings
from tillwise.sources import keyed_table
from tillwise.sources.literals import create_literal_table
from tillwise.sources.parquet import MissingTable
from tillwise.streaming import queries
from tillwise.streaming.runtime import STATE_STORE_SETTINGS, read_table_stream
from tillwise.streaming.traffic import CleanPageviews, SessionSummary, Visits

PAGEVIEWS_TABLE = "website_pageviews"


def write_batch_file(folder: Path, table_name: str, records: list[tuple]) -> Path:
    table_dir = folder / f"{table_name}.parquet"
    file_path = table_dir / f"{len(list(table_dir.glob('*')))}.parquet"
    shops.write_parquet(file_path, table_name, records)
    return file_path


def split_into_three_batches(table_name: str) -> list[list[tuple]]:
    records = shops.make_edge_case_tables()[table_name]
    random.Random(0).shuffle(records)
    return [records[batch_index::3] for batch_index in range(3)]


@pytest.mark.parametrize(
    "query, streamed",
    [
        (queries.stream_session_summary, [PAGEVIEWS_TABLE]),
        (queries.stream_daily_funnel, [PAGEVIEWS_TABLE]),
        (queries.stream_split_visits, [PAGEVIEWS_TABLE]),
        (queries.stream_daily_conversion, ["website_sessions", "shop_orders"]),
        (queries.stream_channel_revenue, ["shop_orders"]),
        (queries.stream_refund_alerts, ["order_item_refunds"]),
    ],
)
def test_stream_matches_batch_with_late_data_and_restarts(
    spark, awkward_shop, tmp_path, monkeypatch, query, streamed
):
    monkeypatch.setattr(keyed_table, "MERGE_FACTOR", 2)
    source = tmp_path / "source"
    target = str(tmp_path / "job")
    for name, records in shops.make_edge_case_tables().items():
        if name not in streamed:
            write_batch_file(source, name, records)
    for batch_index in range(3):
        for name in streamed:
            write_batch_file(source, name, split_into_three_batches(name)[batch_index])
        if batch_index:
            # Interrupt one micro-batch between the sink commit and Spark's checkpoint commit, and one before both.
            with stopping_at_commit(f"{target}/table", committed=batch_index == 1):
                query(spark, str(source), target)
        result_df = query(spark, str(source), target)
    assert_matches_sql(result_df, statement(query.__name__), awkward_shop)


def test_ingest_deduplicates_pageviews_across_restarts(spark, awkward_shop, tmp_path):
    for records in split_into_three_batches(PAGEVIEWS_TABLE):
        write_batch_file(tmp_path, PAGEVIEWS_TABLE, records)
        for committed in (False, True):
            with stopping_at_commit(str(tmp_path), committed):
                queries.stream_ingest_pageviews(
                    spark, str(tmp_path), str(tmp_path / "job")
                )
        ingested_rows = rows(
            queries.stream_ingest_pageviews(spark, str(tmp_path), str(tmp_path / "job"))
        )
    staged_rows = run_duckdb(awkward_shop, statement("stage_pageviews")).fetchall()
    assert set(ingested_rows) < set(staged_rows)
    assert_same_rows(
        [pageview[1:] for pageview in ingested_rows],
        {pageview[1:] for pageview in staged_rows},
    )


def test_late_pageview_merges_two_visits(spark, tmp_path):
    write_batch_file(
        tmp_path,
        PAGEVIEWS_TABLE,
        [(1, at("01-01 23:30"), 1, "/"), (2, at("01-02 00:30"), 1, "/")],
    )
    assert (
        queries.stream_split_visits(spark, str(tmp_path), str(tmp_path / "job")).count()
        == 2
    )
    write_batch_file(tmp_path, PAGEVIEWS_TABLE, [(3, at("01-02 00:00"), 1, "/")])
    visits_df = queries.stream_split_visits(spark, str(tmp_path), str(tmp_path / "job"))
    assert rows(visits_df) == [(1, at("01-01 23:30"), at("01-02 00:30"), 3)]


def test_small_batch_prunes_history_with_time_range_pushdown(spark, tmp_path):
    timestamps = [
        at("01-01 02:30:00.000001") + timedelta(hours=hour) for hour in range(5_000)
    ]
    write_batch_file(
        tmp_path,
        PAGEVIEWS_TABLE,
        [(key, timestamp, 1, "/") for key, timestamp in enumerate(timestamps)],
    )
    pageviews_job = CleanPageviews(spark, str(tmp_path / "views"))
    visits_job = Visits(spark, str(tmp_path / "visits"))
    queries.stream_ingest_pageviews(spark, str(tmp_path), pageviews_job.folder)
    queries.stream_split_visits(spark, str(tmp_path), visits_job.folder)

    new_rows = [(1, timestamps[-1]), (1, at("03-10 02:30:00.000001"))]
    batch_df = create_literal_table(
        spark, new_rows, "website_session_id long, created_at timestamp_ntz"
    )
    history_by_time_column = {
        "created_at": pageviews_job.table.near(batch_df),
        "visit_start": visits_job.visits_near(
            batch_df.selectExpr("*", "created_at visit_start", "created_at visit_end")
        ),
    }
    for time_column, history_df in history_by_time_column.items():
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            assert (
                f"LessThanOrEqual({time_column},"
                in get_physical_plan(history_df).split("PushedFilters")[1]
            )
        assert_same_rows(history_df.select("website_session_id", time_column), new_rows)


def test_run_once_job_raises_on_missing_source(spark, tmp_path):
    with pytest.raises(MissingTable):
        queries.stream_split_visits(spark, str(tmp_path / "mistyped"))


def test_late_file_with_old_mtime_is_processed(spark, tmp_path):
    first, second = shops.make_clean_tables()[PAGEVIEWS_TABLE][:2]
    write_batch_file(tmp_path, PAGEVIEWS_TABLE, [first])
    queries.stream_session_summary(spark, str(tmp_path), str(tmp_path / "job"))
    os.utime(write_batch_file(tmp_path, PAGEVIEWS_TABLE, [second]), (1, 1))
    assert (
        queries.stream_session_summary(spark, str(tmp_path), str(tmp_path / "job"))
        .first()
        .pageview_count
        == 2
    )


def test_correction_retracts_refund_alert(spark, tmp_path):
    write_batch_file(tmp_path, "order_items", shops.make_clean_tables()["order_items"])
    for refund_id, (amount, expected_alerts) in enumerate(
        [(30.01, []), (0.01, [(2, usd(30.02))]), (-5, [])]
    ):
        write_batch_file(
            tmp_path,
            "order_item_refunds",
            [(refund_id, at("01-05"), 2, 1, usd(amount))],
        )
        alerts_df = queries.stream_refund_alerts(
            spark, str(tmp_path), str(tmp_path / "job")
        )
        assert (
            rows(alerts_df.select("order_item_id", "refunded_usd")) == expected_alerts
        )


def test_running_job_processes_new_files_without_changing_session_conf(spark, tmp_path):
    job = SessionSummary(spark, str(tmp_path / "job"))
    stream_df = read_table_stream(
        spark, str(tmp_path), PAGEVIEWS, batch_bytes=1, wait_for_table=True
    )
    streaming_query = job.start(stream_df, every="100 milliseconds")
    try:
        assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)
        for pageview in shops.make_clean_tables()[PAGEVIEWS_TABLE][:3]:
            write_batch_file(tmp_path / "incoming", PAGEVIEWS_TABLE, [pageview])
        (tmp_path / "incoming" / f"{PAGEVIEWS_TABLE}.parquet").rename(
            tmp_path / f"{PAGEVIEWS_TABLE}.parquet"
        )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert job.table.next_version() == 3
    assert rows(job.read()) == [
        (1, at("01-01 23:50"), at("01-01 23:59"), "/home", "/thank-you", 3)
    ]
