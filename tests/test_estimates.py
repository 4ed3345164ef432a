"""Check that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_duckdb, get_physical_plan, rows
from tillwise import open_shop
from tillwise.reports import estimates, queries
from tillwise.sources.parquet import read_table


@pytest.fixture(params=["large_shop", "awkward_shop", "empty_shop"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_channel_visitors(spark, folder):
    exact_sql = """
        SELECT lower(trim(utm_source)) AS source, date_trunc('month', created_at)::DATE AS month,
            count(*), count(DISTINCT user_id)
        FROM website_sessions GROUP BY source, ROLLUP (month)
    """
    actual = {
        row[:2]: row[2:] for row in rows(queries.approx_channel_visitors(spark, folder))
    }
    assert actual == {
        row[:2]: (row[2], about(row[3]))
        for row in run_duckdb(folder, exact_sql).fetchall()
    }


def test_stored_monthly_sketches_merge_into_yearly_estimates(
    spark, sample_shop, tmp_path
):
    queries.approx_channel_visitors(spark, sample_shop, str(tmp_path))
    yearly_df = estimates.combine_visitor_summaries(
        read_table(spark, str(tmp_path), "visitor_summaries"), F.year("session_month")
    )
    exact_counts = run_duckdb(
        sample_shop,
        "SELECT year(created_at), count(*), count(DISTINCT user_id) FROM website_sessions GROUP BY 1",
    )
    assert sorted(rows(yearly_df)) == [
        (year, sessions, about(users))
        for year, sessions, users in sorted(exact_counts.fetchall())
    ]


def test_rolling_visitors(spark, folder):
    exact_sql = """
        SELECT day, count(*) FILTER (created_at::DATE = day), count(DISTINCT user_id) FILTER (created_at::DATE = day),
            count(DISTINCT user_id) FILTER (created_at::DATE > day - 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT created_at::DATE AS day FROM website_sessions)
        JOIN website_sessions ON created_at::DATE BETWEEN day - 29 AND day
        GROUP BY day
    """
    expected = [
        (day, sessions, *map(about, visitors))
        for day, sessions, *visitors in sorted(run_duckdb(folder, exact_sql).fetchall())
    ]
    assert sorted(rows(queries.approx_rolling_visitors(spark, folder))) == expected


def test_audience_overlap(spark, folder):
    audiences_sql = "SELECT lower(trim(utm_source)), list(user_id) FROM website_sessions WHERE utm_source NOTNULL GROUP BY 1"
    audiences = {
        source: set(users)
        for source, users in run_duckdb(folder, audiences_sql).fetchall()
    }
    actual = sorted(rows(queries.approx_audience_overlap(spark, folder)))
    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for source_a, source_b, approx_union, approx_overlap in actual:
        union_size = len(audiences[source_a] | audiences[source_b])
        assert approx_union == about(union_size)
        assert approx_overlap == pytest.approx(
            len(audiences[source_a] & audiences[source_b]),
            abs=max(2, 0.03 * union_size),
        )


def test_audience_overlap_uses_single_block_join_without_shuffling_pairs(
    spark, scattered, sample_shop
):
    overlap_df = estimates.approx_audience_overlap(
        open_shop(spark, sample_shop)["stg_sessions"], block_size=5
    )
    post_join_plan, _ = get_physical_plan(overlap_df).split("Join ")
    assert "Exchange" not in post_join_plan
    assert_same_rows(
        overlap_df, rows(queries.approx_audience_overlap(spark, sample_shop))
    )


def test_session_duration_quantiles(spark, folder):
    durations_sql = """
        SELECT lower(trim(device_type)), website_session_id IN (SELECT website_session_id FROM shop_orders),
            list(seconds)
        FROM website_sessions JOIN (
            SELECT website_session_id, (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 AS seconds
            FROM website_pageviews GROUP BY 1
        ) USING (website_session_id)
        GROUP BY 1, 2
    """
    groups = {row[:2]: row[2] for row in run_duckdb(folder, durations_sql).fetchall()}
    actual = rows(queries.approx_session_duration_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(durations) for group, durations in groups.items()
    }
    for device, converted, sessions, *quantiles in actual:
        durations = groups[device, converted]
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in durations
            assert (
                sum(duration <= estimate for duration in durations) / sessions
                >= probability - 0.002
            )
            assert (
                sum(duration < estimate for duration in durations) / sessions
                <= probability + 0.002
            )


def assert_frequent_urls(actual: list[tuple], views: dict[str, int]) -> None:
    total = sum(views.values())
    assert {url for url, _, _ in actual} >= {
        url for url, count in views.items() if count >= 0.002 * total
    }
    for url, estimate, total_views in actual:
        assert (
            total_views == total
            and views[url] >= 0.001 * total
            and abs(estimate - views[url]) <= 0.0005 * total
        )


def test_frequent_urls(spark, folder):
    views = dict(
        run_duckdb(
            folder,
            "SELECT lower(trim(pageview_url)), count(*) FROM website_pageviews GROUP BY 1",
        ).fetchall()
    )
    assert_frequent_urls(rows(queries.approx_frequent_urls(spark, folder)), views)


def test_frequent_urls_with_long_tail_exceeding_sketch_capacity(spark):
    url = (
        F.when(F.col("id") % 500 < 100, F.col("id") % 500)
        .otherwise(-F.col("id"))
        .cast("string")
    )
    pageviews = spark.range(0, 400_000, numPartitions=5).select(
        url.alias("pageview_url")
    )
    views = {str(key): 800 for key in range(100)} | {
        str(-key): 1 for key in range(400_000) if key % 500 >= 100
    }
    assert_frequent_urls(rows(estimates.approx_frequent_urls(pageviews)), views)
