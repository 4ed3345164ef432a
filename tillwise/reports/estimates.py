"""Approximate audience sizes, session durations and frequent URLs, computed from fixed-size sketches.

Tasks shuffle sketches instead of user ids or URLs, so shuffle size does not grow with traffic volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.times import day_of, month_of, seconds_between
from tillwise.models.rollups import aggregate_session_pageviews
from tillwise.session import shuffle_partitions
from tillwise.sources.scratch import checkpoint

# 2**14 HyperLogLog registers take 8 KB and have a standard error of 0.8%.
VISITOR_SKETCH_BITS = 14
# 2**15 theta-sketch entries have a standard error of 0.55% of the union size, including for intersections.
AUDIENCE_SKETCH_BITS = 15
# Audiences are compared in blocks of about this many sources, and a sketch is shuffled once per block.
SOURCES_PER_BLOCK = 32
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# URL sketches are first merged into this many groups, so that no single task merges every partition's sketch.
URL_SUMMARY_GROUPS = 256


def _visitor_sketch() -> Column:
    return F.hll_sketch_agg("user_id", VISITOR_SKETCH_BITS).alias("visitor_sketch")


def _estimate_distinct_visitors(sketches: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def build_monthly_visitor_summaries(sessions: DataFrame) -> DataFrame:
    """Build a session count and visitor sketch per source and month, to be stored and merged later."""
    return sessions.groupBy(
        "utm_source", month_of("created_at").alias("session_month")
    ).agg(F.count("*").alias("sessions"), _visitor_sketch())


def combine_visitor_summaries(
    summaries: DataFrame, *group_columns: Column | str
) -> DataFrame:
    """Roll up monthly summaries into sessions and estimated distinct visitors by any grouping, such as quarter or year."""
    return summaries.groupBy(*group_columns).agg(
        F.sum("sessions").alias("sessions"),
        _estimate_distinct_visitors("visitor_sketch").alias("approx_visitors"),
    )


def approx_channel_visitors(summaries: DataFrame) -> DataFrame:
    """Estimate distinct visitors per source and month, plus an all-time row per source with a null month."""
    periods = summaries.withColumn(
        "session_month", F.explode(F.array("session_month", F.lit(None)))
    )
    return combine_visitor_summaries(periods, "utm_source", "session_month")


def approx_rolling_visitors(
    sessions: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct visitors over the trailing `window_days` calendar days ending on each day with sessions."""
    daily_sketches = sessions.groupBy(day_of("created_at").alias("day")).agg(
        F.count("*").alias("sessions"), _visitor_sketch()
    )
    day_offset = F.col("age")
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("day", day_offset).alias("session_date"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("sessions"))).alias("sessions"),
            *[
                _estimate_distinct_visitors(
                    F.when(day_offset < days, F.col("visitor_sketch"))
                ).alias(f"visitors_{days}d")
                for days in window_days
            ],
        )
        .where(F.col("sessions").isNotNull())
    )


def approx_audience_overlap(
    sessions: DataFrame, block_size: int = SOURCES_PER_BLOCK
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of non-null sources.

    The output is inherently quadratic in the number of sources. Only sketches are joined, never visitor rows.
    Each pair is formed and estimated in the task that joins its two blocks, so pairs are never shuffled.
    """
    audiences = checkpoint(
        sessions.where(F.col("utm_source").isNotNull())
        .groupBy("utm_source")
        .agg(F.theta_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("audience"))
    )
    num_blocks = max(1, math.ceil(audiences.count() / block_size))
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    replicated = audiences.select(
        F.pmod(F.hash("utm_source"), num_blocks), block_ids, "utm_source", "audience"
    )
    left = replicated.toDF("a", "b", "source_a", "audience_a")
    right = replicated.toDF("b", "a", "source_b", "audience_b")
    repartitioned = left.repartition(
        shuffle_partitions(sessions.sparkSession), "a", "b"
    )
    pairs = repartitioned.join(right, ["a", "b"]).where(
        F.col("source_a") < F.col("source_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("audience_a", "audience_b", AUDIENCE_SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("audience_a", "audience_b")
    )
    estimates = pairs.select(
        "source_a",
        "source_b",
        union_size.alias("approx_either"),
        intersection_size.alias("approx_both"),
    )
    return estimates.withColumn("approx_both", F.least("approx_both", "approx_either"))


def approx_session_duration_quantiles(
    outcomes: DataFrame, pageviews: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of session duration (first to last pageview) by device and conversion status."""
    duration = seconds_between("first_view_at", "last_view_at")
    quantiles = F.percentile_approx(
        duration, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        outcomes.join(aggregate_session_pageviews(pageviews), "website_session_id")
        .groupBy("device_type", "is_converted")
        .agg(
            F.count("*").alias("sessions"),
            *[
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def approx_frequent_urls(pageviews: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every URL with at least `min_share` of all pageviews, and none with less than half that share.

    The count error is below `min_share` / 4 of all pageviews. A frequent-items sketch tracking n URLs has an
    error below 3/n of the row count, so tracking 20 / `min_share` URLs is enough at any URL cardinality.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        pageviews.select(
            "pageview_url", (F.spark_partition_id() % URL_SUMMARY_GROUPS).alias("part")
        )
        .groupBy("part")
        .agg(
            F.call_function(
                "approx_top_k_accumulate",
                F.col("pageview_url"),
                F.lit(max_items_tracked),
            ).alias("summary"),
            F.count("*").alias("views"),
        )
    )
    # Group by a constant so that empty input produces no rows, unlike a global aggregate.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("summary"), F.lit(max_items_tracked)
        ).alias("summary"),
        F.sum("views").alias("total_views"),
    )
    top_urls = F.call_function("approx_top_k_estimate", F.col("summary"), F.lit(top_k))
    return merged.select(
        F.inline(top_urls).alias("pageview_url", "approx_views"), "total_views"
    ).where(F.col("approx_views") >= 0.75 * min_share * F.col("total_views"))
