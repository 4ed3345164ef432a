"""Detection of scraper and monitoring bot sessions, which distort traffic and funnel metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.times import (
    MICROS_PER_MINUTE,
    epoch_micros,
    seconds_between,
    time_bucket_start,
)
from tillwise.sources.scratch import checkpoint

SESSION_KEY = "website_session_id"


def flag_automated_sessions(
    pageviews: DataFrame, burst_views: int = 20, max_duration_seconds: int = 86_400
) -> DataFrame:
    """Return sessions with at least `burst_views` views in any 60 seconds, or longer than `max_duration_seconds`."""
    exceeds_max_duration = F.col("span_seconds") > max_duration_seconds
    candidates = checkpoint(
        pageviews.groupBy(SESSION_KEY)
        .agg(
            F.count("*").alias("pageviews"),
            seconds_between(F.min("created_at"), F.max("created_at")).alias(
                "span_seconds"
            ),
        )
        .where((F.col("pageviews") >= burst_views) | exceeds_max_duration)
    )
    return (
        candidates.join(
            _peak_views_per_minute(
                pageviews.join(candidates, SESSION_KEY, "left_semi")
            ),
            SESSION_KEY,
        )
        .withColumns(
            {
                "is_burst": F.col("peak_views_per_minute") >= burst_views,
                "is_endless": exceeds_max_duration,
            }
        )
        .where(F.col("is_burst") | F.col("is_endless"))
    )


def _peak_views_per_minute(pageviews: DataFrame) -> DataFrame:
    """Compute each session's peak pageview count over a 60-second sliding window.

    A view counts from its timestamp to the end of its minute bucket, and again from the start of the next
    bucket until 60 seconds have elapsed. Each bucket can therefore be summed independently, which
    distributes very long sessions across tasks and avoids skew.
    """

    def make_delta(minute: Column, timestamp: Column, delta: int) -> Column:
        return F.struct(
            minute.alias("minute"), timestamp.alias("at"), F.lit(delta).alias("views")
        )

    viewed_at = F.col("seen")
    minute = time_bucket_start(viewed_at, MICROS_PER_MINUTE)
    next_minute = minute + MICROS_PER_MINUTE
    deltas = F.array(
        make_delta(minute, viewed_at, 1),
        make_delta(next_minute, next_minute, 1),
        make_delta(next_minute, viewed_at + MICROS_PER_MINUTE, -1),
    )
    # Combine session and minute into one partition column. With two, Spark would skip the shuffle for input
    # already partitioned by session, leaving all of a session's minutes in one task.
    running_window = Window.partitionBy("session_minute").orderBy("at")
    return (
        pageviews.select(SESSION_KEY, epoch_micros("created_at").alias("seen"))
        .select(SESSION_KEY, F.inline(deltas))
        .groupBy(F.array(SESSION_KEY, "minute").alias("session_minute"), "at")
        .agg(F.sum("views").alias("views"))
        .withColumn("recent_views", F.sum("views").over(running_window))
        .groupBy(F.col("session_minute")[0].alias(SESSION_KEY))
        .agg(F.max("recent_views").alias("peak_views_per_minute"))
    )
