"""Streaming tables built from the raw pageview stream."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.times import (
    MICROS_PER_MINUTE,
    day_of,
    epoch_micros,
    time_bucket_start,
)
from tillwise.models.funnel import Funnel
from tillwise.models.rollups import aggregate_session_pageviews
from tillwise.models.staging import stage_pageviews
from tillwise.schemas import PAGEVIEWS
from tillwise.sources.keyed_table import AppendOnlyTable
from tillwise.sources.ranges import compute_covering_ranges, log_distance_bucket
from tillwise.sources.scratch import cached
from tillwise.streaming.runtime import StreamingTable, SessionTotals

SESSION_KEY = "website_session_id"


class CleanPageviews(StreamingTable):
    """Cleaned pageviews with duplicate tracking events removed.

    Deduplicates with an anti join against the target table. Streaming `dropDuplicates` would keep a second
    copy of every pageview in the state store and shuffle all duplicates of a pageview to a single task.
    """

    schema = PAGEVIEWS.schema
    key = (SESSION_KEY, "created_at", "pageview_url")
    table_type = AppendOnlyTable

    def start(self, pageviews: DataFrame, every: str | None = None) -> StreamingQuery:
        return self._start(stage_pageviews(pageviews), self._store, every)

    def _store(self, pageviews: DataFrame, version: int) -> None:
        with cached(
            pageviews.groupBy(*self.key).agg(F.min(PAGEVIEWS.key).alias(PAGEVIEWS.key))
        ) as deduplicated:
            # Prune files by timestamp as well as session ID to avoid rescanning a long-running session in full.
            existing_pageviews = self.table.near(
                deduplicated.select(SESSION_KEY, "created_at"), before=version
            )
            self.table.write(
                version,
                deduplicated.join(existing_pageviews, list(self.key), "left_anti"),
            )


class SessionSummary(StreamingTable):
    """First pageview, last pageview and pageview count per session. Late data may replace the first or last."""

    schema = """
        website_session_id long, first_view_at timestamp_ntz, last_view_at timestamp_ntz,
        landing_page string, exit_page string, pageview_count long
    """
    key = (SESSION_KEY,)

    def start(self, pageviews: DataFrame, every: str | None = None) -> StreamingQuery:
        summaries = aggregate_session_pageviews(stage_pageviews(pageviews))
        return self._start(
            summaries, lambda batch, version: self.table.write(version, batch), every
        )


class DailyFunnel(SessionTotals):
    """Number of sessions reaching each funnel step, by the date of their first funnel pageview."""

    schema = "session_date date, step_number int, sessions_reaching_step long"
    key = ("session_date", "step_number")
    session_schema = "website_session_id long, session_date date, max_funnel_step int"

    def __init__(self, spark: SparkSession, folder: str, steps: DataFrame):
        super().__init__(spark, folder)
        self.funnel = Funnel(steps)

    def start(self, pageviews: DataFrame, every: str | None = None) -> StreamingQuery:
        return self._start(stage_pageviews(pageviews), self._store_views, every)

    def _store_views(self, pageviews: DataFrame, version: int) -> None:
        funnel_pageviews = self.funnel.label(pageviews).where(
            F.col("funnel_step").isNotNull()
        )
        session_updates = funnel_pageviews.select(
            SESSION_KEY, day_of("created_at"), "funnel_step"
        ).toDF(*self.sessions.schema.names)
        self._store(session_updates, version)

    def _summaries(self) -> list[Column]:
        return [
            F.min("session_date").alias("session_date"),
            F.max("max_funnel_step").alias("max_funnel_step"),
        ]

    def _contributions(self, sessions: DataFrame) -> DataFrame:
        deltas_by_max_step = sessions.groupBy("session_date", "max_funnel_step").agg(
            F.sum("sign").alias("sessions")
        )
        return self.funnel.reach(deltas_by_max_step, "session_date")


class Visits(StreamingTable):
    """Sessions split into visits at inactivity gaps longer than `pause_minutes`. Late data may merge two visits."""

    schema = "website_session_id long, visit_start timestamp_ntz, visit_end timestamp_ntz, pageviews long"
    key = (SESSION_KEY, "visit_start")

    def __init__(self, spark: SparkSession, folder: str, pause_minutes: int = 30):
        super().__init__(spark, folder)
        self.pause = pause_minutes * MICROS_PER_MINUTE

    def start(self, pageviews: DataFrame, every: str | None = None) -> StreamingQuery:
        return self._start(
            pageviews.select(SESSION_KEY, "created_at"), self._store, every
        )

    def _store(self, pageviews: DataFrame, version: int) -> None:
        # Time buckets are one inactivity gap wide, so a session's pageviews in a bucket always share a visit.
        # Pre-aggregating them limits even heavily skewed sessions to one row per bucket.
        intervals = pageviews.groupBy(
            SESSION_KEY,
            time_bucket_start(epoch_micros("created_at"), self.pause).alias("slot"),
        ).agg(
            F.min("created_at").alias("visit_start"),
            F.max("created_at").alias("visit_end"),
            F.count("*").alias("pageviews"),
        )
        with cached(intervals.drop("slot")) as intervals:
            existing_visits = (
                self.visits_near(intervals, version)
                if version
                else self.table.read(before=0)
            )
            all_intervals = existing_visits.withColumn(
                "is_new", F.lit(False)
            ).unionByName(intervals.withColumn("is_new", F.lit(True)))
            self.table.write(
                version,
                self._changed_visits(all_intervals),
                deleted=F.col("pageviews").isNull(),
            )

    def visits_near(self, intervals: DataFrame, before: int | None = None) -> DataFrame:
        """Return all stored visits within the inactivity gap of a new interval in the same session.

        The result may include a few false positives. Files are pruned by ID and time ranges, then rows are
        filtered by per-session time ranges (at most 65 per session).
        """
        gap = F.make_dt_interval(mins=F.lit(self.pause // MICROS_PER_MINUTE))

        def is_within_gap(start: Column, end: Column) -> Column:
            return (F.col("visit_end") >= start - gap) & (
                F.col("visit_start") <= end + gap
            )

        # A new interval ends at most one inactivity gap after its start.
        start_ranges = compute_covering_ranges(intervals, "visit_start")
        in_any_range = reduce(
            or_,
            [is_within_gap(lower, upper + gap) for lower, upper in start_ranges],
            F.lit(False),
        )
        session_ranges = (
            intervals.withColumn(
                "remoteness", log_distance_bucket(intervals, "visit_start")
            )
            .groupBy(F.col(SESSION_KEY).alias("touched"), "remoteness")
            .agg(F.min("visit_start").alias("first"), F.max("visit_end").alias("last"))
        )
        in_session_range = (F.col(SESSION_KEY) == F.col("touched")) & is_within_gap(
            F.col("first"), F.col("last")
        )
        return (
            self.table.near(intervals.select(SESSION_KEY), before)
            .where(in_any_range)
            .join(session_ranges, in_session_range, "semi")
        )

    def _changed_visits(self, intervals: DataFrame) -> DataFrame:
        """Return new and updated visits, plus tombstones (null `pageviews`) for stored visits merged into them."""
        window = Window.partitionBy(SESSION_KEY).orderBy("visit_start", "is_new")
        max_previous_end = F.max("visit_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_visit_start = F.coalesce(
            epoch_micros("visit_start") - epoch_micros(max_previous_end) > self.pause,
            F.lit(True),
        )
        assigned_intervals = intervals.withColumn(
            "opening", F.when(is_visit_start, F.col("visit_start"))
        ).withColumn("joins", F.max("opening").over(window))
        is_superseded = ~F.col("is_new") & (F.col("joins") != F.col("visit_start"))
        visit_keys = F.array_compact(
            F.array("joins", F.when(is_superseded, F.col("visit_start")))
        )
        belongs_to_visit = F.col("joins") == F.col("visit_start")
        return (
            assigned_intervals.withColumn("visit_start", F.explode(visit_keys))
            .groupBy(*self.key)
            .agg(
                F.max("visit_end").alias("visit_end"),
                F.sum(F.when(belongs_to_visit, F.col("pageviews"))).alias("pageviews"),
                F.bool_or(F.col("is_new") | ~belongs_to_visit).alias("has_changed"),
            )
            .where("has_changed")
        )
