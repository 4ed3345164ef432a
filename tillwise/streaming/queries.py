"""Run each streaming job over the source files currently in a folder and return the resulting table.

Job state and output are stored in `target`, or in scratch space by default. Calling a function again with
the same target resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.schemas import (
    FUNNEL_STEPS,
    ORDER_ITEMS,
    ORDERS,
    PAGEVIEWS,
    REFUNDS,
    SESSIONS,
)
from tillwise.sources.parquet import read_table
from tillwise.sources.scratch import create_scratch_folder
from tillwise.streaming.runtime import read_table_stream
from tillwise.streaming.sales import ChannelRevenue, DailyConversion, RefundAlerts
from tillwise.streaming.traffic import (
    CleanPageviews,
    DailyFunnel,
    SessionSummary,
    Visits,
)


def _resolve_target_folder(spark: SparkSession, target: str | None) -> str:
    return target or create_scratch_folder(spark, "stream")


def stream_ingest_pageviews(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return cleaned, deduplicated pageviews."""
    job = CleanPageviews(spark, _resolve_target_folder(spark, target))
    job.start(read_table_stream(spark, folder, PAGEVIEWS)).awaitTermination()
    return job.read()


def stream_session_summary(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return each session's landing page, exit page and pageview count."""
    job = SessionSummary(spark, _resolve_target_folder(spark, target))
    job.start(read_table_stream(spark, folder, PAGEVIEWS)).awaitTermination()
    return job.read()


def stream_daily_funnel(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the daily purchase funnel."""
    job = DailyFunnel(
        spark,
        _resolve_target_folder(spark, target),
        read_table(spark, folder, FUNNEL_STEPS.name),
    )
    job.start(read_table_stream(spark, folder, PAGEVIEWS)).awaitTermination()
    return job.read()


def stream_split_visits(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Split sessions into visits at inactivity gaps longer than 30 minutes."""
    job = Visits(spark, _resolve_target_folder(spark, target))
    job.start(read_table_stream(spark, folder, PAGEVIEWS)).awaitTermination()
    return job.read()


def stream_daily_conversion(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the daily conversion rate from the session and order streams."""
    job = DailyConversion(spark, _resolve_target_folder(spark, target))
    job.start(
        read_table_stream(spark, folder, SESSIONS),
        read_table_stream(spark, folder, ORDERS),
    ).awaitTermination()
    return job.read()


def stream_channel_revenue(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return hourly orders, revenue and margin per channel."""
    job = ChannelRevenue(spark, _resolve_target_folder(spark, target))
    job.start(
        read_table_stream(spark, folder, ORDERS),
        read_table(spark, folder, SESSIONS.name),
    ).awaitTermination()
    return job.read()


def stream_refund_alerts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return items refunded for more than their price."""
    job = RefundAlerts(spark, _resolve_target_folder(spark, target))
    job.start(
        read_table_stream(spark, folder, REFUNDS),
        read_table(spark, folder, ORDER_ITEMS.name),
    ).awaitTermination()
    return job.read()
