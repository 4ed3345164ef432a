"""Landing page reports over `Shop.session_landings`. Sessions count once; those without pageviews are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import money_sum_or_zero, safe_divide
from tillwise.functions.text import page_of
from tillwise.functions.times import month_of
from tillwise.operators.timeline import with_window_measures, total
from tillwise.sources.scratch import checkpoint

TRAFFIC_SEGMENT_COLUMNS = ("session_month", "utm_source", "utm_campaign", "device_type")


def _prepare_landings(landings: DataFrame) -> DataFrame:
    return landings.where(F.col("landing_page").isNotNull()).withColumns(
        {
            "session_month": month_of("created_at"),
            "landing_page": page_of("landing_page"),
        }
    )


def landing_page_performance(landings: DataFrame) -> DataFrame:
    """Aggregate bounces (single-pageview sessions), conversions and revenue by month, landing page and device."""
    return (
        _prepare_landings(landings)
        .groupBy("session_month", "landing_page", "device_type")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("pageview_count") == 1).alias("bounces"),
            F.count_if("is_converted").alias("converted_sessions"),
            money_sum_or_zero("revenue_usd").alias("revenue_usd"),
        )
        .withColumn("bounce_rate", safe_divide("bounces", "sessions"))
        .withColumn("conversion_rate", safe_divide("converted_sessions", "sessions"))
    )


def landing_page_lift(
    landings: DataFrame, segment_columns: Sequence[str] = TRAFFIC_SEGMENT_COLUMNS
) -> DataFrame:
    """Compute each landing page's lift: actual conversions divided by those expected at the peer conversion rate.

    Peers are sessions with the same `segment_columns` values and a different landing page. Sessions
    without peers have no baseline and are excluded.
    """
    segment_page_counts = checkpoint(
        _prepare_landings(landings)
        .groupBy(*segment_columns, "landing_page")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("is_converted").alias("converted"),
        )
        .select(
            F.to_json(F.struct(*segment_columns)).alias("traffic"),
            "landing_page",
            "sessions",
            "converted",
        )
    )
    segment_totals = {
        f"all_{column}": total(F.col(column)) for column in ("sessions", "converted")
    }
    peer_rate = safe_divide(
        F.col("all_converted") - F.col("converted"),
        F.col("all_sessions") - F.col("sessions"),
    )
    return (
        with_window_measures(
            segment_page_counts, "traffic", ["landing_page"], **segment_totals
        )
        .withColumn("peer_rate", peer_rate)
        .where(F.col("peer_rate").isNotNull())
        .groupBy("landing_page")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("converted").alias("converted_sessions"),
            F.sum(F.col("sessions") * F.col("peer_rate")).alias("expected_conversions"),
        )
        .withColumn("lift", safe_divide("converted_sessions", "expected_conversions"))
    )
