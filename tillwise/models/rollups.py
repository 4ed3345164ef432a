"""Rollups that aggregate child rows to one row per parent.

Pre-aggregating makes the join to the parent one-to-one. It also mitigates skew: a session with a third
of all pageviews or orders is reduced by map-side aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import money_sum, or_zero
from tillwise.models.sequences import PAGEVIEW_SORT_COLUMNS


def landing_page() -> Column:
    """Return an aggregate expression for the URL of a session's first pageview."""
    return F.min_by("pageview_url", F.struct(*PAGEVIEW_SORT_COLUMNS))


def aggregate_session_pageviews(pageviews: DataFrame) -> DataFrame:
    """Aggregate pageviews by session into first and last timestamps, landing and exit pages, and a count."""
    return pageviews.groupBy("website_session_id").agg(
        F.min("created_at").alias("first_view_at"),
        F.max("created_at").alias("last_view_at"),
        landing_page().alias("landing_page"),
        F.max_by("pageview_url", F.struct(*PAGEVIEW_SORT_COLUMNS)).alias("exit_page"),
        F.count("*").alias("pageview_count"),
    )


def session_outcomes(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per session with `orders`, `revenue_usd` (null without orders) and `is_converted`."""
    order_totals = orders.groupBy("website_session_id").agg(
        F.count("*").alias("orders"), money_sum("price_usd").alias("revenue_usd")
    )
    return sessions.join(order_totals, "website_session_id", "left").withColumns(
        {"orders": or_zero("orders"), "is_converted": F.col("orders").isNotNull()}
    )


def session_landings(outcomes: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Add `landing_page` and `pageview_count` to each session (null and 0 if it has no pageviews)."""
    pageview_stats = aggregate_session_pageviews(pageviews).select(
        "website_session_id", "landing_page", "pageview_count"
    )
    return outcomes.join(pageview_stats, "website_session_id", "left").fillna(
        {"pageview_count": 0}
    )


def get_conversions_from_fact(fct_sessions: DataFrame) -> DataFrame:
    """Map the session fact to the `session_outcomes` columns, keeping a separate row for each order."""
    return fct_sessions.withColumnsRenamed(
        {"session_started_at": "created_at", "is_converted_session": "is_converted"}
    ).withColumn("orders", F.col("is_converted").cast("long"))


def get_landings_from_fact(fct_sessions: DataFrame) -> DataFrame:
    """Derive `session_landings` from the stored session fact without a join. Only converted sessions are shuffled."""
    sessions = get_conversions_from_fact(fct_sessions).drop("order_id")
    converted = (
        sessions.where(F.col("is_converted"))
        .groupBy(sessions.drop("orders", "revenue_usd").columns)
        .agg(
            F.count("*").alias("orders"), money_sum("revenue_usd").alias("revenue_usd")
        )
    )
    return converted.unionByName(sessions.where(~F.col("is_converted")))


def session_fact_aggregates() -> list[Column]:
    """Return outcome aggregates matching the session fact's grain: a session counts once per order, at least once."""
    return [
        F.sum(F.greatest("orders", F.lit(1))).alias("sessions"),
        F.sum("orders").alias("orders"),
        money_sum("revenue_usd").alias("revenue_usd"),
    ]


def aggregate_item_refunds(fct_refunds: DataFrame) -> DataFrame:
    """Aggregate refunds by order item into a count, total amount, and first and last refund timestamps."""
    return fct_refunds.groupBy("order_item_id").agg(
        F.count("*").alias("refunds"),
        money_sum("refund_amount_usd").alias("refunded_usd"),
        F.min("refunded_at").alias("first_refund_at"),
        F.max("refunded_at").alias("last_refund_at"),
    )


def join_item_refunds(fct_order_items: DataFrame, fct_refunds: DataFrame) -> DataFrame:
    """Return one row per item with `is_refunded` and the `aggregate_item_refunds` columns (null without refunds)."""
    joined = fct_order_items.join(
        aggregate_item_refunds(fct_refunds), "order_item_id", "left"
    )
    return joined.withColumn("is_refunded", F.col("refunds").isNotNull())
