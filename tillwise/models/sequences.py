"""Sequencing of pageviews per session and orders per customer, ordered by timestamp with ID as the tiebreaker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.timeline import (
    next_non_null,
    row_number,
    with_window_measures,
    total,
)

PAGEVIEW_SORT_COLUMNS = ("created_at", "website_pageview_id")
SESSION_SORT_COLUMNS = ("created_at", "website_session_id")
ORDER_SORT_COLUMNS = ("created_at", "order_id")


def sequence_pageviews(pageviews: DataFrame) -> DataFrame:
    """Add the pageview number, session pageview count and next URL. A session's only view is both landing and exit."""
    return with_window_measures(
        pageviews,
        "website_session_id",
        PAGEVIEW_SORT_COLUMNS,
        pageview_number=row_number(),
        session_pageview_count=total(F.lit(1)),
        next_pageview_url=next_non_null(F.col("pageview_url")),
    ).select(
        "website_pageview_id",
        "website_session_id",
        "created_at",
        "pageview_url",
        "pageview_number",
        "session_pageview_count",
        "next_pageview_url",
        (F.col("pageview_number") == 1).alias("is_landing_page"),
        (F.col("pageview_number") == F.col("session_pageview_count")).alias(
            "is_exit_page"
        ),
    )


def sequence_user_orders(orders: DataFrame) -> DataFrame:
    """Number each customer's orders and add the timestamp of their next order."""
    return with_window_measures(
        orders,
        "user_id",
        ORDER_SORT_COLUMNS,
        user_order_sequence=row_number(),
        next_order_at=next_non_null(F.col("created_at")),
    ).select(
        "order_id",
        "user_id",
        F.col("created_at").alias("ordered_at"),
        "primary_product_id",
        "price_usd",
        "cogs_usd",
        "user_order_sequence",
        "next_order_at",
    )
