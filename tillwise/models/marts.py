"""The star schema: a product dimension and four fact tables, built from the staging models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import or_zero
from tillwise.functions.text import normalize
from tillwise.models.rollups import aggregate_session_pageviews
from tillwise.models.staging import SESSION_TAGS
from tillwise.operators.hot_keys import left_join_children
from tillwise.operators.sieve import apply_bloom_filter


def _margin() -> Column:
    return (F.col("price_usd") - F.col("cogs_usd")).alias("margin_usd")


def dim_products(products: DataFrame) -> DataFrame:
    """Build the product dimension with launch timestamps, including products with no sales."""
    return products.select(
        "product_id", "product_name", F.col("created_at").alias("product_created_at")
    )


def fct_sessions(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build the session fact with landing page, exit page and order. Multi-order sessions get one row per order."""
    # Normalize only the two URLs kept per session, which also allows raw pageviews as input.
    pageview_stats = aggregate_session_pageviews(pageviews).withColumns(
        {column: normalize(column) for column in ("landing_page", "exit_page")}
    )
    return assemble_session_fact(sessions, pageview_stats, orders)


def assemble_session_fact(
    sessions: DataFrame, pageview_stats: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build the session fact from pageviews already aggregated by session."""
    return left_join_children(
        sessions.join(pageview_stats, "website_session_id", "left"),
        orders.select("website_session_id", "order_id", "price_usd"),
        "website_session_id",
    ).select(
        "website_session_id",
        F.col("created_at").alias("session_started_at"),
        "user_id",
        "is_repeat_session",
        *SESSION_TAGS,
        "http_referer",
        "landing_page",
        "exit_page",
        or_zero("pageview_count").alias("pageview_count"),
        "order_id",
        F.col("price_usd").alias("revenue_usd"),
        F.col("order_id").isNotNull().alias("is_converted_session"),
    )


def fct_orders(
    orders: DataFrame, sessions: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the order fact, attributing each order to its session. Unmatched sessions and products yield nulls."""
    candidate_sessions = apply_bloom_filter(
        sessions.select("website_session_id", *SESSION_TAGS),
        orders,
        "website_session_id",
    )
    return (
        orders.join(candidate_sessions, "website_session_id", "left")
        .join(
            products.select(
                F.col("product_id").alias("primary_product_id"), "product_name"
            ),
            "primary_product_id",
            "left",
        )
        .select(
            "order_id",
            F.col("created_at").alias("ordered_at"),
            "website_session_id",
            "user_id",
            "primary_product_id",
            F.col("product_name").alias("primary_product_name"),
            "items_purchased",
            "price_usd",
            "cogs_usd",
            _margin(),
            *SESSION_TAGS,
        )
    )


def fct_order_items(items: DataFrame) -> DataFrame:
    """Build the order item fact with margins. `ordered_at` is the item's timestamp, which may lag the order's."""
    return items.select(
        "order_item_id",
        F.col("created_at").alias("ordered_at"),
        "order_id",
        "product_id",
        "is_primary_item",
        "price_usd",
        "cogs_usd",
        _margin(),
    )


def fct_refunds(refunds: DataFrame) -> DataFrame:
    """Build the refund fact with one row per refund. An order item may have multiple refunds."""
    return refunds.select(
        "order_item_refund_id",
        F.col("created_at").alias("refunded_at"),
        "order_item_id",
        "order_id",
        "refund_amount_usd",
    )
