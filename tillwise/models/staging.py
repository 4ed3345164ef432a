"""Staging models. Each cleans text and flag values while preserving the source table's rows and columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.functions.text import normalize, trim_spaces

SESSION_TAGS = ("utm_source", "utm_campaign", "utm_content", "device_type")


def _stage(
    raw: DataFrame, table: schemas.TableSpec, **cleaning_exprs: Column
) -> DataFrame:
    return raw.select(
        [
            cleaning_exprs.get(column, F.col(column)).alias(column)
            for column in table.columns
        ]
    )


def stage_sessions(raw: DataFrame) -> DataFrame:
    """Normalize UTM tags and device type. Blank and literal "NULL" tags remain strings and count as channels."""
    tags = {tag: normalize(tag) for tag in SESSION_TAGS}
    return _stage(
        raw, schemas.SESSIONS, is_repeat_session=F.col("is_repeat_session") != 0, **tags
    )


def stage_pageviews(raw: DataFrame) -> DataFrame:
    """Normalize URLs, keeping query strings and fragments."""
    return _stage(raw, schemas.PAGEVIEWS, pageview_url=normalize("pageview_url"))


def stage_products(raw: DataFrame) -> DataFrame:
    """Trim product names, preserving case because reports display them."""
    return _stage(raw, schemas.PRODUCTS, product_name=trim_spaces("product_name"))


def stage_orders(raw: DataFrame) -> DataFrame:
    """Select the order columns; no cleaning is needed."""
    return _stage(raw, schemas.ORDERS)


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Convert `is_primary_item` to a boolean, treating any nonzero value as true."""
    return _stage(
        raw, schemas.ORDER_ITEMS, is_primary_item=F.col("is_primary_item") != 0
    )


def stage_refunds(raw: DataFrame) -> DataFrame:
    """Select the refund columns; no cleaning is needed."""
    return _stage(raw, schemas.REFUNDS)


def stage_spend(raw: DataFrame) -> DataFrame:
    """Normalize UTM tags the same way as for sessions so that channels match."""
    return _stage(
        raw,
        schemas.MARKETING_SPEND,
        **{tag: normalize(tag) for tag in ("utm_source", "utm_campaign")},
    )
