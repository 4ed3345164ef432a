"""Entry points for building individual warehouse models from a folder of source tables.

Staging and sequencing models are published as views. Marts are written to the warehouse at `target`,
or to a scratch folder if no target is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.shop import Warehouse, open_shop
from tillwise.sources.parquet import materialize_view
from tillwise.sources.scratch import create_scratch_folder


def _build_view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return materialize_view(open_shop(spark, folder)[name], name)


def _build_mart(
    spark: SparkSession, folder: str, name: str, target: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, target or create_scratch_folder(spark, "warehouse"))
    return warehouse.store_mart(name, open_shop(spark, folder).derive(name))


def stage_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stage sessions with normalized UTM tags and device type."""
    return _build_view(spark, folder, "stg_sessions")


def stage_pageviews(spark: SparkSession, folder: str) -> DataFrame:
    """Stage pageviews with normalized URLs."""
    return _build_view(spark, folder, "stg_pageviews")


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stage orders using the warehouse schema."""
    return _build_view(spark, folder, "stg_orders")


def stage_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Stage order items with `is_primary_item` converted to a boolean."""
    return _build_view(spark, folder, "stg_order_items")


def stage_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Stage refunds using the warehouse schema."""
    return _build_view(spark, folder, "stg_refunds")


def sequence_pageviews(spark: SparkSession, folder: str) -> DataFrame:
    """Number the pageviews within each session."""
    return _build_view(spark, folder, "sequenced_pageviews")


def sequence_user_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Number each customer's orders."""
    return _build_view(spark, folder, "sequenced_orders")


def dim_products(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build and write the product dimension."""
    return _build_mart(spark, folder, "dim_products", target)


def fct_sessions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build and write the session fact table."""
    return _build_mart(spark, folder, "fct_sessions", target)


def fct_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build and write the order fact table."""
    return _build_mart(spark, folder, "fct_orders", target)


def fct_order_items(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build and write the order item fact table."""
    return _build_mart(spark, folder, "fct_order_items", target)


def fct_refunds(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build and write the refund fact table."""
    return _build_mart(spark, folder, "fct_refunds", target)
