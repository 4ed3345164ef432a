"""Entry points that run each check with default settings on a folder of source tables or a built warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.task_sizes import compute_task_count
from tillwise.quality import catalog, exports, keys, rules, warehouse
from tillwise.schemas import SOURCE_TABLES
from tillwise.shop import open_shop
from tillwise.sources import parquet


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the violation count for each of the 42 warehouse checks."""
    return warehouse.quality_report(open_shop(spark, folder))


def audit_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each source table."""
    shop = open_shop(spark, folder)
    return parquet.audit_row_counts({name: shop[name] for name in SOURCE_TABLES})


def warehouse_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the type, description, key metadata and data profile of every column in the views and marts."""
    return catalog.build_warehouse_catalog(open_shop(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate key values in the staging relations and marts."""
    return warehouse.find_duplicate_keys(open_shop(spark, folder))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return source rows whose foreign key has no matching parent row."""
    return warehouse.find_orphaned_rows(open_shop(spark, folder))


def check_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose total does not match the sum of their item prices."""
    shop = open_shop(spark, folder)
    return rules.check_order_totals(shop["stg_orders"], shop["fct_order_items"])


def check_one_primary_item(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with more than one primary item."""
    return rules.check_one_primary_item(open_shop(spark, folder)["fct_order_items"])


def check_primary_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return primary items that do not match their order's primary product."""
    shop = open_shop(spark, folder)
    return rules.check_primary_product(shop["stg_orders"], shop["fct_order_items"])


def check_refund_within_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return refunds that exceed the item's price."""
    shop = open_shop(spark, folder)
    return rules.check_refund_within_price(shop["fct_refunds"], shop["fct_order_items"])


def check_session_has_landing_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return session fact rows without a landing page."""
    shop = open_shop(spark, folder)
    if shop.stores_marts:
        return rules.check_session_has_landing_page(shop["fct_sessions"])
    return rules.find_sessions_without_pageviews(
        shop["stg_sessions"], shop["stg_pageviews"], shop["stg_orders"]
    )


def audit_order_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Return order inconsistencies that the business rules do not cover."""
    shop = open_shop(spark, folder)
    return rules.audit_order_consistency(
        shop["stg_orders"], shop["fct_order_items"], shop["fct_refunds"]
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing required values in the folder's `export_lines`."""
    return exports.find_missing_values(
        parquet.read_table(spark, folder, "export_lines")
    )


def check_source_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each source constraint in the folder's `export_lines`."""
    lines = parquet.read_table(spark, folder, "export_lines")
    return exports.check_source_constraints(
        exports.parse_export_tables(lines),
        compute_task_count(lines, weight=keys.KEYS_PER_ROW),
    )
