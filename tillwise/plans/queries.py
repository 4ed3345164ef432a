"""Warehouse jobs that read a folder of source tables and write to `target` (a scratch folder by default)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.batches import split_into_batches
from tillwise.plans import order_changes
from tillwise.plans.gated_build import run_gated_build
from tillwise.plans.incremental_sessions import IncrementalSessionFact
from tillwise.plans.journal import Journal
from tillwise.plans.outcomes import QUALITY_REPORT_TABLE
from tillwise.plans.publishing import list_published_relations
from tillwise.plans.refresh import Refresh, open_sources
from tillwise.shop import Warehouse
from tillwise.sources.parquet import materialize_table, read_table
from tillwise.sources.scratch import create_scratch_folder


def _open_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    return Warehouse(spark, target or create_scratch_folder(spark, "warehouse"))


def snapshot_raw_tables(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Snapshot the six source tables into the warehouse's raw layer and return their row counts."""
    return Refresh(
        open_sources(spark, folder), _open_warehouse(spark, target)
    ).snapshot()


def refresh_warehouse(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Run a full refresh with quality checks and return a summary of each stored mart."""
    return (
        Refresh(open_sources(spark, folder), _open_warehouse(spark, target))
        .run()
        .drop("built_in_run")
    )


def resume_warehouse_refresh(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Refresh in two runs: the first stops after the traffic marts, and the second resumes from its journal."""
    initial_run = Refresh(open_sources(spark, folder), _open_warehouse(spark, target))
    initial_run.snapshot()
    initial_run.build_marts(["dim_products", "fct_sessions"])
    resumed_run = Refresh(
        open_sources(spark, folder),
        Warehouse(spark, initial_run.warehouse.folder),
        resume=True,
    )
    return resumed_run.run().drop("amount_usd")


def gated_warehouse_build(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build only the relations whose inputs pass their quality checks, and return each relation's status."""
    warehouse = _open_warehouse(spark, target)
    return run_gated_build(
        open_sources(spark, folder),
        warehouse,
        Journal(spark, warehouse.journal_folder, resume=False),
    )


def gated_check_outcomes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Run the gated build and return the status of each of its 42 checks: passed, failed or skipped."""
    warehouse = _open_warehouse(spark, target)
    gated_warehouse_build(spark, folder, warehouse.folder)
    return read_table(spark, warehouse.audit_folder, QUALITY_REPORT_TABLE).drop(
        "passed"
    )


def query_published_warehouse(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh and publish the warehouse, then list its twenty relations from a separate Spark session."""
    database = database or ("tillwise" if target else f"tillwise_{uuid.uuid4().hex}")
    Refresh(
        open_sources(spark, folder), _open_warehouse(spark, target), database=database
    ).run()
    return list_published_relations(spark.newSession(), database)


def merge_order_changes(
    spark: SparkSession, folder: str, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the folder's `order_changes` into the stored orders and return the result."""
    sources = open_sources(spark, folder)
    orders = order_changes.CurrentOrders(
        spark, target or create_scratch_folder(spark, "orders")
    )
    orders.start_from(sources["shop_orders"])
    for changes in split_into_batches(sources["order_changes"], "change_id", batches):
        orders.merge(changes)
    return orders.read()


def order_version_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write and return the history of every order, with a validity interval for each version (SCD Type 2)."""
    sources = open_sources(spark, folder)
    history = order_changes.build_order_version_history(
        sources["shop_orders"], sources["order_changes"]
    )
    return materialize_table(
        history, target or create_scratch_folder(spark, "orders"), "order_versions"
    )


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months whose reported orders or revenue are restated by the folder's `order_changes`."""
    sources = open_sources(spark, folder)
    return order_changes.compute_revenue_restatements(
        sources["shop_orders"], sources["order_changes"]
    )


def incremental_fct_sessions(
    spark: SparkSession, folder: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally load unprocessed source rows into the session fact table and return it."""
    fact = IncrementalSessionFact(
        spark, target or create_scratch_folder(spark, "sessions")
    )
    fact.catch_up(open_sources(spark, folder), batches)
    return fact.read()
