"""Process a change data capture (CDC) feed of orders with at-least-once, out-of-order delivery.

Each change contains the full order row. Changes are ordered by `changed_at`, then `change_id`. They all follow
the snapshot, whose rows are null in both columns and therefore sort first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import MONEY_TOTAL_TYPE, money_sum_or_zero
from tillwise.functions.times import month_of
from tillwise.operators.timeline import next_non_null, running_sum, with_window_measures
from tillwise.schemas import ORDER_CHANGES, ORDERS
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.scratch import cached, checkpoint

CHANGE_SORT_COLUMNS = ("changed_at", "change_id")


def _is_delete() -> Column:
    return F.col("change_type").eqNullSafe("delete")


def _to_change_schema(orders: DataFrame) -> DataFrame:
    return orders.to(ORDER_CHANGES.schema)


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order."""
    latest_change = F.max_by(
        F.struct(*ORDER_CHANGES.columns), F.struct(*CHANGE_SORT_COLUMNS)
    )
    return (
        changes.groupBy(ORDERS.key)
        .agg(latest_change.alias("change"))
        .select("change.*")
    )


class CurrentOrders:
    """A persisted table of current orders, maintained by merging changes into it.

    Each order is stored with its latest change, and deleted orders are kept as tombstones, so a late-arriving
    older change can neither overwrite an order nor restore a deleted one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, ORDER_CHANGES.schema, [ORDERS.key])

    def start_from(self, snapshot: DataFrame) -> None:
        """Write the initial snapshot, unless the table is already initialized."""
        if self.table.next_version() == 0:
            self.table.write(0, _to_change_schema(snapshot))

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes. Only new orders and newer changes are written, so a replay writes no rows."""
        sort_key = F.struct(*CHANGE_SORT_COLUMNS)
        with cached(_get_latest_changes(changes)) as latest:
            existing = self.table.lookup(latest.select(ORDERS.key)).select(
                ORDERS.key, sort_key.alias("stored")
            )
            upserts = latest.join(existing, ORDERS.key, "left").where(
                F.col("stored").isNull() | (sort_key > F.col("stored"))
            )
            self.table.write(self.table.next_version(), upserts)

    def read(self) -> DataFrame:
        return self.table.read().where(~_is_delete()).select(*ORDERS.columns)


def build_order_version_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each order, with each version valid from its change until the next.

    A delete closes the previous version without creating a new one.
    """
    change_log = _to_change_schema(snapshot).unionByName(
        checkpoint(changes.dropDuplicates(["change_id"]))
    )
    return (
        with_window_measures(
            change_log,
            ORDERS.key,
            CHANGE_SORT_COLUMNS,
            version_number=running_sum((~_is_delete()).cast("int")),
            valid_to=next_non_null(F.col("changed_at")),
        )
        .where(~_is_delete())
        .select(
            ORDERS.key,
            "version_number",
            "change_id",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
            *list(ORDERS.columns)[1:],
        )
    )


def get_orders_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the orders table as of a timestamp, given the output of `build_order_version_history`."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
    return history.where(
        has_started & (F.col("is_current") | (as_of < F.col("valid_to")))
    ).select(*ORDERS.columns)


def compute_revenue_restatements(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return reported and restated totals for each month whose order count or revenue changed."""
    latest = _get_latest_changes(changes)
    reported = snapshot.join(
        latest.select(ORDERS.key, "change_id"), ORDERS.key, "left"
    ).withColumns(
        {"counted_before": F.lit(True), "counts_now": F.col("change_id").isNull()}
    )
    restated = latest.where(~_is_delete()).withColumns(
        {"counted_before": F.lit(False), "counts_now": F.lit(True)}
    )
    return (
        reported.unionByName(restated, allowMissingColumns=True)
        .groupBy(month_of("created_at").alias("order_month"))
        .agg(
            F.count_if("counted_before").alias("reported_orders"),
            F.count_if("counts_now").alias("restated_orders"),
            money_sum_or_zero(
                F.when(F.col("counted_before"), F.col("price_usd"))
            ).alias("reported_revenue_usd"),
            money_sum_or_zero(F.when(F.col("counts_now"), F.col("price_usd"))).alias(
                "restated_revenue_usd"
            ),
        )
        .withColumn(
            "difference_usd",
            (F.col("restated_revenue_usd") - F.col("reported_revenue_usd")).cast(
                MONEY_TOTAL_TYPE
            ),
        )
        .where(
            (F.col("difference_usd") != 0)
            | (F.col("restated_orders") != F.col("reported_orders"))
        )
    )
