"""Access a shop's relations by name, derived from source tables or read from a materialized warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.times import month_of
from tillwise.models import marts, rollups, sequences, staging
from tillwise.models.view_sql import SEQUENCE_KEYS
from tillwise.operators.hot_keys import find_hot_keys
from tillwise.sources import files
from tillwise.sources.parquet import (
    find_table,
    materialize_table,
    read_version_metadata,
    read_table,
)


class Model(NamedTuple):
    """A model's build function and the names of its input relations.

    Staging inputs listed in `cleans_itself` are replaced by their source tables, which the function cleans itself.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    cleans_itself: tuple[str, ...] = ()


STAGING = {
    "stg_sessions": Model(staging.stage_sessions, ("website_sessions",)),
    "stg_pageviews": Model(staging.stage_pageviews, ("website_pageviews",)),
    "stg_products": Model(staging.stage_products, ("products",)),
    "stg_orders": Model(staging.stage_orders, ("shop_orders",)),
    "stg_order_items": Model(staging.stage_order_items, ("order_items",)),
    "stg_refunds": Model(staging.stage_refunds, ("order_item_refunds",)),
}
SEQUENCES = {
    "sequenced_pageviews": Model(sequences.sequence_pageviews, ("stg_pageviews",)),
    "sequenced_orders": Model(sequences.sequence_user_orders, ("stg_orders",)),
}
MARTS = {
    "dim_products": Model(marts.dim_products, ("stg_products",)),
    "fct_sessions": Model(
        marts.fct_sessions,
        ("stg_sessions", "stg_pageviews", "stg_orders"),
        ("stg_pageviews",),
    ),
    "fct_orders": Model(
        marts.fct_orders, ("stg_orders", "stg_sessions", "stg_products")
    ),
    "fct_order_items": Model(marts.fct_order_items, ("stg_order_items",)),
    "fct_refunds": Model(marts.fct_refunds, ("stg_refunds",)),
}
VIEWS = STAGING | SEQUENCES
MODELS = VIEWS | MARTS

# Timestamp column used to derive each fact table's partition when monthly partitioning is enabled.
FACT_TIMESTAMP_COLUMNS = {
    "fct_sessions": "session_started_at",
    "fct_orders": "ordered_at",
    "fct_order_items": "ordered_at",
    "fct_refunds": "refunded_at",
}
MONTH_PARTITION = "event_month"


class Shop:
    """Expose source tables and models as DataFrames through `shop[name]`, without materializing them."""

    stores_marts = False

    def __init__(
        self, read: Callable[[str], DataFrame], source_folder: str | None = None
    ):
        self.source_folder = source_folder
        self._read = read
        self._relations: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._relations:
            self._relations[name] = self._load(name)
        return self._relations[name]

    def _load(self, name: str) -> DataFrame:
        return self.derive(name) if name in MODELS else self._read(name)

    def derive(self, name: str) -> DataFrame:
        """Build a model from its inputs, even if a materialized version exists."""
        build, inputs, raw_inputs = MODELS[name]
        return build(
            *[
                self[STAGING[dep].inputs[0] if dep in raw_inputs else dep]
                for dep in inputs
            ]
        )

    def inputs_of(self, names: Iterable[str]) -> list[DataFrame]:
        """Return the distinct input relations of the given models."""
        return [
            self[dep]
            for dep in dict.fromkeys(
                dep for name in names for dep in MODELS[name].inputs
            )
        ]

    def spend(self) -> DataFrame:
        """Return the cleaned `marketing_spend`, which comes from the ad platforms rather than the shop."""
        return staging.stage_spend(self["marketing_spend"])

    def session_outcomes(self) -> DataFrame:
        """Return one row per session with its order totals."""
        return rollups.session_outcomes(self["stg_sessions"], self["stg_orders"])

    def session_landings(self) -> DataFrame:
        """Return `session_outcomes` with each session's landing page and pageview count."""
        return rollups.session_landings(self.session_outcomes(), self["stg_pageviews"])

    def conversions(self) -> DataFrame:
        """Return the cheapest input on which `rollups.session_fact_aggregates` yields the session fact's metrics."""
        return self.session_outcomes()


class Warehouse(Shop):
    """A materialized shop: source snapshots under `raw`, marts under `marts`, test results under `audit`."""

    stores_marts = True

    def __init__(
        self, spark: SparkSession, folder: str, partition_by_month: bool = False
    ):
        self.spark = spark
        self.folder = folder
        self.raw_folder = f"{folder}/raw"
        self.marts_folder = f"{folder}/marts"
        self.audit_folder = f"{folder}/audit"
        self.journal_folder = f"{folder}/audit/journal"
        self.partition_by_month = partition_by_month
        super().__init__(partial(read_table, spark, self.raw_folder), self.raw_folder)

    def _load(self, name: str) -> DataFrame:
        if name in MARTS:
            return read_table(self.spark, self.marts_folder, name)
        return super()._load(name)

    def session_outcomes(self) -> DataFrame:
        return self.session_landings().drop(
            "landing_page", "exit_page", "pageview_count"
        )

    def session_landings(self) -> DataFrame:
        return rollups.get_landings_from_fact(self["fct_sessions"])

    def conversions(self) -> DataFrame:
        return rollups.get_conversions_from_fact(self["fct_sessions"])

    def location(self, name: str) -> str | None:
        """Return the fully qualified path of the current version of a snapshot or mart, if any."""
        path = find_table(
            self.spark, self.marts_folder if name in MARTS else self.raw_folder, name
        )
        return path and files.qualify_path(self.spark, path)

    def is_stored(self, name: str) -> bool:
        return (
            name in self._relations.keys() - VIEWS.keys()
            or self.location(name) is not None
        )

    def hot_keys(self, name: str) -> list[int]:
        """Return a snapshot's skewed keys, which have too many rows to sequence in a single task."""
        return read_version_metadata(self.spark, self.raw_folder, name) or []

    def store_raw(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a snapshot, record its hot keys and invalidate the memoized views."""
        metadata_fn = (
            (lambda stored_df: list(find_hot_keys(stored_df, SEQUENCE_KEYS[name])))
            if name in SEQUENCE_KEYS
            else None
        )
        self._relations[name] = materialize_table(
            df, self.raw_folder, name, note=metadata_fn
        )
        for view in VIEWS:
            self._relations.pop(view, None)
        return self._relations[name]

    def store_mart(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a mart. Partitioned fact tables get an `event_month` column for partition pruning."""
        partition_by = (
            [MONTH_PARTITION]
            if self.partition_by_month and name in FACT_TIMESTAMP_COLUMNS
            else []
        )
        if partition_by:
            # Rebalance by month to avoid small files and split oversized partitions.
            df = df.withColumn(
                MONTH_PARTITION, month_of(FACT_TIMESTAMP_COLUMNS[name])
            ).hint("rebalance", MONTH_PARTITION)
        self._relations[name] = materialize_table(
            df, self.marts_folder, name, partition_by
        )
        return self._relations[name]


def open_shop(spark: SparkSession, folder: str) -> Shop:
    """Open a shop from a folder containing either source tables or a materialized warehouse."""
    warehouse = Warehouse(spark, folder)
    is_warehouse = any(
        files.exists(spark, path)
        for path in (warehouse.marts_folder, warehouse.raw_folder)
    )
    return (
        warehouse if is_warehouse else Shop(partial(read_table, spark, folder), folder)
    )
