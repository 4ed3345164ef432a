"""Full refresh: snapshot the sources, then build, publish, document and validate the star schema."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import money_sum
from tillwise.operators.task_sizes import scale_parallelism
from tillwise.plans.gated_build import run_gated_build
from tillwise.plans.journal import Journal
from tillwise.plans.outcomes import report_failures, store_check_outcomes
from tillwise.plans.publishing import publish, register_warehouse
from tillwise.quality.catalog import describe_columns
from tillwise.quality.warehouse import quality_report
from tillwise.schemas import FUNNEL_STEPS, SOURCE_TABLES, TABLES
from tillwise.session import run_concurrently
from tillwise.shop import MARTS, MODELS, Shop, Warehouse
from tillwise.sources import files
from tillwise.sources.database import Database, read_jdbc
from tillwise.sources.lookups import default_funnel_steps, load_seed
from tillwise.sources.parquet import (
    MissingTable,
    audit_row_counts,
    materialize_table,
    read_table,
)

# Amount column used to reconcile each fact table with the shop's accounting records.
CONTROL_TOTAL_COLUMNS = {
    "fct_sessions": "revenue_usd",
    "fct_orders": "margin_usd",
    "fct_order_items": "margin_usd",
    "fct_refunds": "refund_amount_usd",
}


def open_sources(
    spark: SparkSession,
    source: str | Database,
    funnel_steps_csv: str | None = None,
    default_funnel: bool = False,
) -> Shop:
    """Open the operational tables from a folder of Parquet tables or a database.

    The funnel lookup comes from the given CSV file, the default lookup (if requested) or the folder's own table,
    in that order. If none is available, reading it raises an error: another shop's URLs would give a wrong funnel.
    """

    def read_source(name: str) -> DataFrame:
        is_lookup = name == FUNNEL_STEPS.name
        if is_lookup and (funnel_steps_csv or default_funnel):
            return (
                load_seed(spark, funnel_steps_csv)
                if funnel_steps_csv
                else default_funnel_steps(spark)
            )
        if not isinstance(source, Database):
            return read_table(spark, source, name)
        if is_lookup:
            raise MissingTable(f"A database brings no {name}; give them as a CSV file.")
        return read_jdbc(spark, source, TABLES[name])

    return Shop(read_source, None if isinstance(source, Database) else source)


class Refresh:
    """A single refresh run. With `resume`, it skips the steps completed since the last fresh start."""

    def __init__(
        self,
        sources: Shop,
        warehouse: Warehouse,
        resume: bool = False,
        database: str | None = None,
    ):
        spark = warehouse.spark
        source_folder = sources.source_folder
        if source_folder and files.qualify_path(
            spark, source_folder
        ) == files.qualify_path(spark, warehouse.raw_folder):
            raise ValueError(
                "The source is the warehouse's own raw area, which the snapshot would replace."
            )
        self.sources = sources
        self.warehouse = warehouse
        self.database = database
        self.journal = Journal(spark, warehouse.journal_folder, resume)

    def run(self, strict: bool = False) -> DataFrame:
        """Run all remaining steps and return the `summary`. Failed checks raise only in strict mode."""
        self._copy_sources_and_lookup()
        self.build_marts()
        run_concurrently(
            self.warehouse.spark,
            lambda step: step(),
            [self.publish, lambda: self.check(strict)],
        )
        return self.summary()

    def run_gated(self, strict: bool = False) -> DataFrame:
        """Run all remaining steps, building the marts with `run_gated_build`, and return the build statuses."""
        self._copy_sources_and_lookup()
        try:
            return run_gated_build(self.warehouse, self.warehouse, self.journal, strict)
        finally:
            self.publish()

    def snapshot(self) -> DataFrame:
        """Overwrite the six raw tables with exact copies of their sources and return their row counts."""
        self.journal.finish(SOURCE_TABLES, self._copy)
        return audit_row_counts({name: self.warehouse[name] for name in SOURCE_TABLES})

    def build_marts(self, names: Iterable[str] = MARTS) -> None:
        """Rebuild the given marts from the snapshots only, skipping those already completed."""
        if pending := [name for name in names if name not in self.journal.finished_in]:
            with scale_parallelism(*self.warehouse.inputs_of(pending)):
                self.journal.finish(
                    pending,
                    lambda name: self.warehouse.store_mart(
                        name, self.warehouse.derive(name)
                    ),
                )

    def publish(self) -> None:
        """Register temporary views, plus catalog entries if `database` is set, and write the column documentation."""
        published = publish(self.warehouse)
        if self.database:
            register_warehouse(self.warehouse, self.database)
        documentation = describe_columns(
            {name: published[name] for name in MODELS if name in published}
        )
        materialize_table(
            documentation.coalesce(1), self.warehouse.audit_folder, "catalog"
        )

    def check(self, strict: bool = False) -> DataFrame:
        """Run the warehouse quality checks and write the report under `audit`."""
        with scale_parallelism(*self.warehouse.inputs_of(MARTS)):
            check_results = quality_report(self.warehouse).collect()
        report = store_check_outcomes(self.warehouse, check_results)
        report_failures(check_results, strict)
        return report

    def summary(self) -> DataFrame:
        """Return one row per stored mart with the run that built it, its row count and its control total."""
        mart_summaries = (
            self.warehouse[name].select(
                F.lit(name).alias("relation"),
                F.lit(self.journal.finished_in[name]).alias("built_in_run"),
                F.count("*").alias("row_count"),
                money_sum(CONTROL_TOTAL_COLUMNS.get(name, F.lit(None))).alias(
                    "amount_usd"
                ),
            )
            for name in MARTS
        )
        return reduce(DataFrame.unionByName, mart_summaries)

    def _copy(self, name: str) -> None:
        self.warehouse.store_raw(name, self.sources[name])

    def _copy_sources_and_lookup(self) -> None:
        pending = [
            step
            for step in (*SOURCE_TABLES, FUNNEL_STEPS.name)
            if step not in self.journal.finished_in
        ]
        # Open all sources first so that a missing table fails the run before anything is overwritten.
        run_concurrently(self.warehouse.spark, lambda name: self.sources[name], pending)
        self.journal.finish(pending, self._copy)
