"""A build with a data quality gate: marts downstream of a failed check are skipped."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from tillwise.operators.task_sizes import scale_parallelism
from tillwise.plans.journal import Journal
from tillwise.plans.outcomes import (
    FAILED,
    SKIPPED,
    report_failures,
    store_check_outcomes,
)
from tillwise.quality.warehouse import quality_report
from tillwise.shop import MARTS, MODELS, STAGING, Shop, Warehouse
from tillwise.sources.literals import create_literal_table
from tillwise.sources.parquet import materialize_table

BUILT = "built"


def run_gated_build(
    shop: Shop, warehouse: Warehouse, journal: Journal, strict: bool = False
) -> DataFrame:
    """Build the shop's relations into the warehouse and return (relation, status, violations).

    A staging relation with any violation fails, and its downstream relations are skipped. A skipped
    mart keeps its previous version. Built marts are also checked, but they have no dependents, so their
    results do not affect any status. Marts that the journal records as finished are not rebuilt.

    The statuses and all check results are written under `audit`; a check that reads a skipped mart is
    skipped. A strict run then fails if any check failed.
    """
    check_results = quality_report(shop, among=STAGING).collect()
    violations: Counter[str] = Counter()
    for result in check_results:
        violations[result.relation] += result.violations

    status = {name: FAILED if violations[name] else BUILT for name in STAGING}
    for name, model in MODELS.items():
        if name not in status:
            status[name] = (
                BUILT
                if all(status[upstream] == BUILT for upstream in model.inputs)
                else SKIPPED
            )

    if buildable_marts := [name for name in MARTS if status[name] == BUILT]:
        with scale_parallelism(*shop.inputs_of(buildable_marts)):
            journal.finish(
                buildable_marts,
                lambda name: warehouse.store_mart(name, shop.derive(name)),
            )
            check_results += quality_report(warehouse, among=buildable_marts).collect()

    status_rows = [
        (name, status[name], violations[name] if name in STAGING else None)
        for name in MODELS
    ]
    status_df = create_literal_table(
        warehouse.spark, status_rows, "relation string, status string, violations long"
    )
    status_df = materialize_table(
        status_df.coalesce(1), warehouse.audit_folder, "build_status"
    )
    store_check_outcomes(warehouse, check_results)
    report_failures(check_results, strict)
    return status_df
