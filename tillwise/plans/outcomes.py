"""Persist data quality check results and report failures."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from tillwise.quality.warehouse import CHECKS
from tillwise.shop import Warehouse
from tillwise.sources.literals import create_literal_table
from tillwise.sources.parquet import materialize_table

log = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"
QUALITY_REPORT_TABLE = "quality_report"
OUTCOMES_SCHEMA = "relation string, check_name string, column_name string, status string, violations long, passed boolean"


class ChecksFailed(RuntimeError):
    """Raised when checks fail in strict mode. The warehouse and its quality report are still written."""


def store_check_outcomes(
    warehouse: Warehouse, check_results: Sequence[Row]
) -> DataFrame:
    """Overwrite the stored report with rows from `quality_report`, marking all other checks as skipped."""
    outcomes = dict.fromkeys(CHECKS, (SKIPPED, None, None))
    for *check, violations, passed in check_results:
        outcomes[tuple(check)] = PASSED if passed else FAILED, violations, passed
    report = create_literal_table(
        warehouse.spark,
        [(*check, *outcome) for check, outcome in outcomes.items()],
        OUTCOMES_SCHEMA,
    )
    return materialize_table(
        report.coalesce(1), warehouse.audit_folder, QUALITY_REPORT_TABLE
    )


def report_failures(check_results: Sequence[Row], strict: bool) -> None:
    """Log a warning for failed checks, or raise `ChecksFailed` in strict mode."""
    failures = [
        f"{check.relation} {check.check_name} {check.column_name}".strip()
        + f" ({check.violations})"
        for check in sorted(check_results)
        if not check.passed
    ]
    if failures:
        message = f"{len(failures)} checks failed: {', '.join(failures)}"
        if strict:
            raise ChecksFailed(message)
        log.warning(message)
