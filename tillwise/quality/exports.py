"""Pre-load validation of an incoming export, stored as a table of CSV lines.

Only well-formed records are checked. A record that violates one constraint is still included in the other checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.quality.keys import (
    FOREIGN_KEY,
    PRIMARY_KEY,
    ColumnConstraint,
    check_not_null,
    count_constraint_violations,
    foreign_key,
    primary_key,
)
from tillwise.schemas import SOURCE_TABLES, TableSpec
from tillwise.sources.csv_records import get_well_formed_records


def parse_export_tables(export_lines: DataFrame) -> dict[str, DataFrame]:
    """Return the well-formed records of each of the six source tables."""
    return {
        name: get_well_formed_records(export_lines, table)
        for name, table in SOURCE_TABLES.items()
    }


def find_missing_values(export_lines: DataFrame) -> DataFrame:
    """Return the file, line and column of every missing required value."""
    line = F.col("line_text")
    has_empty_field = line.startswith(",") | line.contains(",,") | line.endswith(",")
    missing_values = (
        check_not_null(records, *SOURCE_TABLES[name].required).select(
            "line_id", "table_name", "file_name", "line_number", "column_name"
        )
        for name, records in parse_export_tables(
            export_lines.where(has_empty_field)
        ).items()
    )
    return reduce(DataFrame.unionByName, missing_values)


def _get_column_constraint(table: TableSpec, column: str) -> ColumnConstraint:
    if column == table.key:
        return primary_key(table.name, column)
    if column in table.parents:
        return foreign_key(table.name, column, table.parents[column])
    return ColumnConstraint(table.name, column)


def check_source_constraints(
    tables: dict[str, DataFrame], num_tasks: int | None = None
) -> DataFrame:
    """Count the rows in the six tables that violate each of the source database's 38 constraints."""
    constraints = [
        _get_column_constraint(table, column)
        for table in SOURCE_TABLES.values()
        for column in table.required
    ]
    is_primary_key = F.col("kind") == PRIMARY_KEY
    violations_by_type = {
        PRIMARY_KEY: F.when(is_primary_key, F.col("nulls") + F.col("surplus_rows")),
        "not_null": F.when(~is_primary_key, F.col("nulls")),
        FOREIGN_KEY: F.when(F.col("kind") == FOREIGN_KEY, F.col("orphans")),
    }
    return (
        count_constraint_violations(tables, constraints, num_tasks)
        .withColumns(violations_by_type)
        .unpivot(
            ["relation", "column_name"],
            list(violations_by_type),
            "constraint_type",
            "violations",
        )
        .dropna()
        .select(
            F.col("relation").alias("table_name"),
            "constraint_type",
            "column_name",
            "violations",
        )
    )
