"""Publish warehouse relations as session-scoped views or as shared catalog tables and views."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.models import view_sql
from tillwise.schemas import FUNNEL_STEPS, SOURCE_TABLES
from tillwise.shop import MARTS, MONTH_PARTITION, SEQUENCES, STAGING, Warehouse
from tillwise.sources import files
from tillwise.sources.parquet import materialize_view

LAYERS = {
    "raw": SOURCE_TABLES,
    "seeds": [FUNNEL_STEPS.name],
    "staging": STAGING,
    "intermediate": SEQUENCES,
    "marts": MARTS,
}
STORED_TABLES = [*SOURCE_TABLES, FUNNEL_STEPS.name, *MARTS]
SEQUENCE_STATEMENTS = {
    "sequenced_pageviews": view_sql.sequenced_pageviews,
    "sequenced_orders": view_sql.sequenced_orders,
}


def publish(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register and return temporary views for the stored tables and their derived views. No table is scanned."""
    published = {
        name: materialize_view(warehouse[name], name)
        for name in filter(warehouse.is_stored, STORED_TABLES)
    }
    for name, statement in _generate_view_statements(warehouse, prefix=""):
        published[name] = materialize_view(warehouse.spark.sql(statement), name)
    return published


def register_warehouse(warehouse: Warehouse, database: str) -> None:
    """Register the stored tables and their views in a catalog database for other sessions and tools.

    The tables are external and point to the current versions. A session that has already queried a table keeps
    reading a consistent snapshot of that version until it runs REFRESH TABLE.
    """
    spark = warehouse.spark
    prefix = f"{_quote_identifier(database)}."
    database_location = _quote_literal(
        files.qualify_path(spark, f"{warehouse.folder}/catalog")
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {database_location}"
    )
    for name in filter(warehouse.is_stored, STORED_TABLES):
        _register_external_table(
            spark, prefix + name, warehouse.location(name), warehouse[name]
        )
    for name, statement in _generate_view_statements(warehouse, prefix):
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}{name} AS {statement}")


def list_published_relations(spark: SparkSession, database: str) -> DataFrame:
    """Return the layer, kind, row count and column count of each warehouse relation, as seen by the given session."""

    def summarize_relation(layer: str, name: str) -> DataFrame:
        qualified_name = f"{_quote_identifier(database)}.{name}"
        df = spark.table(qualified_name)
        return df.select(
            F.lit(name).alias("relation"),
            F.lit(layer).alias("layer"),
            F.lit(
                "view"
                if spark.catalog.getTable(qualified_name).tableType == "VIEW"
                else "table"
            ).alias("kind"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )

    return reduce(
        DataFrame.union,
        (
            summarize_relation(layer, name)
            for layer, names in LAYERS.items()
            for name in names
        ),
    )


def _generate_view_statements(
    warehouse: Warehouse, prefix: str
) -> Iterator[tuple[str, str]]:
    """Yield the name and SQL of each view whose source snapshot is stored, in dependency order."""
    for view, (_, (source,), _) in STAGING.items():
        if warehouse.is_stored(source):
            yield view, view_sql.build_staging_sql(
                prefix + source, SOURCE_TABLES[source]
            )
            for name in (
                name for name, model in SEQUENCES.items() if view in model.inputs
            ):
                yield name, SEQUENCE_STATEMENTS[name](
                    prefix + view, warehouse.hot_keys(source)
                )


def _register_external_table(
    spark: SparkSession, table: str, location: str, df: DataFrame
) -> None:
    is_partitioned = MONTH_PARTITION in df.columns and not df.isEmpty()
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} exists and is not an external table, so it is not the warehouse's to replace."
            )
        if MONTH_PARTITION not in df.columns and spark.table(table).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_literal(location)}")
            return
        # Each partition has its own location, so recreate the table. Dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, location, "parquet")
    if is_partitioned:
        spark.catalog.recoverPartitions(table)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
