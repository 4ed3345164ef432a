"""Warehouse data catalog: the description, lineage and data profile of each column."""

from __future__ import annotations

import inspect
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.quality.descriptions import get_column_description
from tillwise.quality.warehouse import FOREIGN_KEYS, PRIMARY_KEYS
from tillwise.shop import MODELS, MONTH_PARTITION, Shop
from tillwise.sources.literals import create_literal_table

COLUMN_METADATA_SCHEMA = """
    relation string, about string, built_from string,
    column_name string, data_type string, description string, is_key boolean, points_to string
"""


def describe_columns(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of the given models with its type, description and key metadata. No data is read."""
    parents = {(key.relation, key.column_name): key.parent for key in FOREIGN_KEYS}
    metadata_rows = []
    for relation, df in relations.items():
        model_metadata = (
            relation,
            inspect.getdoc(MODELS[relation].build),
            ", ".join(MODELS[relation].inputs),
        )
        for column, data_type in df.drop(MONTH_PARTITION).dtypes:
            key_metadata = column == PRIMARY_KEYS.get(relation), parents.get(
                (relation, column)
            )
            metadata_rows.append(
                (
                    *model_metadata,
                    column,
                    data_type,
                    get_column_description(relation, column),
                    *key_metadata,
                )
            )
    return create_literal_table(
        next(iter(relations.values())).sparkSession,
        metadata_rows,
        COLUMN_METADATA_SCHEMA,
    )


def build_warehouse_catalog(shop: Shop, relations: Iterable[str] = MODELS) -> DataFrame:
    """Join the output of `describe_columns` with each column's null count, range and approximate distinct count.

    Each relation is scanned once, and profiling it shuffles only one partial aggregate row per task.
    """
    models = {relation: shop[relation] for relation in relations}
    profiles = (
        profile_columns(df).withColumn("relation", F.lit(relation))
        for relation, df in models.items()
    )
    return describe_columns(models).join(
        reduce(DataFrame.unionByName, profiles), ["relation", "column_name"]
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's `row_count`, `nulls` and `approx_values`, plus `lowest` and `highest` as strings."""

    def profile_column(name: str) -> Column:
        column = F.col(name)
        value_hash = F.when(column.isNotNull(), F.xxhash64(column))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("nulls"),
            F.hll_sketch_estimate(F.hll_sketch_agg(value_hash)).alias("approx_values"),
            F.min(column).cast("string").alias("lowest"),
            F.max(column).cast("string").alias("highest"),
        )

    return df.agg(F.array(*map(profile_column, df.columns)).alias("profiles")).select(
        F.inline("profiles")
    )
