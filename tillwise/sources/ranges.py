"""Range filters that cover a batch's IDs or timestamps, for Parquet data skipping.

Most values in a batch are recent and a few are very old. Bucketing them by the log2 of their distance from
the maximum gives at most 65 ranges and stops one old value from forcing a scan of everything in between.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from tillwise.functions.times import epoch_micros

RANGE_FILTER_TYPES = (LongType(), TimestampNTZType())


def log_distance_bucket(keys_df: DataFrame, column: str) -> Column:
    """Bucket each value by the log2 of its distance from the column's maximum."""
    is_timestamp = keys_df.schema[column].dataType == TimestampNTZType()
    numeric_value = (epoch_micros(column) if is_timestamp else F.col(column)).cast(
        "double"
    )
    return F.floor(
        F.log2(keys_df.agg(F.max(numeric_value)).scalar() - numeric_value + 1)
    )


def compute_covering_ranges(
    keys_df: DataFrame, column: str
) -> list[tuple[Column, Column]]:
    """Return the lower and upper bounds of each range as literals."""
    dtype = keys_df.schema[column].dataType
    buckets = keys_df.withColumn(
        "remoteness", log_distance_bucket(keys_df, column)
    ).groupBy("remoteness")
    # Collect as strings to avoid time zone conversion of timestamps in Python.
    bounds = (
        buckets.agg(F.min(column).cast("string"), F.max(column).cast("string"))
        .dropna()
        .collect()
    )
    return [
        (F.lit(low).cast(dtype), F.lit(high).cast(dtype)) for _, low, high in bounds
    ]


def build_range_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate that matches nulls and a superset of the column's values in `keys_df`."""
    predicates = [
        F.col(column).between(*bounds)
        for bounds in compute_covering_ranges(keys_df, column)
    ]
    return reduce(or_, predicates, F.col(column).isNull())
