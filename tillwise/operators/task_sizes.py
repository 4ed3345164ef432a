"""Task sizing based on row counts.

Spark sizes tasks by compressed bytes. An ID takes a few bytes on disk but about a hundred in a sort or a hash
table, so a default-sized task can read ten million IDs and use a gigabyte of memory.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import shuffle_partitions, temporary_settings

ROWS_PER_TASK_SETTING = "spark.tillwise.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

ESTIMATED_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def compute_task_count(*tables: DataFrame, weight: int = 1) -> int:
    """Return the number of tasks needed if each row uses as much memory as `weight` IDs. Triggers a count."""
    row_count = reduce(DataFrame.union, (table.select() for table in tables)).count()
    return math.ceil(row_count * weight / get_rows_per_task(tables[0].sparkSession))


def spread(df: DataFrame, num_tasks: int, *keys: str) -> DataFrame:
    """Repartition by `keys` if needed, so a join, aggregation or window on them is not coalesced into fewer tasks."""
    return (
        df.repartition(num_tasks, *keys)
        if exceeds_default_parallelism(df.sparkSession, num_tasks)
        else df
    )


def scale_parallelism(*tables: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales scan and shuffle parallelism to the tables' row count.

    Unlike `spread`, this also limits how much data a task sorts and aggregates before the first shuffle, and how
    much is broadcast to it.
    """
    spark = tables[0].sparkSession
    num_tasks = compute_task_count(*tables)
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        **_get_adaptive_broadcast_settings(spark),
    }
    return temporary_settings(
        spark, settings if exceeds_default_parallelism(spark, num_tasks) else {}
    )


def exceeds_default_parallelism(spark: SparkSession, num_tasks: int) -> bool:
    """Return whether `num_tasks` exceeds the parallelism that adaptive execution already gives a large shuffle."""
    return num_tasks > min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )


def _get_adaptive_broadcast_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that apply the session's broadcast threshold to uncompressed size instead of file size.

    Files below the threshold can hold millions of orders. Only adaptive execution measures the uncompressed size.
    """
    if spark.conf.get("spark.sql.adaptive.enabled").lower() != "true":
        return {}
    threshold = spark.conf.get(
        ADAPTIVE_BROADCAST_THRESHOLD_SETTING, None
    ) or spark.conf.get(ESTIMATED_BROADCAST_THRESHOLD_SETTING)
    return {
        ADAPTIVE_BROADCAST_THRESHOLD_SETTING: threshold,
        ESTIMATED_BROADCAST_THRESHOLD_SETTING: "-1",
        # Otherwise a small table with mostly empty partitions is not broadcast, and a product's orders go to one task.
        "spark.sql.adaptive.nonEmptyPartitionRatioForBroadcastJoin": "0",
    }
