"""Row counts grouped by a high-cardinality key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillwise.operators.hot_keys import find_hot_keys
from tillwise.operators.task_sizes import exceeds_default_parallelism

# IDs that differ only in these low-order bits share a partition, since adjacent IDs compress better.
NEIGHBOUR_BITS = 6


def count_by_key(
    df: DataFrame,
    key: str,
    counts: Mapping[str, Column],
    having: Column,
    num_tasks: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `counts` by `within` and `key`, and return the groups that satisfy `having`.

    A plain groupBy holds every key a task reads for map-side aggregation, which barely reduces the data here.
    Inputs that need many tasks are therefore repartitioned before counting. Null and hot keys are salted by input
    partition, and only their partial counts and the groups that satisfy `having` reach the final aggregation.
    """
    agg_exprs = [expr.alias(name) for name, expr in counts.items()]
    if exceeds_default_parallelism(df.sparkSession, num_tasks):
        key_col = F.col(key)
        is_salted = key_col.isNull() | key_col.isin(list(find_hot_keys(df, key)))
        key_bucket = (
            F.shiftright(key_col, NEIGHBOUR_BITS)
            if df.schema[key].dataType == LongType()
            else key_col
        )
        df = (
            df.withColumn(
                "part",
                F.when(is_salted, F.spark_partition_id()).otherwise(F.hash(key_bucket)),
            )
            .repartition(num_tasks, "part")
            .groupBy("part", *within, key)
            .agg(*agg_exprs)
            .where(is_salted | having)
        )
        agg_exprs = [F.sum(name).alias(name) for name in counts]
    return df.groupBy(*within, key).agg(*agg_exprs).where(having)
