"""Hot key detection and skew-aware joins for keys with too many rows for a single task."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.tillwise.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Expected sample count for a key at the threshold, which estimates its row count with about 10% error.
SAMPLE_ROWS_PER_HOT_KEY = 100


def find_hot_keys(df: DataFrame, key: str) -> dict[Any, int]:
    """Return the hot keys and their estimated row counts from a sample of the key column.

    The result is capped at the number of shuffle partitions, so it stays small, and any omitted key is
    either below the threshold or no larger than an average partition. Callers use it only to distribute
    work: their results do not depend on which keys are returned.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, SAMPLE_ROWS_PER_HOT_KEY / threshold)
    top_key_counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .dropna()
        .groupBy(key)
        .count()
        .where(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .take(shuffle_partitions(spark))
    )
    return {value: int(count / fraction) for value, count in top_key_counts}


def left_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join `parents` to `children`, handling skewed join keys. `key` must be unique in `parents`.

    Adaptive query execution cannot split the right side of a left join. Parents with hot keys (at most one
    per shuffle partition) are therefore broadcast, which avoids shuffling their child rows.
    """
    hot_keys = list(find_hot_keys(children, key))
    if not hot_keys:
        return parents.join(children, key, "left")
    is_hot = F.col(key).isin(hot_keys)
    is_non_hot = ~is_hot | F.col(key).isNull()
    non_hot_joined = parents.where(is_non_hot).join(
        children.where(is_non_hot), key, "left"
    )
    return non_hot_joined.unionByName(
        children.where(is_hot).join(F.broadcast(parents.where(is_hot)), key)
    )
