"""Exact quantile scores without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.timeline import running_sum, with_window_measures, total


def with_quantile_scores(
    df: DataFrame, num_buckets: int, **metrics: Column
) -> DataFrame:
    """Add a score from 1 to `num_buckets` per metric, based on the fraction of rows with a strictly lower value.

    Ties get the same score. Only a histogram of the values is sorted, giving a lower bound for each score.
    The input rows are then compared with those bounds, so they are scanned twice but never shuffled.
    """
    unpivoted = df.select(
        F.posexplode(F.array(*metrics.values())).alias("which", "value")
    )
    histogram = unpivoted.groupBy("which", "value").count()
    ranked = with_window_measures(
        histogram,
        "which",
        ["value"],
        up_to=running_sum(F.col("count")),
        of=total(F.col("count")),
    )
    bucket_idx = F.call_function(
        "div", (F.col("up_to") - F.col("count")) * num_buckets, F.col("of")
    )
    thresholds = (
        ranked.groupBy("which", (bucket_idx + 1).alias("score"))
        .agg(F.min("value").alias("lowest"))
        .take(num_buckets * len(metrics))
    )

    def compute_score(metric_idx: int, value: Column) -> Column:
        candidate_scores = [
            F.when(value >= row.lowest, row.score)
            for row in thresholds
            if row.which == metric_idx
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return df.withColumns(
        {
            name: compute_score(i, value)
            for i, (name, value) in enumerate(metrics.items())
        }
    )
