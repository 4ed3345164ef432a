"""Helpers for processing a backlog in batches of ascending key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_batch_boundaries(df: DataFrame, key: str, num_batches: int) -> list[int]:
    """Return the inclusive upper key bounds of `num_batches` roughly equal batches, or [] for empty input."""
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    approx_bounds, max_key = df.agg(
        F.percentile_approx(key, quantiles), F.max(key)
    ).first()
    return (
        []
        if max_key is None
        else [*(min(bound, max_key) for bound in approx_bounds[:-1]), max_key]
    )


def filter_after_key(df: DataFrame, key: str, lower_bound: int | None) -> DataFrame:
    """Return rows with a key greater than `lower_bound`, or all rows if the bound is None."""
    return df if lower_bound is None else df.where(F.col(key) > lower_bound)


def split_into_batches(df: DataFrame, key: str, num_batches: int) -> list[DataFrame]:
    """Split the rows into contiguous, non-overlapping key ranges."""
    bounds = compute_batch_boundaries(df, key, num_batches)
    return [
        filter_after_key(df, key, lower).where(F.col(key) <= upper)
        for lower, upper in zip([None, *bounds], bounds)
    ]
