"""Skew-resistant window functions for tables where one key holds a large share of the rows.

A plain window sends all rows of a key to one task. A `Timeline` first splits each hot key into slices of
consecutive rows, evaluates the window within each slice, and then corrects the result with a one-row
summary of every other slice: the preceding row count, the next value, and so on. The hot rows are
checkpointed once for this, so the plan reads and shuffles all other rows once, as a plain window would.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillwise.operators.hot_keys import find_hot_keys
from tillwise.session import shuffle_partitions
from tillwise.sources.scratch import checkpoint

SLICE = "timeline_slice"
SORT_KEY = "timeline_sort_key"
SLICES_PER_PARTITION = 8
MAX_SLICES = 16_384
SAMPLE_ROWS_PER_SLICE = 16
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be evaluated per slice and then merged."""

    inside: Callable[[WindowSpec], Column]
    """Computes the local value within the row's own slice."""

    summary: Callable[[Column], Column]
    """Computes the per-slice aggregate that other slices need, given the sort key."""

    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over from the summaries, given a window over its key's slices."""

    combine: Callable[[Column, Column], Column]
    """Merges the local value with the carry-over, which is null for non-hot keys."""


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _add(inside: Column, carried: Column) -> Column:
    return F.coalesce(inside + carried, inside, carried)


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within each key, as a 64-bit integer."""
    return WindowMeasure(
        inside=lambda window: F.row_number().over(window).cast("long"),
        summary=lambda _: F.count("*"),
        carry=_sum_before,
        combine=_add,
    )


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum up to and including the current row."""
    return WindowMeasure(
        inside=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.sum(value),
        carry=_sum_before,
        combine=_add,
    )


def total(value: Column) -> WindowMeasure:
    """Return a measure for the sum over all rows of the key."""
    return _aggregate_over_key(value, F.sum)


def minimum(value: Column) -> WindowMeasure:
    """Return a measure for the minimum over all rows of the key."""
    return _aggregate_over_key(value, F.min)


def _aggregate_over_key(
    value: Column, agg_func: Callable[[Column], Column]
) -> WindowMeasure:
    def aggregate_partition(column: Column, window: WindowSpec) -> Column:
        return agg_func(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return WindowMeasure(
        inside=lambda window: aggregate_partition(value, window),
        summary=lambda _: agg_func(value),
        carry=aggregate_partition,
        combine=lambda inside, carried: F.coalesce(carried, inside),
    )


def next_non_null(value: Column) -> WindowMeasure:
    """Return a measure for the first non-null value after the current row."""
    return _nearest_non_null(value, "lead", F.min_by)


def previous_non_null(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    return _nearest_non_null(value, "lag", F.max_by)


def _nearest_non_null(
    value: Column, offset_function: str, agg_func: Callable[[Column, Column], Column]
) -> WindowMeasure:
    def get_nearest_value(column: Column, window: WindowSpec) -> Column:
        offset = F.lit(1)
        default = F.lit(None)
        ignore_nulls = F.lit(True)
        return F.call_function(
            offset_function, column, offset, default, ignore_nulls
        ).over(window)

    return WindowMeasure(
        inside=lambda window: get_nearest_value(value, window),
        summary=lambda sort_key: agg_func(value, F.when(value.isNotNull(), sort_key)),
        carry=get_nearest_value,
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered by `order` within each `key`, labelled with slice IDs that follow the same order."""

    ordinary: DataFrame
    hot: DataFrame | None
    key: str
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> Timeline:
        """Build a timeline, splitting hot keys into slices. The sort order is ascending with nulls first.

        This eagerly probes the key column and checkpoints the hot rows, so checkpoint expensive inputs first.
        """
        df = df.withColumn(SLICE, F.lit(0))
        if not (hot_keys := find_hot_keys(df, key)):
            return cls(df, None, key, order)
        is_hot = F.col(key).isin(list(hot_keys))
        sort_key = F.struct(key, *order)
        hot_df = checkpoint(df.where(is_hot))
        boundaries = _compute_slice_boundaries(
            hot_df.select(sort_key.alias("cut")), sum(hot_keys.values())
        )
        return cls(
            df.where(~is_hot | F.col(key).isNull()),
            _assign_slice_ids(hot_df, sort_key, boundaries),
            key,
            order,
        )

    @property
    def is_sliced(self) -> bool:
        return self.hot is not None

    @property
    def rows(self) -> DataFrame:
        return self.ordinary.unionByName(self.hot) if self.is_sliced else self.ordinary

    def where(self, condition: Column) -> Timeline:
        hot_df = self.hot.where(condition) if self.is_sliced else None
        return replace(self, ordinary=self.ordinary.where(condition), hot=hot_df)

    def with_measures(self, **measures: WindowMeasure) -> Timeline:
        """Add one column per measure, as if each key were a single window partition."""
        window = Window.partitionBy(self.key, SLICE).orderBy(*self.order)
        local_cols = {
            name: measure.inside(window) for name, measure in measures.items()
        }
        result = replace(self, ordinary=self.ordinary.withColumns(local_cols))
        if not self.is_sliced:
            return result
        merged_cols = {
            name: measure.combine(F.col(name), F.col("carried")[name])
            for name, measure in measures.items()
        }
        hot_df = self.hot.withColumns(local_cols).join(
            F.broadcast(self._carries(measures)), [self.key, SLICE], "left"
        )
        return replace(result, hot=hot_df.withColumns(merged_cols).drop("carried"))

    def _carries(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Return one row of carry-over values per hot key slice: at most MAX_SLICES rows, plus one per hot key."""
        sort_key = F.struct(*self.order)
        summaries = self.hot.groupBy(self.key, SLICE).agg(
            *[
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            ]
        )
        slice_window = Window.partitionBy(self.key).orderBy(SLICE)
        carried = [
            measure.carry(F.col(name), slice_window).alias(name)
            for name, measure in measures.items()
        ]
        return summaries.select(self.key, SLICE, F.struct(*carried).alias("carried"))


def with_window_measures(
    df: DataFrame, key: str, order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, evaluated over a window partitioned by `key` and sorted by `order`."""
    return Timeline.of(df, key, order).with_measures(**measures).rows.drop(SLICE)


def _compute_slice_boundaries(sort_keys: DataFrame, estimated_rows: int) -> list[str]:
    """Return ascending sort keys, as JSON, that split the hot rows into ranges of roughly equal size."""
    num_slices = min(
        MAX_SLICES, SLICES_PER_PARTITION * shuffle_partitions(sort_keys.sparkSession)
    )
    sample_size = num_slices * SAMPLE_ROWS_PER_SLICE
    sample_df = sort_keys.sample(min(1.0, sample_size / estimated_rows), seed=1).limit(
        2 * sample_size
    )
    stride = F.floor(F.size("probed") / num_slices) + 1
    boundaries = F.filter("probed", lambda _, index: (index + 1) % stride == 0)
    return (
        sample_df.agg(F.sort_array(F.collect_list("cut")).alias("probed"))
        .select(
            F.transform(boundaries, lambda boundary: F.to_json(boundary, JSON_OPTIONS))
        )
        .first()[0]
    )


def _assign_slice_ids(
    df: DataFrame, sort_key: Column, boundaries: list[str]
) -> DataFrame:
    """Set each row's slice ID to the number of boundaries at or before its sort key, using binary search.

    The boundaries are literals in the plan, so slicing is deterministic across task retries. Each search
    step is a separate projection, because a loop inside one expression would not use code generation.
    """
    df = df.withColumn(SORT_KEY, sort_key)
    array_type = ArrayType(df.schema[SORT_KEY].dataType)
    for power in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(boundaries[2**power - 1 :: 2 ** (power + 1)])
        midpoint = F.get(
            F.from_json(F.lit(f"[{midpoints}]"), array_type, JSON_OPTIONS), SLICE
        )
        df = df.withColumn(
            SLICE,
            2 * F.col(SLICE) + F.when(midpoint <= F.col(SORT_KEY), 1).otherwise(0),
        )
    return df.drop(SORT_KEY)
