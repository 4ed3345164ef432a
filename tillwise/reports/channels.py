"""Marketing channel reports: conversion, underinvestment and visitor lifetime value.

`outcomes` and `conversions` come from a `Shop`; `rollups.get_conversions_from_fact` adapts any session fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_sum_or_zero,
    or_zero,
    percent,
    safe_divide,
    rounded_ratio,
)
from tillwise.functions.times import month_of
from tillwise.models.rollups import session_fact_aggregates
from tillwise.models.sequences import SESSION_SORT_COLUMNS
from tillwise.operators.hot_keys import find_hot_keys
from tillwise.operators.task_sizes import (
    exceeds_default_parallelism,
    compute_task_count,
)

CHANNEL_COLUMNS = ("utm_source", "utm_campaign")

# The traffic cube's dimensions, and the bit each sets in `total_level` when it is rolled up.
CUBE_BITS = {"session_month": 4, "utm_source": 2, "device_type": 1}
GRAND_TOTAL_LEVEL = sum(CUBE_BITS.values())

# Task sizing weight: a cube cell is sorted three times and uses about as much memory as this many ids.
CELL_WEIGHT = 5


def _rank_in_month(metric: str) -> Column:
    return (
        F.rank()
        .over(Window.partitionBy("session_month").orderBy(F.desc(metric)))
        .cast("long")
    )


def _rank_channels_by_month(
    conversions: DataFrame, channel: Sequence[str]
) -> DataFrame:
    return (
        conversions.where(F.col(channel[0]).isNotNull())
        .groupBy(month_of("created_at").alias("session_month"), *channel)
        .agg(*session_fact_aggregates())
        .withColumn("conversion_rate_pct", percent("orders", "sessions"))
        .withColumn("revenue_per_session_usd", rounded_ratio("revenue_usd", "sessions"))
        .withColumn("conversion_rank_in_month", _rank_in_month("conversion_rate_pct"))
        .withColumn("volume_rank_in_month", _rank_in_month("sessions"))
    )


def channel_roi_by_month(
    conversions: DataFrame, channel: Sequence[str] = CHANNEL_COLUMNS
) -> DataFrame:
    """Compute monthly revenue per channel and rank channels by rounded conversion rate and by traffic.

    Sessions with a null in the first `channel` column are excluded as untagged traffic; nulls in the other
    columns are grouped like any other value. Ties share a rank.
    """
    return _rank_channels_by_month(conversions, channel).orderBy(
        "session_month", "conversion_rank_in_month", *channel
    )


def underinvested_channels(channel_roi: DataFrame, top_n: int = 3) -> DataFrame:
    """Filter `channel_roi_by_month` to channels that rank in the `top_n` by conversion but lower by traffic."""
    rank = F.col("conversion_rank_in_month")
    return channel_roi.where(
        (rank <= top_n) & (F.col("volume_rank_in_month") > rank)
    ).drop("orders", "revenue_usd")


def channel_rank_movement(
    conversions: DataFrame, channel: Sequence[str] = CHANNEL_COLUMNS
) -> DataFrame:
    """Compare each channel's conversion rank with the previous calendar month's, if it had traffic that month."""
    channel_window = Window.partitionBy(*channel).orderBy("session_month")
    rank = F.col("conversion_rank_in_month")
    has_prior_month = F.lag("session_month").over(channel_window) == F.add_months(
        "session_month", -1
    )
    return (
        _rank_channels_by_month(conversions, channel)
        .select("session_month", *channel, "sessions", "conversion_rate_pct", rank)
        .withColumn(
            "prior_month_rank",
            F.when(has_prior_month, F.lag(rank).over(channel_window)),
        )
        .withColumn("places_gained", F.col("prior_month_rank") - rank)
    )


def traffic_cube(outcomes: DataFrame) -> DataFrame:
    """Aggregate traffic and sales by month, source and device, including all subtotals.

    `total_level` is the grouping id: it adds 4, 2 and 1 when month, source and device respectively are
    rolled up, which distinguishes a subtotal from a null dimension value.
    """
    measures = {
        "sessions": F.lit(1),
        "repeat_sessions": F.when(F.col("is_repeat_session"), 1).otherwise(0),
        "converted_sessions": F.when(F.col("is_converted"), 1).otherwise(0),
        "revenue_usd": F.col("revenue_usd"),
    }
    sessions = outcomes.withColumns(
        {"session_month": month_of("created_at"), **measures}
    )
    aggregates = [F.sum(name).alias(name) for name in measures]
    flags = [f"counts_at_{level}" for level in range(GRAND_TOTAL_LEVEL + 1)]
    level = F.grouping_id().cast("int")
    return (
        _flag_distinct_visitors(
            _aggregate_visitor_cells(
                sessions.select("user_id", *CUBE_BITS, *measures), aggregates
            )
        )
        .groupBy(*CUBE_BITS)
        .agg(*aggregates, *[F.count_if(flag).alias(flag) for flag in flags])
        .cube(*CUBE_BITS)
        .agg(
            *aggregates,
            level.alias("total_level"),
            F.array(*map(F.sum, flags))[level].alias("visitors"),
        )
        .withColumn("revenue_usd", or_zero("revenue_usd").cast(MONEY_TOTAL_TYPE))
        .select("total_level", *CUBE_BITS, "sessions", "visitors", *list(measures)[1:])
    )


def _aggregate_visitor_cells(
    sessions: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    """Pre-aggregate sessions to a few rows per visitor and cube cell, repartitioning large inputs to bound task size.

    Most visitors have one session per cell, so for large inputs only hot keys are pre-aggregated.
    """

    def pre_aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", *CUBE_BITS).agg(*aggregates)

    num_partitions = compute_task_count(sessions, weight=CELL_WEIGHT)
    if not exceeds_default_parallelism(sessions.sparkSession, num_partitions):
        return pre_aggregate(sessions)
    is_hot_key = F.col("user_id").isNull() | F.col("user_id").isin(
        list(find_hot_keys(sessions, "user_id"))
    )
    return (
        sessions.where(~is_hot_key)
        .unionByName(pre_aggregate(sessions.where(is_hot_key)))
        .repartition(num_partitions, "user_id")
    )


def _flag_distinct_visitors(visitor_cells: DataFrame) -> DataFrame:
    """Set `counts_at_<level>` on exactly one row per visitor in each subtotal of that grouping level.

    This makes visitor counts additive, whereas a distinct count would shuffle each visitor once per level.
    Rotating the three dimensions gives sort orders in which every subtotal's rows are contiguous.
    """
    dimensions = list(CUBE_BITS)
    for offset in range(len(dimensions)):
        sort_columns = dimensions[offset:] + dimensions[:offset]
        previous_cell = F.lag(F.struct(*sort_columns)).over(
            Window.partitionBy("user_id").orderBy(*sort_columns)
        )
        level = GRAND_TOTAL_LEVEL
        is_first = F.col("before").isNull()
        flags = {f"counts_at_{level}": is_first}
        for dimension in sort_columns:
            level -= CUBE_BITS[dimension]
            is_first |= ~F.col(dimension).eqNullSafe(F.col("before")[dimension])
            flags[f"counts_at_{level}"] = is_first
        visitor_cells = visitor_cells.withColumn("before", previous_cell).withColumns(
            flags
        )
    return visitor_cells


def net_ltv_by_acquisition_channel(
    sessions: DataFrame,
    orders: DataFrame,
    refunds: DataFrame,
    channel: Sequence[str] = CHANNEL_COLUMNS,
) -> DataFrame:
    """Compute lifetime margin net of refunds, grouped by the channel of each visitor's first session."""
    visitors = sessions.groupBy("user_id").agg(
        F.min_by(F.struct(*channel), F.struct(*SESSION_SORT_COLUMNS)).alias("first")
    )
    refunds_by_order = refunds.groupBy("order_id").agg(
        F.sum("refund_amount_usd").alias("refunded_usd")
    )
    customers = (
        orders.join(refunds_by_order, "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("price_usd").alias("revenue_usd"),
            F.sum("cogs_usd").alias("cogs_usd"),
            money_sum_or_zero("refunded_usd").alias("refunded_usd"),
        )
    )
    net_margin = (
        F.col("revenue_usd") - F.col("cogs_usd") - F.col("refunded_usd")
    ).cast(MONEY_TOTAL_TYPE)
    return (
        visitors.select("user_id", "first.*")
        .join(customers, "user_id", "left")
        .groupBy(*channel)
        .agg(
            F.count("*").alias("visitors"),
            F.count("orders").alias("customers"),
            or_zero(F.sum("orders")).alias("orders"),
            money_sum_or_zero("revenue_usd").alias("revenue_usd"),
            money_sum_or_zero("refunded_usd").alias("refunded_usd"),
            money_sum_or_zero(net_margin).alias("net_margin_usd"),
        )
        .withColumn(
            "net_margin_per_visitor_usd", safe_divide("net_margin_usd", "visitors")
        )
    )
