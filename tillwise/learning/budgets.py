"""Reallocate next quarter's marketing budget to the channels with the highest marginal return.

Each channel's margin is modeled as a power function of its spend, with a shared exponent (elasticity) and a
channel-specific ROI. The optimal allocation equalizes marginal returns, subject to each channel's spend bounds.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import MONEY_TOTAL_TYPE, money_sum, safe_divide
from tillwise.functions.times import day_of
from tillwise.reports.spend import CHANNEL_COLUMNS, channel_return_on_spend
from tillwise.sources.scratch import checkpoint

HALF_LIFE_MONTHS = 6

# Channel ROI is shrunk toward the overall ROI, with a prior weight equal to the spend needed for this many orders.
PRIOR_ORDERS = 3

# Prior mean and standard deviation of the elasticity. Its range stays below 1 to enforce diminishing returns.
PRIOR_ELASTICITY, PRIOR_DEVIATION = 0.7, 0.15
ELASTICITY_RANGE = 0.2, 0.9

# Channel ROI is clamped to within this factor of the overall ROI so that exponentiation stays in a double's range.
MAX_ROI_RATIO = 1_000.0


def plan_marketing_budget(
    sessions: DataFrame,
    orders: DataFrame,
    spend: DataFrame,
    cutoff: date,
    min_factor: float = 0.5,
    max_factor: float = 2.0,
) -> DataFrame:
    """Return each channel's spend in the three months before `cutoff` and its planned spend for the next three.

    Total spend is preserved, and each channel's spend is scaled by between `min_factor` and `max_factor`. Channels
    without positive spend are excluded. `cutoff` must be the first day of a month; only earlier data is used.
    """
    if not 0 < min_factor <= 1 <= max_factor:
        raise ValueError("The limits must allow every channel to keep its spend.")
    is_past = day_of("created_at") < cutoff
    past_spend = spend.where(F.col("spend_date") < cutoff)
    monthly_metrics = channel_return_on_spend(
        sessions.where(is_past), orders.where(is_past), past_spend
    )
    monthly_metrics = checkpoint(
        monthly_metrics.withColumn(
            "age", F.months_between(F.lit(cutoff), "report_month")
        )
    )
    elasticity = _estimate_elasticity(monthly_metrics)
    channels = checkpoint(_compute_channel_roi(monthly_metrics))
    allocation_weight = F.least(
        F.greatest("relative_yield", F.lit(1 / MAX_ROI_RATIO)), F.lit(MAX_ROI_RATIO)
    ) ** (1 / (1 - elasticity))
    spend_factor = _solve_spend_factor(
        channels, allocation_weight, min_factor, max_factor
    )
    current_spend = F.col("current_spend_usd")
    return channels.select(
        *CHANNEL_COLUMNS,
        current_spend,
        (current_spend * spend_factor)
        .cast(MONEY_TOTAL_TYPE)
        .alias("planned_spend_usd"),
        (current_spend * F.col("yield") * spend_factor**elasticity).alias(
            "expected_margin_usd"
        ),
    )


def _estimate_elasticity(monthly_metrics: DataFrame) -> float:
    """Estimate the spend elasticity of sessions from month-over-month changes, controlling for seasonality."""
    channel_window = Window.partitionBy(*CHANNEL_COLUMNS).orderBy("report_month")
    sessions = F.col("sessions")
    spend = F.col("spend_usd").cast("double")
    log_diffs = monthly_metrics.where((sessions > 0) & (spend > 0)).select(
        "report_month",
        F.log(spend / F.lag(spend).over(channel_window)).alias("x"),
        F.log(sessions / F.lag(sessions).over(channel_window)).alias("y"),
        (1 / (1 / sessions + 1 / F.lag(sessions).over(channel_window))).alias("weight"),
    )
    x = F.col("x")
    y = F.col("y")
    weight = F.col("weight")

    def weighted_comoment(other: Column) -> Column:
        return F.sum(weight * x * other) - F.sum(weight * x) * F.sum(
            weight * other
        ) / F.sum(weight)

    monthly_moments = log_diffs.groupBy("report_month").agg(
        weighted_comoment(y).alias("xy"), weighted_comoment(x).alias("xx")
    )
    xy, xx = (
        total or 0.0 for total in monthly_moments.agg(F.sum("xy"), F.sum("xx")).first()
    )
    return float(
        np.clip(
            (xy + PRIOR_ELASTICITY * PRIOR_DEVIATION**-2) / (xx + PRIOR_DEVIATION**-2),
            *ELASTICITY_RANGE,
        )
    )


def _compute_channel_roi(monthly_metrics: DataFrame) -> DataFrame:
    """Compute ROI (margin per dollar) and its ratio to the overall ROI for each channel with current spend."""
    recency_weight = F.pow(0.5, F.col("age") / HALF_LIFE_MONTHS)
    channels = monthly_metrics.groupBy(*CHANNEL_COLUMNS).agg(
        money_sum(F.when(F.col("age") <= 3, F.col("spend_usd"))).alias(
            "current_spend_usd"
        ),
        *[
            F.sum(recency_weight * F.col(name)).alias(name)
            for name in ("orders", "margin_usd", "spend_usd")
        ],
    )
    # Floor the weighted spend so that old credits cannot cancel out an active channel's cost.
    spend_floor = F.col("current_spend_usd") * 0.5 ** (3 / HALF_LIFE_MONTHS)
    channels = channels.where(F.col("current_spend_usd") > 0).withColumn(
        "spend_usd", F.greatest("spend_usd", spend_floor)
    )
    orders, margin, spend = (
        total or 0.0
        for total in channels.agg(*map(F.sum, channels.columns[-3:])).first()
    )
    overall_roi = margin / (spend or 1)
    prior_spend = PRIOR_ORDERS * spend / max(orders, 1)
    smoothed_roi = (F.col("margin_usd") + overall_roi * prior_spend) / (
        F.col("spend_usd") + prior_spend
    )
    return channels.withColumns(
        {
            "yield": smoothed_roi,
            "relative_yield": safe_divide(smoothed_roi, F.lit(abs(overall_roi))),
        }
    )


def _solve_spend_factor(
    channels: DataFrame, allocation_weight: Column, min_factor: float, max_factor: float
) -> Column:
    """Solve for a bounded spend multiplier, proportional to `allocation_weight`, that preserves total spend.

    An iterative grid search brackets the scale. Interpolating between the bracketing allocations matches the total exactly.
    """

    def clamped_factor(scale: float) -> Column:
        return F.least(
            F.greatest(allocation_weight * float(scale), F.lit(min_factor)),
            F.lit(max_factor),
        )

    current_spend = F.col("current_spend_usd").cast("double")
    budget, low, high = channels.agg(
        F.sum(current_spend),
        min_factor / F.max(allocation_weight),
        max_factor / F.min(allocation_weight),
    ).first()
    if budget is None:
        return F.lit(1.0)
    for _ in range(3):
        scales = np.geomspace(low, high, 33)
        totals = channels.agg(
            *[F.sum(current_spend * clamped_factor(scale)) for scale in scales]
        ).first()
        upper_index = int(np.clip(np.searchsorted(totals, budget), 1, len(scales) - 1))
        low, high = scales[upper_index - 1 : upper_index + 1]
    upper_weight = float(
        np.interp(budget, totals[upper_index - 1 : upper_index + 1], [0, 1])
    )
    return (
        clamped_factor(low) * (1 - upper_weight) + clamped_factor(high) * upper_weight
    )
