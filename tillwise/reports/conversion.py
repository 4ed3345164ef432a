"""Conversion rate reports: moving averages, trend changes and mix/rate decomposition.

`outcomes` and `conversions` come from a `Shop`. The unpartitioned windows in this module process one row
per calendar day, regardless of traffic volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import (
    to_exact_decimal,
    or_zero,
    percent,
    safe_divide,
    rounded_ratio,
)
from tillwise.functions.times import day_of, month_of
from tillwise.models.rollups import session_fact_aggregates


def conversion_moving_average(
    conversions: DataFrame, window_rows: int = 7
) -> DataFrame:
    """Compute the daily conversion rate and the simple moving average of the last `window_rows` rounded rates.

    Days without sessions have no row and do not count towards the window.
    """
    trailing_window = Window.orderBy("session_date").rowsBetween(
        1 - window_rows, Window.currentRow
    )
    moving_average = rounded_ratio(
        F.sum(to_exact_decimal("conversion_rate_pct")).over(trailing_window),
        F.count("*").over(trailing_window),
    )
    return (
        conversions.groupBy(day_of("created_at").alias("session_date"))
        .agg(*session_fact_aggregates())
        .select(
            "session_date",
            "sessions",
            "orders",
            percent("orders", "sessions").alias("conversion_rate_pct"),
        )
        .withColumn(f"conversion_rate_{window_rows}d_moving_avg", moving_average)
        .orderBy("session_date")
    )


def conversion_trend_change(
    moving_average: DataFrame, offsets: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Compute the change in `conversion_moving_average` from exactly `offsets` calendar days earlier."""
    average_column = moving_average.columns[-1]
    date_window = Window.orderBy(F.unix_date("session_date"))
    differences = {
        "gap_to_average": to_exact_decimal("conversion_rate_pct")
        - to_exact_decimal(average_column)
    }
    for days in offsets:
        prior_average = F.max(to_exact_decimal(average_column)).over(
            date_window.rangeBetween(-days, -days)
        )
        differences[f"change_{days}d"] = (
            to_exact_decimal(average_column) - prior_average
        )
    return moving_average.select(
        "session_date",
        "conversion_rate_pct",
        average_column,
        *[
            difference.cast("double").alias(name)
            for name, difference in differences.items()
        ],
    )


def conversion_mix_shift(outcomes: DataFrame, segment: str = "utm_source") -> DataFrame:
    """Decompose the month-over-month conversion change into a traffic mix effect and a within-segment rate effect.

    A segment missing from one of the two months uses the other month's rate, so new and discontinued
    segments contribute only to the mix effect.
    """
    monthly = outcomes.groupBy(month_of("created_at").alias("month"), segment).agg(
        F.count("*").alias("sessions"), F.count_if("is_converted").alias("converted")
    )
    # Emit each month twice: once as the current period and once as the next month's prior period.
    is_prior = F.col("months_back") == 1
    segment_rates = (
        monthly.withColumn("months_back", F.explode(F.lit([0, 1])))
        .groupBy(F.add_months("month", "months_back").alias("session_month"), segment)
        .agg(
            or_zero(F.max(F.when(~is_prior, F.col("sessions")))).alias("now"),
            or_zero(F.max(F.when(is_prior, F.col("sessions")))).alias("before"),
            F.max(F.when(~is_prior, safe_divide("converted", "sessions"))).alias(
                "rate_now"
            ),
            F.max(F.when(is_prior, safe_divide("converted", "sessions"))).alias(
                "rate_before"
            ),
        )
    )
    prior_rate = F.coalesce("rate_before", "rate_now")
    monthly_rates = segment_rates.groupBy("session_month").agg(
        safe_divide(F.sum(F.col("now") * F.col("rate_now")), F.sum("now")).alias(
            "conversion_rate"
        ),
        safe_divide(F.sum(F.col("before") * prior_rate), F.sum("before")).alias(
            "prior_conversion_rate"
        ),
        safe_divide(F.sum(F.col("now") * prior_rate), F.sum("now")).alias(
            "new_mix_at_old_rates"
        ),
    )
    return monthly_rates.dropna().select(
        "session_month",
        "conversion_rate",
        "prior_conversion_rate",
        (F.col("new_mix_at_old_rates") - F.col("prior_conversion_rate")).alias(
            "mix_effect"
        ),
        (F.col("conversion_rate") - F.col("new_mix_at_old_rates")).alias("rate_effect"),
    )
