"""Top-down forecast of daily sessions per traffic source.

Most sources have too little traffic to model individually. The site total is forecast first and then allocated
to sources by their recent traffic share, adjusted for each source's day-of-week seasonality.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import or_zero, safe_divide
from tillwise.sources.scratch import checkpoint

DAYS_PER_WEEK = 7
SEASONAL_LAG_DAYS = 52 * DAYS_PER_WEEK
HALF_LIFE_DAYS = 14

# Smoothing pseudocount: a weekday or seasonal factor based on this many sessions is shrunk halfway toward 1.
CREDIBLE_SESSIONS = 500


def forecast_daily_sessions(
    sessions: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return daily forecast and actual sessions from the cutoff onward for each source seen before the cutoff."""
    # Days are offsets from the cutoff, so historical days are negative.
    day = F.col("day")
    session_count = F.col("sessions")
    daily_sessions = checkpoint(
        sessions.groupBy(
            "utm_source", F.datediff("created_at", F.lit(cutoff)).alias("day")
        )
        .agg(F.count("*").alias("sessions"))
        .where(day < horizon_days)
    )
    history = _collect_site_history(daily_sessions.where(day < 0))

    past_sessions = F.when(day < 0, session_count)
    weekday_totals = [
        or_zero(F.sum(F.when(F.pmod(day, DAYS_PER_WEEK) == weekday, past_sessions)))
        for weekday in range(DAYS_PER_WEEK)
    ]
    source_stats = (
        daily_sessions.groupBy("utm_source")
        .agg(
            F.sum(past_sessions).alias("seen"),
            F.sum(past_sessions * F.pow(2.0, day / HALF_LIFE_DAYS)).alias("recent"),
            F.array(*weekday_totals).alias("weekdays"),
            F.map_from_entries(
                F.collect_list(F.when(day >= 0, F.struct(day, session_count)))
            ).alias("actual"),
        )
        .where(F.col("seen").isNotNull())
    )
    site_weekday_shares = F.lit(
        (
            history.reshape(-1, DAYS_PER_WEEK).sum(axis=0) / max(history.sum(), 1)
        ).tolist()
    )
    expected_sessions = F.col("seen") * site_weekday_shares[day % DAYS_PER_WEEK]
    weekday_factor = (F.col("weekdays")[day % DAYS_PER_WEEK] + CREDIBLE_SESSIONS) / (
        expected_sessions + CREDIBLE_SESSIONS
    )
    source_share = or_zero(
        safe_divide("recent", F.lit(float(history @ _recency_weights(len(history)))))
    )
    site_forecast = F.posexplode(
        F.lit(_forecast_site_sessions(history, horizon_days).tolist())
    ).alias("day", "site_sessions")
    return source_stats.select("*", site_forecast).select(
        "utm_source",
        F.date_add(F.lit(cutoff), day).alias("forecast_date"),
        or_zero(F.col("actual")[day]).alias("actual_sessions"),
        (F.col("site_sessions") * source_share * weekday_factor).alias(
            "forecast_sessions"
        ),
    )


def _collect_site_history(daily_sessions: DataFrame) -> np.ndarray:
    """Collect one site-wide session count per calendar day before the cutoff, zero-padded to whole weeks."""
    totals = dict(daily_sessions.groupBy("day").agg(F.sum("sessions")).collect())
    first_day = min(totals, default=-1) // DAYS_PER_WEEK * DAYS_PER_WEEK
    return np.array([totals.get(day, 0) for day in range(first_day, 0)], float)


def _recency_weights(num_days: int) -> np.ndarray:
    return 2.0 ** (np.arange(-num_days, 0) / HALF_LIFE_DAYS)


def _forecast_site_sessions(history: np.ndarray, horizon_days: int) -> np.ndarray:
    """Forecast site sessions as the product of the recent level, a weekday factor and last year's seasonal factor."""
    if not history.any():
        return np.zeros(horizon_days)
    weekday_factors = history.reshape(-1, DAYS_PER_WEEK).mean(axis=0) / history.mean()

    def estimate_level(counts: np.ndarray) -> float:
        # Exclude days with no sessions: they are outages or pre-launch days and do not reflect demand.
        weights = _recency_weights(len(counts)) * (counts > 0)
        return (
            counts
            @ weights
            / max(
                np.resize(weekday_factors, len(counts)) @ weights, np.finfo(float).tiny
            )
        )

    seasonal_factors = np.ones(horizon_days)
    if history[:-SEASONAL_LAG_DAYS].any():
        baseline = (
            estimate_level(history[:-SEASONAL_LAG_DAYS])
            * np.resize(weekday_factors, len(history))
            * (history > 0)
        )
        kernel = np.ones(2 * DAYS_PER_WEEK + 1)
        observed, expected = (
            np.convolve(counts, kernel, "same") + CREDIBLE_SESSIONS
            for counts in (history, baseline)
        )
        seasonal_factors = np.resize(
            (observed / expected)[-SEASONAL_LAG_DAYS:], horizon_days
        )
    return (
        estimate_level(history)
        * np.resize(weekday_factors, horizon_days)
        * seasonal_factors
    )
