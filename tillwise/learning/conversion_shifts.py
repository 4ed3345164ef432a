"""Detect sustained conversion rate shifts and attribute each to channel mix, landing pages, prices and drift.

The attribution is observational: effects reflect correlation and are not experimental estimates.
"""

from __future__ import annotations

from datetime import date
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import or_zero, safe_divide
from tillwise.functions.text import page_of
from tillwise.functions.times import day_of, month_of
from tillwise.reports.products import daily_list_prices
from tillwise.sources.literals import create_literal_table
from tillwise.sources.scratch import checkpoint

# Minimum z-score for a shift. Set high to account for multiple comparisons, since every date is tested.
SHIFT_STANDARD_ERRORS = 4

# Minimum z-score for linear drift to be treated as significant.
DRIFT_STANDARD_ERRORS = 3

# A page first viewed within this many days of a shift is a candidate cause.
LAUNCH_DAYS = 7

# Standard deviation of the zero-mean prior on the price elasticity of sales.
PRIOR_ELASTICITY = 1.0


def conversion_change_causes(
    landings: DataFrame,
    fct_order_items: DataFrame,
    pageviews: DataFrame,
    min_days: int = 28,
    min_change: float = 0.05,
) -> DataFrame:
    """Return five rows per sustained shift, with `effect` values that sum to `rate_after` minus `rate_before`.

    A shift is a relative rate change of at least `min_change` that lasts at least `min_days` days. Its before
    and after rates cover the segments up to the adjacent shifts. The causes are `channel` (traffic source
    mix), `landing_page` (page mix within a source), `price` (list price changes), `trend` (linear drift
    between the two segments) and `other` (the residual). `main_factor` is the source, page or product that
    contributed most to the effect. For `other` it is only a candidate cause: the most viewed page, at any
    funnel step, first seen within `LAUNCH_DAYS` days of the shift.
    """
    daily_traffic = checkpoint(
        landings.withColumns(
            {"day": day_of("created_at"), "landing_page": page_of("landing_page")}
        )
        .groupBy("day", "utm_source", "landing_page")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("is_converted").alias("converted"),
        )
    )
    # Only one row per calendar day is collected to the driver.
    daily_totals = sorted(
        daily_traffic.groupBy("day")
        .agg(F.sum("sessions"), F.sum("converted"))
        .collect()
    )
    sessions, conversions = (
        np.array([row[column] for row in daily_totals], float) for column in (1, 2)
    )
    change_points = find_change_points(sessions, conversions, min_days, min_change)
    shift_dates = [daily_totals[index].day for index in change_points]
    drift_rows = zip(shift_dates, estimate_drift(change_points, sessions, conversions))
    trend = create_literal_table(
        landings.sparkSession, drift_rows, "shift_date date, drift double"
    )

    mix_effects = checkpoint(
        _mix_effects(_join_adjacent_shifts(daily_traffic, shift_dates), trend)
    )
    rates = mix_effects.select("shift_date", "rate_before", "rate_after").distinct()
    price_effects = _price_effects(
        checkpoint(_log_prices(fct_order_items)), daily_traffic, shift_dates
    ).join(rates, "shift_date")
    factor_effects = (
        mix_effects.selectExpr(
            "shift_date",
            "'channel' as cause",
            "utm_source as factor",
            "channel_effect as effect",
        )
        .union(
            mix_effects.selectExpr(
                "shift_date", "'landing_page'", "landing_page", "page_effect"
            )
        )
        .union(
            price_effects.selectExpr(
                "shift_date",
                "'price'",
                "string(product_id)",
                "relative_effect * rate_before",
            )
        )
        .union(trend.selectExpr("shift_date", "'trend'", "null", "drift"))
    )
    return _attribute_effects_to_causes(
        rates, factor_effects, _find_launched_pages(pageviews, shift_dates)
    )


def find_change_points(
    sessions: np.ndarray, conversions: np.ndarray, min_days: int, min_change: float
) -> list[int]:
    """Return the indices of level shifts in the daily conversion rate, controlling for linear drift.

    Change points are added greedily, most significant first. Each is then re-estimated given all the others,
    since an early estimate may have absorbed the effect of change points that had not yet been found.
    """
    if len(sessions) < 2 * min_days or conversions.sum() in (0, sessions.sum()):
        return []

    def find_best_split(change_points: list[int]) -> list[int]:
        segments = pairwise([0, *sorted(change_points), len(sessions)])
        splits = np.concatenate(
            [
                np.arange(start + min_days, stop - min_days + 1)
                for start, stop in segments
            ]
        )
        indicators = _step_indicators(splits, len(sessions))
        effects, z_scores = _estimate_candidate_effects(
            indicators, change_points, sessions, conversions, beside_drift=True
        )
        baseline_rates = [
            conversions[split - min_days : split].sum()
            / sessions[split - min_days : split].sum()
            for split in splits
        ]
        z_scores[np.abs(effects) < min_change * np.array(baseline_rates)] = 0
        return (
            [int(splits[z_scores.argmax()])]
            if z_scores.max(initial=0) >= SHIFT_STANDARD_ERRORS
            else []
        )

    change_points: list[int] = []
    while best_split := find_best_split(change_points):
        change_points += best_split
    for _ in range(len(change_points)):
        change_points = change_points[1:] + find_best_split(change_points[1:])
    return sorted(change_points)


def estimate_drift(
    change_points: list[int], sessions: np.ndarray, conversions: np.ndarray
) -> list[float]:
    """Estimate the rate change due to linear drift between the segments before and after each change point."""
    if not change_points:
        return []
    days = np.arange(len(sessions))
    (slope,), (z_score,) = _estimate_candidate_effects(
        days[:, None], change_points, sessions, conversions, beside_drift=False
    )
    segment_centers = np.add.reduceat(
        days * sessions, [0, *change_points]
    ) / np.add.reduceat(sessions, [0, *change_points])
    return (
        np.diff(segment_centers) * (slope if z_score >= DRIFT_STANDARD_ERRORS else 0.0)
    ).tolist()


def _step_indicators(splits: np.ndarray | list[int], num_days: int) -> np.ndarray:
    return np.arange(num_days)[:, None] >= splits


def _estimate_candidate_effects(
    candidates: np.ndarray,
    change_points: list[int],
    sessions: np.ndarray,
    conversions: np.ndarray,
    beside_drift: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate column's coefficient and absolute z-score in a weighted regression of the daily rate."""
    rates = conversions / sessions
    weights = np.sqrt(sessions)[:, None]
    # Daily rates are overdispersed relative to a binomial model, so also estimate variance from first differences.
    overall_rate = conversions.sum() / sessions.sum()
    variance = max(
        overall_rate * (1 - overall_rate),
        np.mean(np.diff(rates) ** 2 / (1 / sessions[1:] + 1 / sessions[:-1])),
    )
    drift_terms = [np.arange(len(rates))] if beside_drift else []
    control_basis = np.linalg.qr(
        weights
        * np.column_stack(
            [_step_indicators([0, *change_points], len(rates)), *drift_terms]
        )
    )[0]
    residuals = weights * candidates - control_basis @ (
        control_basis.T @ (weights * candidates)
    )
    sum_of_squares = (residuals**2).sum(axis=0)
    effects = (weights.ravel() * rates) @ residuals / sum_of_squares
    return effects, np.abs(effects) * np.sqrt(sum_of_squares / variance)


def _join_adjacent_shifts(df: DataFrame, shift_dates: list[date]) -> DataFrame:
    """Emit each row once for the shift that starts its segment (`is_after`) and once for the shift that ends it."""
    dates = F.lit(shift_dates).cast("array<date>")
    segment_index = F.size(
        F.filter(dates, lambda shift_date: shift_date <= F.col("day"))
    )
    adjacent_shifts = F.array_compact(
        F.array(F.get(dates, segment_index - 1), F.get(dates, segment_index))
    )
    exploded = df.withColumn("shift_date", F.explode(adjacent_shifts))
    return exploded.withColumn("is_after", F.col("day") >= F.col("shift_date"))


def _sum_before_and_after(name: str, value: Column) -> list[Column]:
    is_after = F.col("is_after")
    return [
        or_zero(F.sum(F.when(~is_after, value))).alias(f"{name}_before"),
        or_zero(F.sum(F.when(is_after, value))).alias(f"{name}_after"),
    ]


def _mix_effects(daily_traffic: DataFrame, trend: DataFrame) -> DataFrame:
    """Compute traffic mix effects per shift, source and page, using the mean of the detrended before and after rates."""
    count_columns = [
        f"{name}_{period}"
        for name in ("sessions", "converted")
        for period in ("before", "after")
    ]
    page_totals = checkpoint(
        daily_traffic.groupBy(
            "shift_date", F.struct("utm_source").alias("source"), "landing_page"
        ).agg(
            *_sum_before_and_after("page_sessions", F.col("sessions")),
            *_sum_before_and_after("page_converted", F.col("converted")),
        )
    )

    def aggregate_totals(level: str, *keys: str) -> DataFrame:
        return page_totals.groupBy(*keys).agg(
            *[
                F.sum(f"page_{column}").alias(f"{level}_{column}")
                for column in count_columns
            ]
        )

    def conversion_rate(period: str, level: str) -> Column:
        return safe_divide(f"{level}_converted_{period}", f"{level}_sessions_{period}")

    def mean_rate(level: str) -> Column:
        before = conversion_rate("before", level)
        after = conversion_rate("after", level) - F.col("drift")
        return F.coalesce((before + after) / 2, before, after)

    def traffic_share(period: str, level: str, parent_level: str) -> Column:
        return safe_divide(
            f"{level}_sessions_{period}", f"{parent_level}_sessions_{period}"
        )

    # A source active in only one period has no observable page mix effect, so impute it from sources active in both.
    is_in_both_periods = (F.col("source_sessions_before") > 0) & (
        F.col("source_sessions_after") > 0
    )
    source_share = (
        traffic_share("before", "source", "site")
        + traffic_share("after", "source", "site")
    ) / 2
    site_share_delta = traffic_share("after", "page", "site") - traffic_share(
        "before", "page", "site"
    )
    within_source_delta = or_zero(
        traffic_share("after", "page", "source")
        - traffic_share("before", "page", "source")
    )
    effects = (
        page_totals.join(
            aggregate_totals("source", "shift_date", "source"), ["shift_date", "source"]
        )
        .join(
            aggregate_totals("site", "shift_date").join(trend, "shift_date"),
            "shift_date",
        )
        .select(
            "shift_date",
            "source.utm_source",
            "landing_page",
            conversion_rate("before", "site").alias("rate_before"),
            conversion_rate("after", "site").alias("rate_after"),
            (site_share_delta * (mean_rate("source") - mean_rate("site"))).alias(
                "channel_effect"
            ),
            (
                source_share
                * within_source_delta
                * (mean_rate("page") - mean_rate("source"))
            ).alias("page_effect"),
            F.when(is_in_both_periods, 0.0)
            .otherwise(F.abs(site_share_delta) / 2)
            .alias("unseen_share"),
        )
    )
    observed_totals = effects.groupBy("shift_date").agg(
        F.sum("page_effect").alias("seen_effect"),
        (1 - F.sum("unseen_share")).alias("seen_share"),
    )
    imputed_page_effect = F.col("unseen_share") * or_zero(
        safe_divide("seen_effect", "seen_share")
    )
    return effects.join(observed_totals, "shift_date").withColumns(
        {
            "channel_effect": F.col("channel_effect") - imputed_page_effect,
            "page_effect": or_zero(safe_divide("page_effect", "seen_share")),
        }
    )


def _log_prices(fct_order_items: DataFrame) -> DataFrame:
    positive_prices = daily_list_prices(fct_order_items).where(
        F.col("list_price_usd") > 0
    )
    return positive_prices.select(
        "product_id",
        F.col("sale_date").alias("day"),
        "items_sold",
        F.log("list_price_usd").alias("log_price"),
    )


def _estimate_price_elasticity(prices: DataFrame, daily_traffic: DataFrame) -> float:
    """Estimate the price elasticity of product sales per session from month-over-month changes."""
    monthly_traffic = daily_traffic.groupBy(month_of("day").alias("month")).agg(
        F.sum("sessions").alias("sessions")
    )
    product_window = Window.partitionBy("product_id").orderBy("month")
    items_sold = F.col("sold")
    log_price = F.col("log_price")
    log_sales_rate = F.log(F.col("sold") / F.col("sessions"))
    log_diffs = (
        prices.groupBy("product_id", month_of("day").alias("month"))
        .agg(F.sum("items_sold").alias("sold"), F.avg("log_price").alias("log_price"))
        .join(monthly_traffic, "month")
        .select(
            (log_price - F.lag(log_price).over(product_window)).alias("x"),
            (log_sales_rate - F.lag(log_sales_rate).over(product_window)).alias("y"),
            (1 / (1 / items_sold + 1 / F.lag(items_sold).over(product_window))).alias(
                "weight"
            ),
        )
    )
    x = F.col("x")
    y = F.col("y")
    weight = F.col("weight")
    slope = log_diffs.agg(
        F.sum(weight * x * y) / (F.sum(weight * x * x) + PRIOR_ELASTICITY**-2)
    ).first()[0]
    # Cap at zero: a positive price elasticity is treated as spurious correlation.
    return min(slope or 0.0, 0.0)


def _price_effects(
    prices: DataFrame, daily_traffic: DataFrame, shift_dates: list[date]
) -> DataFrame:
    """Estimate the relative change in site conversion rate due to price changes, per shift and product."""
    items_sold = F.col("items_sold")
    product_totals = (
        _join_adjacent_shifts(prices, shift_dates)
        .groupBy("shift_date", "product_id")
        .agg(
            *_sum_before_and_after("sold", items_sold),
            *_sum_before_and_after("log_prices", items_sold * F.col("log_price")),
        )
    )
    log_price_delta = safe_divide("log_prices_after", "sold_after") - safe_divide(
        "log_prices_before", "sold_before"
    )
    site_totals = product_totals.groupBy("shift_date").agg(
        F.sum("sold_before").alias("all_sold_before")
    )
    effect = safe_divide("sold_before", "all_sold_before") * F.expm1(
        log_price_delta * _estimate_price_elasticity(prices, daily_traffic)
    )
    return product_totals.join(site_totals, "shift_date").withColumn(
        "relative_effect", or_zero(effect)
    )


def _find_launched_pages(pageviews: DataFrame, shift_dates: list[date]) -> DataFrame:
    """Return the most viewed page launched within `LAUNCH_DAYS` days of each shift."""
    pages = pageviews.groupBy(page_of("pageview_url").alias("page")).agg(
        F.min("created_at").alias("launched"), F.count("*").alias("views")
    )
    dates = F.lit(shift_dates).cast("array<date>")
    nearby_shift = F.explode(
        F.filter(
            dates,
            lambda shift_date: F.abs(F.datediff(shift_date, "launched")) <= LAUNCH_DAYS,
        )
    )
    most_viewed = F.max(F.struct("views", "page"))["page"]
    return (
        pages.withColumn("shift_date", nearby_shift)
        .groupBy("shift_date")
        .agg(most_viewed.alias("main_factor"))
    )


def _attribute_effects_to_causes(
    rates: DataFrame, factor_effects: DataFrame, launched_pages: DataFrame
) -> DataFrame:
    effect = F.col("effect")
    net_effect = F.sum(effect)
    main_factor = F.when(net_effect > 0, F.max_by("factor", effect)).when(
        net_effect < 0, F.min_by("factor", effect)
    )
    causes = (
        factor_effects.groupBy("shift_date", "cause", "factor")
        .agg(net_effect.alias("effect"))
        .groupBy("shift_date", "cause")
        .agg(net_effect.alias("effect"), main_factor.alias("main_factor"))
        .unionByName(
            launched_pages.withColumn("cause", F.lit("other")), allowMissingColumns=True
        )
    )
    explained_change = F.sum(effect).over(Window.partitionBy("shift_date"))
    rate_change = F.col("rate_after") - F.col("rate_before")
    return (
        rates.withColumn(
            "cause",
            F.explode(F.lit(["channel", "landing_page", "price", "trend", "other"])),
        )
        .join(causes, ["shift_date", "cause"], "left")
        .withColumn(
            "effect",
            F.when(F.col("cause") == "other", rate_change - explained_change).otherwise(
                or_zero(effect)
            ),
        )
        .withColumn("share_of_shift", safe_divide(effect, rate_change))
        .orderBy("shift_date", F.abs(effect).desc())
    )
