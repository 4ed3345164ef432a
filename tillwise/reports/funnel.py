"""Purchase funnel reports: drop-off, estimated uplift and basket abandonment.

Most functions take cleaned pageviews and the funnel step lookup table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import percent, safe_divide
from tillwise.functions.text import page_of
from tillwise.functions.times import MICROS_PER_SECOND, epoch_micros, hours_interval
from tillwise.models.funnel import Funnel
from tillwise.models.rollups import landing_page
from tillwise.models.sequences import PAGEVIEW_SORT_COLUMNS
from tillwise.operators.timeline import (
    SLICE,
    Timeline,
    next_non_null,
    with_window_measures,
)
from tillwise.sources.scratch import checkpoint


def classify_funnel_steps(pageviews: DataFrame, steps: DataFrame) -> DataFrame:
    """Label each pageview with its funnel step, dropping pageviews that match no step."""
    labelled = Funnel(steps).label(pageviews).where(F.col("funnel_step").isNotNull())
    return labelled.select("website_pageview_id", "website_session_id", "funnel_step")


def _aggregate_session_progress(pageviews: DataFrame, funnel: Funnel) -> DataFrame:
    """Return one row per session that entered the funnel. Column pruning skips aggregates the caller drops."""
    return (
        funnel.label(pageviews)
        .groupBy("website_session_id")
        .agg(
            F.max("funnel_step").alias("max_funnel_step"),
            page_of(landing_page()).alias("landing_page"),
            F.max("created_at").alias("last_view_at"),
        )
        .where(F.col("max_funnel_step").isNotNull())
    )


def session_funnel_depth(pageviews: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the highest funnel step reached by each session, regardless of pageview order."""
    return _aggregate_session_progress(pageviews, Funnel(steps)).select(
        "website_session_id", "max_funnel_step"
    )


def _compute_step_retention(
    pageviews: DataFrame, funnel: Funnel, *group_columns: str
) -> DataFrame:
    grouped_by_depth = _aggregate_session_progress(pageviews, funnel).groupBy(
        *group_columns, "max_funnel_step"
    )
    step_window = Window.partitionBy(*group_columns).orderBy("step_number")
    return (
        funnel.reach(
            grouped_by_depth.agg(F.count("*").alias("sessions")), *group_columns
        )
        .withColumn(
            "sessions_prior_step", F.lag("sessions_reaching_step").over(step_window)
        )
        .withColumn(
            "pct_retained_from_prior_step",
            percent("sessions_reaching_step", "sessions_prior_step"),
        )
    )


def funnel_dropoff(pageviews: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the number of sessions reaching each step and the retention from the previous step.

    Skipped steps count as reached. Steps beyond the highest one reached are omitted.
    """
    funnel = Funnel(steps)
    retention = _compute_step_retention(pageviews, funnel)
    step_name = funnel.name_of(F.col("step_number")).alias("step_name")
    return retention.select("step_number", step_name, *retention.columns[1:]).orderBy(
        "step_number"
    )


def funnel_by_landing_page(pageviews: DataFrame, steps: DataFrame) -> DataFrame:
    """Compute funnel drop-off per landing page. The landing page need not be a funnel step."""
    return _compute_step_retention(pageviews, Funnel(steps), "landing_page")


def funnel_uplift(
    dropoff: DataFrame, orders: DataFrame, target_pct: float = 45, years: float = 3
) -> DataFrame:
    """Estimate the extra orders and annual revenue from raising the lowest step retention to `target_pct`.

    `dropoff` is the output of `funnel_dropoff`, and `years` is the time span of the data. Assumes the extra
    sessions complete the funnel at the same rate as those currently reaching the step, and spend the
    average order value.
    """
    retention_pct = F.col("pct_retained_from_prior_step")
    step_metrics = F.struct(
        "step_number",
        "sessions_prior_step",
        "sessions_reaching_step",
        retention_pct.alias("pct_retained"),
    )
    worst_step = dropoff.agg(
        F.min_by(
            step_metrics,
            F.when(retention_pct.isNotNull(), F.struct(retention_pct, "step_number")),
        ).alias("step"),
        F.max_by("sessions_reaching_step", "step_number").alias("sessions_finishing"),
    ).where(F.col("step").isNotNull())

    step_sessions = F.col("step.sessions_reaching_step")
    extra_sessions = F.greatest(
        F.col("step.sessions_prior_step") * (Decimal(str(target_pct)) / 100)
        - step_sessions,
        F.lit(0),
    )
    return worst_step.select(
        "step.*",
        (extra_sessions * safe_divide("sessions_finishing", step_sessions)).alias(
            "extra_orders"
        ),
        orders.agg(safe_divide(F.sum("price_usd"), F.count("*")))
        .scalar()
        .alias("avg_order_value_usd"),
    ).withColumn(
        "yearly_revenue_usd",
        F.col("extra_orders") * F.col("avg_order_value_usd") / years,
    )


def ordered_funnel(pageviews: DataFrame, steps: DataFrame) -> DataFrame:
    """Count the sessions that complete each step in order without skipping, with the average time between steps.

    Pageviews are scanned in reverse order. For each step, a `run` array holds the completion timestamps
    that would follow if that step were the next one required. This lets each slice of a long session be
    summarised independently of earlier slices; the partial results are then merged in order.
    """
    funnel = Funnel(steps)
    timeline = Timeline.of(pageviews, "website_session_id", PAGEVIEW_SORT_COLUMNS)
    reverse_window = Window.partitionBy("website_session_id", SLICE).orderBy(
        *map(F.desc, PAGEVIEW_SORT_COLUMNS)
    )
    lookahead_window = reverse_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    empty_run = F.array().cast("array<long>")

    # Deduplicate consecutive pageviews of the same step, since only the first can complete it.
    step_views = (
        funnel.label(timeline.rows)
        .where(F.col("funnel_step").isNotNull())
        .withColumn("step_before", F.lead("funnel_step").over(reverse_window))
        .where(~F.col("funnel_step").eqNullSafe(F.col("step_before")))
    )
    runs = [empty_run]
    for step in reversed(funnel.steps):
        step_run = F.when(
            F.col("funnel_step") == step,
            F.array_prepend(runs[0], epoch_micros("created_at")),
        )
        run_column = f"run_of_last_{len(runs)}_steps"
        step_views = step_views.withColumn(
            run_column, F.last(step_run, ignorenulls=True).over(lookahead_window)
        )
        runs.insert(0, F.coalesce(run_column, empty_run))

    slice_summaries = step_views.where(F.col("step_before").isNull())
    if timeline.is_sliced:
        sorted_slices = F.sort_array(
            F.collect_list(F.struct(SLICE, F.array(*runs).alias("runs")))
        )
        merged_run = F.aggregate(
            sorted_slices, empty_run, lambda acc, x: F.concat(acc, x.runs[F.size(acc)])
        )
        sessions = slice_summaries.groupBy("website_session_id").agg(
            merged_run.alias("passes")
        )
    else:
        sessions = slice_summaries.select(runs[0].alias("passes"))

    elapsed_micros = F.col("passed_at") - F.get("passes", F.col("place") - 1)
    step_metrics = (
        sessions.select("passes", F.posexplode("passes").alias("place", "passed_at"))
        .groupBy("place")
        .agg(
            F.count("*").alias("sessions"),
            (F.avg(elapsed_micros) / MICROS_PER_SECOND).alias("seconds"),
        )
    )
    all_steps = pageviews.sparkSession.range(1).select(
        F.posexplode(funnel.step_numbers()).alias("place", "step_number")
    )
    return all_steps.join(step_metrics, "place", "left").select(
        "step_number",
        F.coalesce("sessions", F.lit(0)).alias("sessions_passing"),
        F.col("seconds").alias("avg_seconds_from_prior_step"),
    )


def abandoned_baskets(
    sessions: DataFrame,
    pageviews: DataFrame,
    steps: DataFrame,
    orders: DataFrame,
    basket_step: int = 3,
    recovery_hours: int = 168,
) -> DataFrame:
    """Return sessions that abandoned a basket, with the user's next order if placed within `recovery_hours`.

    Baskets and orders are unioned into one timeline per user, avoiding a many-to-many join for
    high-volume users.
    """
    abandoned = checkpoint(
        _aggregate_session_progress(pageviews, Funnel(steps))
        .where(F.col("max_funnel_step") >= basket_step)
        .join(
            orders.select("website_session_id").distinct(),
            "website_session_id",
            "left_anti",
        )
        .join(sessions, "website_session_id")
        .select(
            "website_session_id",
            "user_id",
            "max_funnel_step",
            F.col("last_view_at").alias("created_at"),
        )
    )
    events = abandoned.unionByName(
        orders.select("user_id", "created_at", "order_id", "price_usd"),
        allowMissingColumns=True,
    )
    order = F.when(
        F.col("order_id").isNotNull(), F.struct("created_at", "order_id", "price_usd")
    )
    is_recovered = F.col("next_order.created_at") <= F.col(
        "created_at"
    ) + hours_interval(recovery_hours)
    # Order rows have a null session id and sort first, so an order with the same timestamp is not a recovery.
    return (
        with_window_measures(
            events,
            "user_id",
            ["created_at", "website_session_id", "order_id"],
            next_order=next_non_null(order),
        )
        .where(F.col("website_session_id").isNotNull())
        .select(
            "website_session_id",
            "user_id",
            "max_funnel_step",
            F.col("created_at").alias("abandoned_at"),
            F.when(is_recovered, F.col("next_order.order_id")).alias(
                "recovered_order_id"
            ),
            F.when(is_recovered, F.col("next_order.price_usd")).alias(
                "recovered_revenue_usd"
            ),
        )
    )
