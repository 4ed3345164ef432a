"""Attribution of orders to the traffic sources that preceded them. Null is treated as its own source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import money_sum_or_zero, or_zero, safe_divide
from tillwise.functions.times import hours_interval
from tillwise.models.sequences import SESSION_SORT_COLUMNS
from tillwise.operators.random_walks import compute_hitting_probabilities
from tillwise.operators.timeline import (
    next_non_null,
    previous_non_null,
    running_sum,
    with_window_measures,
)
from tillwise.sources.scratch import checkpoint

# User timeline event types, in tie-break order for equal timestamps. This makes both lookback bounds inclusive.
LOOKBACK_OPENS = 0
SESSION_STARTS = 1
ORDER_PLACED = 2

# Markov chain states. Source names are prefixed with SOURCE_MARK so they cannot collide with the reserved states.
START = "start"
CONVERTED = "converted"
LOST = "lost"
UNTAGGED = "untagged"
SOURCE_MARK = "="


def multi_touch_attribution(
    sessions: DataFrame, orders: DataFrame, lookback_hours: int = 720
) -> DataFrame:
    """Compute revenue per source under first-touch, last-touch and linear attribution.

    An order's touches are the customer's sessions in the preceding `lookback_hours`. Joining them to the
    order would cause a row explosion for very active users. Instead, each order marks its first and last
    touch, and a running sum allocates its revenue share to every session in that range.
    """
    events = _count_sessions_before_events(sessions, orders, lookback_hours)
    first_touch = F.min("sessions_so_far") + 1
    last_touch = F.max("sessions_so_far")
    touch_ranges = (
        events.where(F.col("kind") != SESSION_STARTS)
        .groupBy("user_id", "id", "price_usd")
        .agg(
            first_touch.alias("first"),
            last_touch.alias("last"),
            (last_touch - first_touch + 1).cast("decimal(13,0)").alias("touches"),
        )
        .where(F.col("touches") > 0)
    )
    # Use decimals so that a share added at the first touch cancels exactly when subtracted after the last.
    revenue_per_touch = F.try_divide("price_usd", "touches")
    is_first = F.col("end") == 0
    is_last = F.col("end") == 1
    boundaries = F.posexplode(F.array("first", "last")).alias("end", "sessions_so_far")
    boundary_rows = touch_ranges.select(
        "user_id", "price_usd", revenue_per_touch.alias("share"), boundaries
    )
    touches = checkpoint(
        events.where(F.col("kind") == SESSION_STARTS)
        .select("user_id", "sessions_so_far", "utm_source")
        .unionByName(boundary_rows, allowMissingColumns=True)
        .groupBy("user_id", "sessions_so_far")
        .agg(
            F.max("utm_source").alias("utm_source"),
            F.count_if(is_first).alias("first_orders"),
            F.sum(F.when(is_first, F.col("price_usd"))).alias("first_revenue"),
            F.count_if(is_last).alias("last_orders"),
            F.sum(F.when(is_last, F.col("price_usd"))).alias("last_revenue"),
            or_zero(F.sum(F.when(is_first, F.col("share")))).alias("opening"),
            or_zero(F.sum(F.when(is_last, F.col("share")))).alias("closing"),
        )
    )
    return (
        with_window_measures(
            touches,
            "user_id",
            ["sessions_so_far"],
            still_open=running_sum(F.col("opening") - F.col("closing")),
        )
        .groupBy("utm_source")
        .agg(
            F.sum("first_orders").alias("first_touch_orders"),
            money_sum_or_zero("first_revenue").alias("first_touch_revenue_usd"),
            F.sum("last_orders").alias("last_touch_orders"),
            money_sum_or_zero("last_revenue").alias("last_touch_revenue_usd"),
            F.sum(F.col("still_open") + F.col("closing"))
            .cast("double")
            .alias("linear_revenue_usd"),
        )
    )


def _count_sessions_before_events(
    sessions: DataFrame, orders: DataFrame, lookback_hours: int
) -> DataFrame:
    """Return lookback boundary events and sessions within any lookback, with a running session count per user."""

    def make_event(timestamp: Column, event_type: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(event_type).alias("kind"))

    created_at = F.col("created_at")
    event_type = F.col("kind")
    boundaries = F.array(
        make_event(created_at - hours_interval(lookback_hours), LOOKBACK_OPENS),
        make_event(created_at, ORDER_PLACED),
    )
    lookback_events = orders.select(
        "user_id", F.inline(boundaries), F.col("order_id").alias("id"), "price_usd"
    )
    session_events = sessions.select(
        "user_id",
        created_at.alias("at"),
        F.lit(SESSION_STARTS).alias("kind"),
        F.col("website_session_id").alias("id"),
        "utm_source",
    )
    events = with_window_measures(
        session_events.unionByName(lookback_events, allowMissingColumns=True),
        "user_id",
        ["at", "kind", "id"],
        sessions_so_far=running_sum((event_type == SESSION_STARTS).cast("int")),
        open_lookbacks=running_sum(
            F.when(event_type == LOOKBACK_OPENS, 1).when(event_type == ORDER_PLACED, -1)
        ),
    )
    return checkpoint(
        events.where(
            (event_type != SESSION_STARTS) | (F.col("open_lookbacks") > 0)
        ).drop("at")
    )


def count_journey_transitions(outcomes: DataFrame) -> DataFrame:
    """Count transitions as (state, next_state, moves), splitting a user's sessions into journeys after each conversion."""
    state = F.coalesce(F.concat(F.lit(SOURCE_MARK), "utm_source"), F.lit(UNTAGGED))
    sessions = with_window_measures(
        outcomes.select(
            "user_id", *SESSION_SORT_COLUMNS, "is_converted", state.alias("source")
        ),
        "user_id",
        SESSION_SORT_COLUMNS,
        next_source=next_non_null(F.col("source")),
        follows_conversion=previous_non_null(F.col("is_converted")),
    )
    next_state = F.when(F.col("is_converted"), CONVERTED).otherwise(
        F.coalesce("next_source", F.lit(LOST))
    )
    start_state = F.when(F.coalesce("follows_conversion", F.lit(True)), START)
    transitions = F.array(
        F.struct(start_state.alias("state"), F.col("source").alias("next_state")),
        F.struct(F.col("source").alias("state"), next_state.alias("next_state")),
    )
    return (
        sessions.select(F.inline(transitions))
        .dropna()
        .groupBy("state", "next_state")
        .agg(F.count("*").alias("moves"))
    )


def markov_channel_attribution(outcomes: DataFrame) -> DataFrame:
    """Attribute conversions to sources by removal effect: the share of conversions lost if a source is removed.

    The loss is the probability of reaching the source times the probability of converting from it. Both
    come from solving the Markov chain once, which avoids solving it again for each source.
    """
    transitions = checkpoint(count_journey_transitions(outcomes))
    state = F.col("state")
    target = F.col("goal")
    probability = F.col("chance")
    states = transitions.select("state").distinct()
    state_target_pairs = states.withColumn("goal", F.lit(CONVERTED)).union(
        states.select(F.lit(START), "state")
    )
    probabilities = checkpoint(
        compute_hitting_probabilities(
            transitions, [CONVERTED, LOST], state_target_pairs
        )
        .groupBy(F.when(target == CONVERTED, state).otherwise(target).alias("state"))
        .agg(
            F.max(F.when(target != CONVERTED, probability)).alias("reached"),
            F.max(F.when(target == CONVERTED, probability)).alias("converts"),
        )
    )
    baseline_probability = (
        probabilities.where(state == START).agg(F.max("converts")).scalar()
    )
    removal_effects = probabilities.where(state != START).select(
        F.when(state != UNTAGGED, F.substr(state, F.lit(len(SOURCE_MARK) + 1))).alias(
            "utm_source"
        ),
        or_zero(
            safe_divide(F.col("reached") * F.col("converts"), baseline_probability)
        ).alias("removal_effect"),
    )
    conversions = (
        transitions.where(F.col("next_state") == CONVERTED).agg(F.sum("moves")).scalar()
    )
    attribution_weight = safe_divide(
        "removal_effect", removal_effects.agg(F.sum("removal_effect")).scalar()
    )
    return removal_effects.withColumn(
        "attributed_conversions", or_zero(conversions * attribution_weight)
    )
