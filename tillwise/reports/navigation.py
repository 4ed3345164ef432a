"""Site navigation reports. A page is a cleaned URL with its query string and fragment removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import safe_divide
from tillwise.functions.text import page_of
from tillwise.functions.times import MICROS_PER_SECOND, epoch_micros
from tillwise.models.sequences import PAGEVIEW_SORT_COLUMNS
from tillwise.operators.graphs import compute_hop_counts
from tillwise.operators.random_walks import compute_hitting_probabilities
from tillwise.operators.timeline import (
    Timeline,
    next_non_null,
    with_window_measures,
    total,
)
from tillwise.sources.scratch import checkpoint

SESSION_KEY = "website_session_id"

# Absorbing states of the Markov chain. They cannot collide with page names, which have "#" fragments stripped.
ORDERED, LEFT = "#ordered", "#left"


def _normalize_pageviews(pageviews: DataFrame) -> DataFrame:
    return pageviews.select(
        SESSION_KEY, *PAGEVIEW_SORT_COLUMNS, page_of("pageview_url").alias("page")
    )


def _build_transition_timeline(pageviews: DataFrame, orders: DataFrame) -> Timeline:
    """Build a pageview timeline with `next_page` and `orders` (1 if the session converted, otherwise null).

    Orders are unioned in to share the pageview shuffle; a join would move a long session back into one partition.
    """
    converted_sessions = (
        orders.select(SESSION_KEY).distinct().withColumn("placed", F.lit(1))
    )
    return (
        Timeline.of(
            _normalize_pageviews(pageviews).unionByName(
                converted_sessions, allowMissingColumns=True
            ),
            SESSION_KEY,
            PAGEVIEW_SORT_COLUMNS,
        )
        .with_measures(
            next_page=next_non_null(F.col("page")), orders=total(F.col("placed"))
        )
        .where(F.col("page").isNotNull())
    )


def page_transitions(pageviews: DataFrame) -> DataFrame:
    """Compute the count, share and average dwell time of each page transition. A null `next_page` is a site exit."""
    views = _normalize_pageviews(pageviews)
    transitions = with_window_measures(
        views,
        SESSION_KEY,
        PAGEVIEW_SORT_COLUMNS,
        next_page=next_non_null(F.col("page")),
        left_at=next_non_null(F.col("created_at")),
    )
    dwell_micros = epoch_micros("left_at") - epoch_micros("created_at")
    transition_counts = checkpoint(
        transitions.groupBy("page", "next_page").agg(
            F.count("*").alias("moves"),
            (F.avg(dwell_micros) / MICROS_PER_SECOND).alias("avg_seconds"),
        )
    )
    # When URL paths contain ids, one page can link to most others, so even the aggregated rows may have a hot key.
    return with_window_measures(
        transition_counts, "page", ["next_page"], all_moves=total(F.col("moves"))
    ).select(
        "page",
        "next_page",
        "moves",
        safe_divide("moves", "all_moves").alias("share"),
        "avg_seconds",
    )


def top_page_sequences(
    pageviews: DataFrame, orders: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` three-page sequences by session count, with conversion counts. Reloads are ignored."""
    sequence_columns = ["page_1", "page_2", "page_3"]
    sort_order = [F.desc("sessions"), *sequence_columns]
    return (
        _build_transition_timeline(pageviews, orders)
        .where(F.col("page") != F.col("next_page"))
        .with_measures(page_3=next_non_null(F.col("next_page")))
        .rows.where(F.col("page_3").isNotNull())
        .selectExpr(
            SESSION_KEY, "orders", "page as page_1", "next_page as page_2", "page_3"
        )
        .distinct()
        .groupBy(*sequence_columns)
        .agg(
            F.count("*").alias("sessions"),
            F.count("orders").alias("converted_sessions"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            F.row_number()
            .over(Window.orderBy(*sort_order))
            .cast("long")
            .alias("route_rank"),
            "*",
        )
    )


def page_conversion_probability(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the probability of eventually ordering from each page, modelling transitions as a Markov chain."""
    absorbing_state = F.when(F.col("orders").isNotNull(), ORDERED).otherwise(LEFT)
    transition_counts = checkpoint(
        _build_transition_timeline(pageviews, orders)
        .rows.groupBy(
            F.col("page").alias("state"),
            F.coalesce("next_page", absorbing_state).alias("next_state"),
        )
        .agg(F.count("*").alias("moves"))
    )
    pages = transition_counts.groupBy("state").agg(F.sum("moves").alias("pageviews"))
    probabilities = compute_hitting_probabilities(
        transition_counts,
        [ORDERED, LEFT],
        pages.select("state", F.lit(ORDERED).alias("goal")),
    )
    return pages.join(probabilities, "state").selectExpr(
        "state as page", "pageviews", "chance as conversion_probability"
    )


def page_click_depth(pageviews: DataFrame, home_url: str = "/") -> DataFrame:
    """Compute the minimum clicks from `home_url` to each full URL over observed transitions; null if unreachable."""
    edges = checkpoint(
        with_window_measures(
            pageviews,
            SESSION_KEY,
            PAGEVIEW_SORT_COLUMNS,
            target=next_non_null(F.col("pageview_url")),
        )
        .groupBy(F.col("pageview_url").alias("source"), "target")
        .count()
    )
    return (
        edges.groupBy(F.col("source").alias("node"))
        .agg(F.sum("count").alias("pageviews"))
        .join(compute_hop_counts(edges, home_url), "node", "left")
        .select(
            F.col("node").alias("pageview_url"),
            "pageviews",
            F.when(F.col("node") == home_url, 0)
            .otherwise(F.col("hops"))
            .alias("click_depth"),
        )
    )
