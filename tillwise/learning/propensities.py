"""Propensity models for session conversion, item refunds and repeat purchases.

Each prediction function trains on rows before a cutoff, saves the model to `model_folder`, and returns predictions
and actual labels for the remaining rows. To avoid leakage, features use only data known when the row was created.
To score new rows, pass them through the same `build_*_examples` function and `RateModel.load(...).predict`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import money_sum_or_zero
from tillwise.functions.text import page_of
from tillwise.functions.times import day_of
from tillwise.learning.rate_model import RateModel
from tillwise.models.rollups import join_item_refunds
from tillwise.models.sequences import ORDER_SORT_COLUMNS
from tillwise.models.staging import SESSION_TAGS
from tillwise.operators.timeline import minimum, row_number, with_window_measures
from tillwise.sources.scratch import checkpoint

SESSION_FEATURES = (*SESSION_TAGS, "is_repeat_session", "landing_page", "quarters_back")
ITEM_FEATURES = ("product_id", "is_primary_item", "price_band")
CUSTOMER_FEATURES = (
    "primary_product_id",
    "utm_source",
    "device_type",
    "is_repeat_session",
)

DAYS_PER_QUARTER = 91


def build_session_examples(landings: DataFrame, cutoff: date) -> DataFrame:
    """Add feature columns to sessions.

    `quarters_back` controls for site changes over time. It is 0 from the last quarter before the cutoff
    onward, so new sessions are scored against the most recent baseline.
    """
    quarters_back = F.greatest(
        F.floor(F.datediff(F.lit(cutoff), "created_at") / DAYS_PER_QUARTER), F.lit(0)
    )
    return landings.withColumns(
        {"landing_page": page_of("landing_page"), "quarters_back": quarters_back}
    )


def build_item_examples(
    fct_order_items: DataFrame, fct_refunds: DataFrame
) -> DataFrame:
    """Add refund labels and feature columns to order items. Prices are bucketed on a log2 scale."""
    price_band = F.floor(F.log2(F.greatest("price_usd", F.lit(1))))
    return join_item_refunds(fct_order_items, fct_refunds).withColumns(
        {"created_at": F.col("ordered_at"), "price_band": price_band}
    )


def build_customer_examples(
    orders: DataFrame, sessions: DataFrame, repeat_days: int = 90, value_days: int = 180
) -> DataFrame:
    """Build features from each customer's first order and its session, labeled with `did_repeat` and `later_revenue_usd`.

    Another order on the same day as the first counts toward later revenue but not as a repeat purchase.
    """
    order_history = with_window_measures(
        orders,
        "user_id",
        ORDER_SORT_COLUMNS,
        number=row_number(),
        first_at=minimum(F.col("created_at")),
    )
    is_first_order = F.col("number") == 1
    days_since_first = F.datediff("created_at", "first_at")
    first_order_columns = ("created_at", "website_session_id", "primary_product_id")
    later_revenue = F.when(
        ~is_first_order & (days_since_first <= value_days), F.col("price_usd")
    )
    customers = order_history.groupBy("user_id").agg(
        *[
            F.max(F.when(is_first_order, F.col(name))).alias(name)
            for name in first_order_columns
        ],
        F.bool_or(days_since_first.between(1, repeat_days)).alias("did_repeat"),
        money_sum_or_zero(later_revenue).alias("later_revenue_usd"),
    )
    return customers.join(
        sessions.drop("user_id", "created_at"), "website_session_id", "left"
    )


def _split_at_cutoff(
    examples: DataFrame,
    cutoff: date,
    key_col: str,
    feature_cols: Sequence[str],
    label_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Split examples into training (before the cutoff) and holdout sets, checkpointing to avoid recomputation."""
    checkpointed = checkpoint(
        examples.select(
            key_col,
            *feature_cols,
            label_col,
            (day_of("created_at") < cutoff).alias("is_past"),
        )
    )
    return checkpointed.where(F.col("is_past")), checkpointed.where(~F.col("is_past"))


def _predict_probability(
    examples: DataFrame,
    cutoff: date,
    model_folder: str,
    key_col: str,
    feature_cols: Sequence[str],
    label_col: str,
    prediction_col: str,
) -> DataFrame:
    train, holdout = _split_at_cutoff(
        examples, cutoff, key_col, feature_cols, label_col
    )
    model = RateModel.fit(train, feature_cols, label_col)
    model.save(examples.sparkSession, model_folder)
    return model.predict(holdout, prediction_col).select(
        key_col, label_col, prediction_col
    )


def predict_session_conversion(
    landings: DataFrame, cutoff: date, model_folder: str
) -> DataFrame:
    """Predict a session's conversion probability from its tags, device, repeat flag and landing page."""
    examples = build_session_examples(landings, cutoff)
    return _predict_probability(
        examples,
        cutoff,
        model_folder,
        "website_session_id",
        SESSION_FEATURES,
        "is_converted",
        "conversion_probability",
    )


def predict_item_refund(
    fct_order_items: DataFrame, fct_refunds: DataFrame, cutoff: date, model_folder: str
) -> DataFrame:
    """Predict an item's refund probability from its product, its price and whether it was an add-on."""
    examples = build_item_examples(fct_order_items, fct_refunds)
    return _predict_probability(
        examples,
        cutoff,
        model_folder,
        "order_item_id",
        ITEM_FEATURES,
        "is_refunded",
        "refund_probability",
    )


def predict_repeat_purchase(
    orders: DataFrame, sessions: DataFrame, cutoff: date, model_folder: str
) -> DataFrame:
    """Predict a new customer's 90-day repeat purchase probability from their first order's product and session."""
    examples = build_customer_examples(orders, sessions)
    return _predict_probability(
        examples,
        cutoff,
        model_folder,
        "user_id",
        CUSTOMER_FEATURES,
        "did_repeat",
        "repeat_probability",
    )


def predict_customer_value(
    orders: DataFrame, sessions: DataFrame, cutoff: date, model_folder: str
) -> DataFrame:
    """Predict a new customer's additional revenue within 180 days from their first order's product and session."""
    label_col = "later_revenue_usd"
    train, holdout = _split_at_cutoff(
        build_customer_examples(orders, sessions),
        cutoff,
        "user_id",
        CUSTOMER_FEATURES,
        label_col,
    )
    model = RateModel.fit(train, CUSTOMER_FEATURES, label_col)
    model.save(orders.sparkSession, model_folder)
    return model.predict(holdout, "predicted_revenue_usd").select(
        "user_id", label_col, "predicted_revenue_usd"
    )
