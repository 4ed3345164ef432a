"""Entry points that train and apply each model on a folder of source tables or a built warehouse.

Models are trained on rows before `cutoff`. The default cutoffs hold out the end of the 2022 to 2024 period
so that predictions can be compared with actual outcomes. Fitted models are saved to `target`, or to a
scratch folder if no target is given.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.learning import (
    budgets,
    conversion_shifts,
    forecasts,
    propensities,
    recommendations,
    segments,
)
from tillwise.shop import open_shop
from tillwise.sources.scratch import create_scratch_folder

LAST_YEAR = date(2024, 1, 1)
LAST_HALF_YEAR = date(2024, 7, 1)
LAST_QUARTER = date(2024, 10, 1)


def _resolve_model_folder(spark: SparkSession, target: str | None) -> str:
    return target or create_scratch_folder(spark, "model")


def predict_session_conversion(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: date = LAST_HALF_YEAR,
) -> DataFrame:
    """Predict the conversion probability of each new session."""
    shop = open_shop(spark, folder)
    return propensities.predict_session_conversion(
        shop.session_landings(), cutoff, _resolve_model_folder(spark, target)
    )


def predict_item_refund(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: date = LAST_HALF_YEAR,
) -> DataFrame:
    """Predict the refund probability of each newly sold item."""
    shop = open_shop(spark, folder)
    return propensities.predict_item_refund(
        shop["fct_order_items"],
        shop["fct_refunds"],
        cutoff,
        _resolve_model_folder(spark, target),
    )


def predict_repeat_purchase(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: date = LAST_YEAR,
) -> DataFrame:
    """Predict each new customer's probability of a repeat purchase within 90 days."""
    shop = open_shop(spark, folder)
    return propensities.predict_repeat_purchase(
        shop["stg_orders"],
        shop["stg_sessions"],
        cutoff,
        _resolve_model_folder(spark, target),
    )


def predict_customer_value(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: date = LAST_YEAR,
) -> DataFrame:
    """Predict each new customer's additional revenue within 180 days."""
    shop = open_shop(spark, folder)
    return propensities.predict_customer_value(
        shop["stg_orders"],
        shop["stg_sessions"],
        cutoff,
        _resolve_model_folder(spark, target),
    )


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(open_shop(spark, folder)["stg_orders"])


def recommend_products(
    spark: SparkSession, folder: str, cutoff: date = LAST_HALF_YEAR
) -> DataFrame:
    """Recommend five products for each customer."""
    shop = open_shop(spark, folder)
    return recommendations.recommend_products(
        shop["stg_orders"], shop["stg_order_items"], shop["stg_products"], cutoff
    )


def forecast_daily_sessions(
    spark: SparkSession, folder: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Forecast four weeks of daily sessions for each traffic source."""
    return forecasts.forecast_daily_sessions(
        open_shop(spark, folder)["stg_sessions"], cutoff
    )


def plan_marketing_budget(
    spark: SparkSession, folder: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Allocate next quarter's budget across channels by ROI and estimate the resulting margin."""
    shop = open_shop(spark, folder)
    return budgets.plan_marketing_budget(
        shop["stg_sessions"], shop["stg_orders"], shop.spend(), cutoff
    )


def conversion_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect sustained conversion rate shifts and attribute each to its likely causes."""
    shop = open_shop(spark, folder)
    return conversion_shifts.conversion_change_causes(
        shop.session_landings(), shop["fct_order_items"], shop["stg_pageviews"]
    )
