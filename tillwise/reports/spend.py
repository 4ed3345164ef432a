"""Marketing ROI and payback reports. A channel is a (source, campaign) pair, matched with null-safe equality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_sum,
    money_sum_or_zero,
    or_zero,
    safe_divide,
)
from tillwise.functions.times import month_of
from tillwise.models.sequences import ORDER_SORT_COLUMNS

CHANNEL_COLUMNS = ("utm_source", "utm_campaign")


def channel_return_on_spend(
    sessions: DataFrame, orders: DataFrame, spend: DataFrame
) -> DataFrame:
    """Aggregate monthly sessions, orders, margin and spend for each UTM-tagged channel.

    Orders are attributed to the month of their session, and refunds are ignored. `revenue_per_dollar` and
    `roi` are null unless the month's spend is positive.
    """
    session_sales = orders.groupBy("website_session_id").agg(
        F.count("*").alias("orders"),
        money_sum("price_usd").alias("revenue_usd"),
        money_sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin_usd"),
    )
    tagged_sessions = sessions.where(F.col("utm_source").isNotNull())
    session_metrics = tagged_sessions.select(
        "website_session_id",
        month_of("created_at").alias("report_month"),
        *CHANNEL_COLUMNS,
    )
    session_metrics = session_metrics.join(
        session_sales, "website_session_id", "left"
    ).withColumn("sessions", F.lit(1))
    channel_spend = spend.select(
        month_of("spend_date").alias("report_month"),
        *CHANNEL_COLUMNS,
        F.col("amount_usd").alias("spend_usd"),
    )
    positive_spend = F.when(F.col("spend_usd") > 0, F.col("spend_usd"))
    return (
        session_metrics.unionByName(channel_spend, allowMissingColumns=True)
        .groupBy("report_month", *CHANNEL_COLUMNS)
        .agg(
            *[
                or_zero(F.sum(column)).alias(column)
                for column in ("sessions", "orders")
            ],
            *[
                money_sum_or_zero(column).alias(column)
                for column in ("revenue_usd", "margin_usd", "spend_usd")
            ],
        )
        .withColumn(
            "profit_usd",
            (F.col("margin_usd") - F.col("spend_usd")).cast(MONEY_TOTAL_TYPE),
        )
        .withColumn("revenue_per_dollar", safe_divide("revenue_usd", positive_spend))
        .withColumn("roi", safe_divide("profit_usd", positive_spend))
    )


def acquisition_payback(
    sessions: DataFrame, orders: DataFrame, spend: DataFrame
) -> DataFrame:
    """Compute new customers, acquisition cost and payback period for each channel and month with positive spend.

    Cohorts are defined by the month and session channel of each customer's first order. `payback_months` is the
    cohort's age at the first month-end where its cumulative margin covers the spend, or null if it never does.
    """
    # Both windows have at most one row per calendar month in each partition, so hot keys cannot cause skew.
    customer_months = orders.groupBy(
        "user_id", month_of("created_at").alias("month")
    ).agg(
        F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin"),
        F.min(F.struct(*ORDER_SORT_COLUMNS, "website_session_id")).alias("first"),
    )
    customer_margins = (
        customer_months.withColumn(
            "first", F.min("first").over(Window.partitionBy("user_id"))
        )
        .select(
            "first.website_session_id",
            month_of("first.created_at").alias("cohort_month"),
            "month",
            "margin",
        )
        .join(
            sessions.select("website_session_id", *CHANNEL_COLUMNS),
            "website_session_id",
        )
    )
    channel_spend = spend.select(
        month_of("spend_date").alias("cohort_month"), *CHANNEL_COLUMNS, "amount_usd"
    )
    cohort_columns = ["cohort_month", *CHANNEL_COLUMNS]
    # Spend rows have a null `month`, so they sort first in the running balance.
    cohort_months = (
        customer_margins.unionByName(channel_spend, allowMissingColumns=True)
        .groupBy(*cohort_columns, "month")
        .agg(
            money_sum_or_zero("amount_usd").alias("spent"),
            money_sum_or_zero("margin").alias("margin"),
            F.count_if(F.col("month") == F.col("cohort_month")).alias("won"),
        )
    )
    running_balance = F.sum(F.col("margin") - F.col("spent")).over(
        Window.partitionBy(*cohort_columns).orderBy("month")
    )
    age_months = (
        12 * (F.year("month") - F.year("cohort_month"))
        + F.month("month")
        - F.month("cohort_month")
    )
    return (
        cohort_months.withColumn("balance", running_balance)
        .groupBy(*cohort_columns)
        .agg(
            money_sum("spent").alias("spend_usd"),
            F.sum("won").alias("new_customers"),
            safe_divide(F.sum("spent"), F.sum("won")).alias("cost_per_customer_usd"),
            money_sum("margin").alias("lifetime_margin_usd"),
            F.min(F.when(F.col("balance") >= 0, age_months)).alias("payback_months"),
        )
        .where(F.col("spend_usd") > 0)
    )
