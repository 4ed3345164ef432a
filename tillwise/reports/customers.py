"""What customers are worth over their lifetime, how they return, and which ids belong together.

A customer is the `user_id` of an order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import (
    MONEY_TOTAL_TYPE,
    to_exact_decimal,
    money_sum,
    or_zero,
    safe_divide,
    rounded_ratio,
)
from tillwise.functions.times import day_of, month_of
from tillwise.operators.graphs import connected_components
from tillwise.operators.quantiles import with_quantile_scores
from tillwise.sources.scratch import checkpoint


def customer_ltv(sequenced_orders: DataFrame) -> DataFrame:
    """Each customer's first order and lifetime totals, before refunds. Days are calendar days."""

    def of_first_order(column: str) -> Column:
        return F.max(F.when(F.col("user_order_sequence") == 1, F.col(column)))

    first_at = of_first_order("ordered_at")
    second_at = of_first_order("next_order_at")
    return sequenced_orders.groupBy("user_id").agg(
        of_first_order("primary_product_id").alias("first_product_id"),
        first_at.alias("first_order_at"),
        second_at.alias("second_order_at"),
        F.datediff(second_at, first_at).cast("long").alias("days_to_second_order"),
        money_sum("price_usd").alias("lifetime_revenue_usd"),
        money_sum("cogs_usd").alias("lifetime_cogs_usd"),
        F.count("*").alias("lifetime_orders"),
    )


def ltv_by_first_product(
    sequenced_orders: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Mean lifetime value by the name of the product that customers bought first.

    Products of one name form one cohort. The days to the second order are a mean over those who came back.
    """
    totals = {
        "customers": F.count("*"),
        "revenue": F.sum("lifetime_revenue_usd"),
        "cogs": F.sum("lifetime_cogs_usd"),
        "orders": F.sum("lifetime_orders"),
        "returned": F.count("days_to_second_order"),
        "days": F.sum("days_to_second_order"),
    }
    return (
        customer_ltv(sequenced_orders)
        .groupBy(F.col("first_product_id").alias("product_id"))
        .agg(*[total.alias(name) for name, total in totals.items()])
        .join(dim_products, "product_id")
        .groupBy(F.col("product_name").alias("first_product_purchased"))
        .agg(*[F.sum(name).alias(name) for name in totals])
        .select(
            "first_product_purchased",
            "customers",
            rounded_ratio("revenue", "customers").alias("avg_ltv_revenue_usd"),
            rounded_ratio(F.col("revenue") - F.col("cogs"), "customers").alias(
                "avg_ltv_margin_usd"
            ),
            rounded_ratio("orders", "customers").alias("avg_orders_per_customer"),
            rounded_ratio("days", "returned", places=1).alias(
                "avg_days_to_second_order"
            ),
        )
        .orderBy(F.desc("avg_ltv_revenue_usd"), "first_product_purchased")
    )


def repurchase_survival(
    sequenced_orders: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """The Kaplan-Meier share of each first-product cohort that has ordered again after so many calendar days.

    A customer without a second order is watched until the shop's latest order and counts only that long, so
    recent customers do not make a cohort look slow. The windows see one row per day of the shop's history.
    """
    latest = sequenced_orders.agg(F.max(day_of("ordered_at"))).scalar()
    cohort = "first_product_purchased"
    days = "days_since_first_order"
    duration = F.datediff(
        F.coalesce(day_of("next_order_at"), latest), day_of("ordered_at")
    )
    at_risk = F.sum("customers").over(Window.partitionBy(cohort).orderBy(F.desc(days)))
    hazard = safe_divide("reordered", "at_risk")
    log_survival = F.sum(F.log1p(-hazard)).over(
        Window.partitionBy(cohort).orderBy(days)
    )
    return (
        sequenced_orders.where(F.col("user_order_sequence") == 1)
        .select(
            F.col("primary_product_id").alias("product_id"),
            duration.alias(days),
            "next_order_at",
        )
        .groupBy("product_id", days)
        .agg(
            F.count("*").alias("customers"), F.count("next_order_at").alias("reordered")
        )
        .join(dim_products, "product_id")
        .groupBy(F.col("product_name").alias(cohort), days)
        .agg(
            F.sum("customers").alias("customers"), F.sum("reordered").alias("reordered")
        )
        .select(
            cohort,
            days,
            at_risk.alias("at_risk"),
            "reordered",
            F.expr("customers - reordered as censored"),
        )
        .withColumn(
            "reordered_share",
            F.when(hazard == 1, 1.0).otherwise(F.abs(F.expm1(log_survival))),
        )
    )


def ltv_reallocation_gain(
    cohorts: DataFrame, movable_customers: int | None = None
) -> DataFrame:
    """The revenue gained by steering customers from the worst cohort of `ltv_by_first_product` to the best.

    By default the whole worst cohort moves. Ties go to the smallest name.
    """
    name = F.col("first_product_purchased")
    ltv = F.col("avg_ltv_revenue_usd")
    cohort = F.struct(name.alias("name"), ltv.alias("ltv"), "customers")
    extremes = cohorts.agg(
        F.min_by(cohort, F.struct(-ltv, name)).alias("best"),
        F.min_by(cohort, F.struct(ltv, name)).alias("worst"),
    )
    gap = to_exact_decimal("best.ltv") - to_exact_decimal("worst.ltv")
    moved = (
        F.col("worst.customers")
        if movable_customers is None
        else F.lit(movable_customers).cast("long")
    )
    return extremes.where(F.col("best").isNotNull()).select(
        F.col("best.name").alias("best_product"),
        F.col("best.ltv").alias("best_ltv_usd"),
        F.col("worst.name").alias("worst_product"),
        F.col("worst.ltv").alias("worst_ltv_usd"),
        gap.cast("double").alias("ltv_gap_usd"),
        moved.alias("movable_customers"),
        (gap * moved).cast("double").alias("gain_usd"),
    )


def _latest_order_at(orders: DataFrame) -> Column:
    return orders.agg(F.max("created_at")).scalar()


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Each monthly cohort of new customers through every later month, including those it sat out."""
    active_months = (
        orders.groupBy("user_id", month_of("created_at").alias("month"))
        .agg(F.sum("price_usd").alias("revenue_usd"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("active_at"),
        )
        .agg(
            F.count("*").alias("customers"),
            money_sum("revenue_usd").alias("revenue_usd"),
        )
    )
    # Each active month also stands in for the idle months that follow it.
    life = Window.partitionBy("cohort_month").orderBy("active_at")
    final_age = F.months_between(
        month_of(_latest_order_at(orders)), "cohort_month"
    ).cast("int")
    all_months = active_months.withColumns(
        {
            "cohort_customers": F.first("customers").over(life),
            "revenue_so_far": F.sum("revenue_usd").over(life),
            "idle_until": F.coalesce(F.lead("active_at").over(life) - 1, final_age),
        }
    ).withColumn("months_since", F.explode(F.sequence("active_at", "idle_until")))

    is_active = F.col("months_since") == F.col("active_at")
    active_customers = or_zero(F.when(is_active, F.col("customers")))
    return all_months.select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        active_customers.alias("active_customers"),
        safe_divide(active_customers, "cohort_customers").alias("retention"),
        or_zero(F.when(is_active, F.col("revenue_usd")))
        .cast(MONEY_TOTAL_TYPE)
        .alias("revenue_usd"),
        safe_divide("revenue_so_far", "cohort_customers").alias(
            "cumulative_revenue_per_customer_usd"
        ),
    )


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Each customer's days since their last order (as of the shop's last), order count and revenue."""
    customers = orders.groupBy("user_id").agg(
        F.max("created_at").alias("last_order_at"),
        F.count("*").alias("orders"),
        money_sum("price_usd").alias("revenue_usd"),
    )
    recency = F.datediff(_latest_order_at(orders), "last_order_at").cast("long")
    return customers.select(
        "user_id", recency.alias("recency_days"), "orders", "revenue_usd"
    )


def customer_rfm_scores(orders: DataFrame, levels: int = 5) -> DataFrame:
    """Every customer scored from 1 to `levels` on recency, frequency and spend; higher is better."""
    return with_quantile_scores(
        checkpoint(compute_rfm_metrics(orders)),
        levels,
        recency_score=-F.col("recency_days"),
        frequency_score=F.col("orders"),
        monetary_score=F.col("revenue_usd"),
    )


def stitch_user_identities(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Every user id with its household: all ids chained to it by orders placed in one another's sessions.

    A household is named by its smallest id.
    """
    links = orders.select("website_session_id", F.col("user_id").alias("target")).join(
        sessions.select("website_session_id", F.col("user_id").alias("source")),
        "website_session_id",
    )
    members = connected_components(links).withColumnRenamed("node", "user_id")
    # Stored, so that the join below has a plain table on this side and can split a giant household.
    households = checkpoint(
        members.groupBy("component").agg(
            F.min("user_id").alias("smallest"), F.count("*").alias("size")
        )
    )
    users = sessions.select("user_id").union(orders.select("user_id")).distinct()
    return users.join(members.join(households, "component"), "user_id", "left").select(
        "user_id",
        F.coalesce("smallest", "user_id").alias("household_id"),
        F.coalesce("size", F.lit(1)).alias("household_size"),
    )


def household_ltv(households: DataFrame, orders: DataFrame) -> DataFrame:
    """Lifetime totals for each household of `stitch_user_identities` that has ordered, before refunds."""
    customers = orders.groupBy("user_id").agg(
        F.min("created_at").alias("first_order_at"),
        F.count("*").alias("orders"),
        F.sum("price_usd").alias("revenue_usd"),
        F.sum("cogs_usd").alias("cogs_usd"),
    )
    return (
        households.join(customers, "user_id")
        .groupBy("household_id", "household_size")
        .agg(
            F.count("*").alias("customers"),
            F.min("first_order_at").alias("first_order_at"),
            F.sum("orders").alias("lifetime_orders"),
            money_sum("revenue_usd").alias("lifetime_revenue_usd"),
            money_sum(F.col("revenue_usd") - F.col("cogs_usd")).alias(
                "lifetime_margin_usd"
            ),
        )
    )
