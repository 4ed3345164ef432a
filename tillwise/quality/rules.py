"""Business rule checks for the marts. Each check returns the rows that violate its rule."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import CENT, MONEY_TOTAL_TYPE, money_sum, or_zero
from tillwise.operators.hot_keys import left_join_children
from tillwise.operators.tallies import count_by_key
from tillwise.operators.task_sizes import compute_task_count


def check_order_totals(
    orders: DataFrame, items: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return orders whose price differs from their item total by more than `tolerance`. Orders without items pass."""
    item_totals = items.groupBy("order_id").agg(
        money_sum("price_usd").alias("items_total")
    )
    return (
        orders.select("order_id", F.col("price_usd").alias("order_total"))
        .join(item_totals, "order_id")
        .withColumn(
            "diff", (F.col("order_total") - F.col("items_total")).cast(MONEY_TOTAL_TYPE)
        )
        .where(F.abs("diff") > tolerance)
    )


def check_one_primary_item(
    items: DataFrame, orders: DataFrame | None = None
) -> DataFrame:
    """Return order IDs with multiple primary items. If `orders` is given, also return those with none."""
    counts = (
        items.where("is_primary_item")
        .groupBy("order_id")
        .agg(F.count("*").alias("primary_item_count"))
    )
    if orders is not None:
        counts = counts.join(orders.select("order_id"), "order_id", "full").fillna(
            {"primary_item_count": 0}
        )
    return counts.where(F.col("primary_item_count") != 1)


def check_primary_product(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return primary items whose product does not match their order's primary product."""
    order_products = orders.selectExpr(
        "order_id", "primary_product_id as order_primary_product_id"
    )
    primary_items = items.where("is_primary_item").selectExpr(
        "order_id", "product_id as item_primary_product_id"
    )
    is_mismatch = F.col("order_primary_product_id") != F.col("item_primary_product_id")
    return order_products.join(primary_items, "order_id").where(is_mismatch)


def check_refund_within_price(
    refunds: DataFrame, items: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return refunds that individually exceed their item's price by more than `tolerance`."""
    return (
        refunds.join(
            items.selectExpr("order_item_id", "price_usd as original_price_usd"),
            "order_item_id",
        )
        .where(F.col("refund_amount_usd") - F.col("original_price_usd") > tolerance)
        .select(
            "order_item_refund_id",
            "order_item_id",
            "refund_amount_usd",
            "original_price_usd",
        )
    )


def check_session_has_landing_page(fct_sessions: DataFrame) -> DataFrame:
    """Return session fact rows with no pageviews, which indicate broken tracking."""
    return fct_sessions.where(F.col("landing_page").isNull()).select(
        "website_session_id", "session_started_at"
    )


def find_sessions_without_pageviews(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the same rows as `check_session_has_landing_page` without building the fact table or reading URLs."""
    join_key = "website_session_id"
    unmatched_sessions = sessions.select(join_key, "created_at").join(
        pageviews.select(join_key).distinct(), join_key, "left_anti"
    )
    return left_join_children(
        unmatched_sessions, orders.select(join_key), join_key
    ).toDF(join_key, "session_started_at")


def count_order_violations(
    orders: DataFrame, items: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return one row of violation counts for the three rules on orders and items, scanning each input once."""
    product_totals = items.groupBy(
        "order_id",
        F.when(F.col("is_primary_item"), F.col("product_id")).alias("product"),
    ).agg(
        F.sum("price_usd").alias("price"),
        F.count_if("is_primary_item").alias("primary"),
    )
    # The collected list is bounded: each order has at most one entry per product.
    item_summary = product_totals.groupBy("order_id").agg(
        money_sum("price").alias("items_total"),
        F.sum("primary").alias("primary_items"),
        F.collect_list(
            F.when(F.col("primary") > 0, F.struct("product", "primary"))
        ).alias("flagged"),
    )
    mismatched_products = F.filter(
        "flagged", lambda entry: entry["product"] != F.col("primary_product_id")
    )
    mismatch_count = F.aggregate(
        mismatched_products,
        F.lit(0).cast("long"),
        lambda acc, entry: acc + entry["primary"],
    )
    return item_summary.join(orders, "order_id", "left").agg(
        F.count_if(F.abs(F.col("price_usd") - F.col("items_total")) > tolerance).alias(
            "order_total"
        ),
        or_zero(F.sum(mismatch_count)).alias("primary_product"),
        F.count_distinct(
            F.when(F.col("primary_items") > 1, F.struct("order_id"))
        ).alias("one_primary_item"),
    )


def count_session_fact_violations(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row of violation counts for the session fact table, using only its three inputs' session IDs."""
    session_id = F.col("website_session_id")
    inputs = {"sessions": sessions, "views": pageviews, "orders": orders}
    tagged_ids = reduce(
        DataFrame.union,
        (
            df.select(session_id, F.lit(name).alias("input"))
            for name, df in inputs.items()
        ),
    )
    counts = {name: F.count_if(F.col("input") == name) for name in inputs}
    fact_row_count = F.col("sessions") * F.greatest(
        F.when(session_id.isNotNull(), F.col("orders")), F.lit(1)
    )
    is_possible_violation = (
        session_id.isNull() | (fact_row_count > 1) | (F.col("views") == 0)
    )
    return count_by_key(
        tagged_ids,
        "website_session_id",
        counts,
        is_possible_violation,
        compute_task_count(*inputs.values()),
    ).agg(
        or_zero(F.sum(F.when(session_id.isNull(), fact_row_count))).alias("not_null"),
        F.count_if(session_id.isNotNull() & (fact_row_count > 1)).alias("unique"),
        or_zero(
            F.sum(F.when(session_id.isNull() | (F.col("views") == 0), fact_row_count))
        ).alias("landing_page"),
    )


def audit_order_consistency(
    orders: DataFrame, items: DataFrame, refunds: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return (order_id, problem) for inconsistencies that the five rules above do not cover."""
    refund_summary = refunds.groupBy("order_item_id").agg(
        F.sum("refund_amount_usd").alias("refunded_usd"),
        F.min("refunded_at").alias("first_refund_at"),
        F.min("order_id").alias("lowest_named"),
        F.max("order_id").alias("highest_named"),
    )
    has_order_id_mismatch = (F.col("lowest_named") != F.col("order_id")) | (
        F.col("highest_named") != F.col("order_id")
    )
    item_summary = (
        items.join(refund_summary, "order_item_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("items"),
            F.count_if("is_primary_item").alias("primary_items"),
            F.bool_or(F.col("refunded_usd") - F.col("price_usd") > tolerance).alias(
                "over_refunded"
            ),
            F.bool_or(F.col("first_refund_at") < F.col("ordered_at")).alias(
                "refund_before_sale"
            ),
            F.bool_or(has_order_id_mismatch).alias("refund_other_order"),
        )
    )
    problem_conditions = {
        "no_items": F.col("items").isNull(),
        "no_primary_item": or_zero("primary_items") == 0,
        "item_count": or_zero("items") != F.col("items_purchased"),
        "over_refunded": F.col("over_refunded"),
        "refund_before_sale": F.col("refund_before_sale"),
        "refund_other_order": F.col("refund_other_order"),
    }
    detected_problems = F.array_compact(
        F.array(
            *[
                F.when(condition, problem)
                for problem, condition in problem_conditions.items()
            ]
        )
    )
    return orders.join(item_summary, "order_id", "left").select(
        "order_id", F.explode(detected_problems).alias("problem")
    )
