"""Product cross-sell and price history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import money_sum, safe_divide
from tillwise.functions.times import day_of
from tillwise.operators.baskets import (
    collect_baskets,
    count_co_occurrences,
    count_baskets_per_member,
    deduplicate_baskets,
)
from tillwise.sources.scratch import checkpoint


def cross_sell_pairs(fct_order_items: DataFrame) -> DataFrame:
    """Return pairs of products purchased in the same order, with one row per direction.

    `attach_rate` is the share of a product's orders that also contain the other product. `lift` divides
    that by the other product's share of all orders, so 1 indicates independence.
    """
    baskets = checkpoint(
        deduplicate_baskets(collect_baskets(fct_order_items, "order_id", "product_id"))
    )
    basket_counts = count_baskets_per_member(baskets)
    attach_rate = safe_divide("together", "baskets")
    other_support = safe_divide("other_baskets", baskets.agg(F.sum("copies")).scalar())
    return (
        count_co_occurrences(baskets)
        .join(basket_counts, "member")
        .join(basket_counts.toDF("other", "other_baskets"), "other")
        .select(
            F.col("member").alias("product_id"),
            F.col("other").alias("other_product_id"),
            F.col("together").alias("orders_together"),
            attach_rate.alias("attach_rate"),
            safe_divide(attach_rate, other_support).alias("lift"),
        )
    )


def daily_list_prices(fct_order_items: DataFrame) -> DataFrame:
    """Aggregate sales by product and day. Coupons only reduce prices, so the daily maximum is the list price."""
    return fct_order_items.groupBy(
        "product_id", day_of("ordered_at").alias("sale_date")
    ).agg(
        F.max("price_usd").alias("list_price_usd"),
        F.count("*").alias("items_sold"),
        money_sum("price_usd").alias("revenue_usd"),
    )


def product_price_periods(fct_order_items: DataFrame) -> DataFrame:
    """Group each product's sale dates into periods of constant list price, with average items sold per day."""
    product_window = Window.partitionBy("product_id").orderBy("sale_date")
    is_new_price = ~F.col("list_price_usd").eqNullSafe(
        F.lag("list_price_usd").over(product_window)
    )
    return (
        daily_list_prices(fct_order_items)
        .withColumn("repriced_on", F.when(is_new_price, F.col("sale_date")))
        .withColumn("first_date", F.max("repriced_on").over(product_window))
        .groupBy("product_id", "first_date")
        .agg(
            F.max("sale_date").alias("last_date"),
            F.max("list_price_usd").alias("list_price_usd"),
            F.sum("items_sold").alias("items_sold"),
            money_sum("revenue_usd").alias("revenue_usd"),
        )
        .withColumn(
            "items_per_day",
            safe_divide("items_sold", F.datediff("last_date", "first_date") + 1),
        )
    )
