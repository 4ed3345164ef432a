"""Product refund reports: rates, spikes and costs.

Refunds are joined to items on `order_item_id`; unmatched refunds are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import (
    MONEY_TOTAL_TYPE,
    to_exact_decimal,
    money_sum,
    money_sum_or_zero,
    or_zero,
    percent,
    safe_divide,
    rounded_ratio,
)
from tillwise.functions.times import month_of
from tillwise.models.rollups import join_item_refunds


def refund_risk_by_product(
    fct_order_items: DataFrame, fct_refunds: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Compare each sold product's refund rate with the unweighted average of all products' rounded rates.

    An item with multiple refunds counts once per refund in both items sold and margin. Refunds are not
    deducted from the margin. `product_net_margin_by_month` counts each item once.
    """
    item_weight = F.coalesce("refunds", F.lit(1))
    product_metrics = (
        join_item_refunds(fct_order_items, fct_refunds)
        .groupBy("product_id")
        .agg(
            F.sum(item_weight).alias("items_sold"),
            or_zero(F.sum("refunds")).alias("items_refunded"),
            money_sum_or_zero("refunded_usd").alias("total_refunded_usd"),
            money_sum(F.col("margin_usd") * item_weight).alias("total_margin_usd"),
        )
        .join(dim_products, "product_id")
        .withColumn("refund_rate_pct", percent("items_refunded", "items_sold"))
    )
    # An unpartitioned window is safe here: it holds one row per product, regardless of sales volume.
    global_window = Window.partitionBy()
    rate = to_exact_decimal("refund_rate_pct")
    sum_of_rates = F.sum(rate).over(global_window)
    product_count = F.count("*").over(global_window)
    return product_metrics.select(
        "product_id",
        "product_name",
        "items_sold",
        "items_refunded",
        "refund_rate_pct",
        "total_refunded_usd",
        "total_margin_usd",
        rounded_ratio(sum_of_rates, product_count).alias("company_avg_refund_rate_pct"),
        rounded_ratio(rate * product_count - sum_of_rates, product_count).alias(
            "pct_points_above_avg"
        ),
    ).orderBy(F.desc("pct_points_above_avg"), "product_id")


def excess_refund_cost(
    refund_risk: DataFrame, years: float = 3, growth: float = 0
) -> DataFrame:
    """Estimate excess refunds and their annual cost for products above the average in `refund_risk_by_product`.

    `years` is the time span of the data. `growth` is the assumed sales growth, e.g. 0.2 for 20%.
    """
    excess_refunds = (
        F.col("items_sold") * (1 + growth) * F.col("pct_points_above_avg") / 100
    )
    avg_refund = safe_divide("total_refunded_usd", "items_refunded")
    return refund_risk.where(F.col("pct_points_above_avg") > 0).select(
        "product_id",
        "product_name",
        "items_sold",
        "pct_points_above_avg",
        excess_refunds.alias("excess_refunds"),
        avg_refund.alias("avg_refund_usd"),
        (excess_refunds * avg_refund / years).alias("yearly_cost_usd"),
    )


def _aggregate_product_months(
    fct_order_items: DataFrame, fct_refunds: DataFrame
) -> DataFrame:
    return (
        join_item_refunds(fct_order_items, fct_refunds)
        .groupBy("product_id", month_of("ordered_at").alias("sale_month"))
        .agg(
            F.count("*").alias("items_sold"),
            F.count_if("is_refunded").alias("items_refunded"),
            money_sum("price_usd").alias("revenue_usd"),
            money_sum("margin_usd").alias("margin_usd"),
            money_sum_or_zero("refunded_usd").alias("refunded_usd"),
            F.avg(F.datediff("first_refund_at", "ordered_at")).alias(
                "avg_days_to_refund"
            ),
        )
    )


def product_net_margin_by_month(
    fct_order_items: DataFrame, fct_refunds: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Compute each product's monthly margin net of refunds. Refunds are attributed to the month of sale."""
    return (
        _aggregate_product_months(fct_order_items, fct_refunds)
        .join(dim_products, "product_id", "left")
        .select(
            "product_id",
            "sale_month",
            "product_name",
            "items_sold",
            "items_refunded",
            "revenue_usd",
            "margin_usd",
            "refunded_usd",
            (F.col("margin_usd") - F.col("refunded_usd"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("net_margin_usd"),
            "avg_days_to_refund",
        )
    )


def refund_rate_spikes(
    fct_order_items: DataFrame, fct_refunds: DataFrame, z_threshold: int = 3
) -> DataFrame:
    """Return months in which a product's refund z-score, relative to its historical rate, exceeds `z_threshold`."""
    history_window = (
        Window.partitionBy("product_id")
        .orderBy("sale_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    product_months = _aggregate_product_months(
        fct_order_items, fct_refunds
    ).withColumns(
        {
            "sold_before": F.sum("items_sold").over(history_window),
            "refunded_before": F.sum("items_refunded").over(history_window),
        }
    )
    sold, refunded, sold_before, refunded_before = (
        F.col(column).cast("decimal(18,0)")
        for column in ("items_sold", "items_refunded", "sold_before", "refunded_before")
    )
    # Scaling by prior sales keeps the excess and variance integral, so the comparison is exact. If the
    # squared excess overflows the decimal type, treat it as exceeding the threshold.
    excess = refunded * sold_before - sold * refunded_before
    variance = sold * refunded_before * (sold_before - refunded_before)
    exceeds_threshold = F.coalesce(
        F.try_multiply(excess, excess) > variance * z_threshold**2, F.lit(True)
    )
    return product_months.where(
        (variance > 0) & (excess > 0) & exceeds_threshold
    ).select(
        "product_id",
        "sale_month",
        "items_sold",
        "items_refunded",
        safe_divide(refunded_before, sold_before).alias("prior_refund_rate"),
        safe_divide(excess, F.sqrt(variance)).alias("z_score"),
    )
