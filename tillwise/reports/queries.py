"""Entry points that run each report with default settings on a folder of source tables or a built warehouse.

Reports never write to the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.reports import (
    attribution,
    automation,
    channels,
    conversion,
    customers,
    estimates,
    funnel,
    landing_pages,
    navigation,
    products,
    refunds,
    spend,
)
from tillwise.shop import open_shop
from tillwise.sources.parquet import materialize_table
from tillwise.sources.scratch import create_scratch_folder


def channel_roi_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rank channels within each month by conversion and by traffic."""
    return channels.channel_roi_by_month(open_shop(spark, folder).conversions())


def underinvested_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return channels that rank in a month's top three by conversion but lower by traffic."""
    return channels.underinvested_channels(channel_roi_by_month(spark, folder))


def channel_rank_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each channel's month-over-month rank change."""
    return channels.channel_rank_movement(open_shop(spark, folder).conversions())


def traffic_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic and sales by month, source and device, with all subtotals."""
    return channels.traffic_cube(open_shop(spark, folder).session_outcomes())


def net_ltv_by_acquisition_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lifetime margin net of refunds by first-touch acquisition channel."""
    shop = open_shop(spark, folder)
    return channels.net_ltv_by_acquisition_channel(
        shop["stg_sessions"], shop["stg_orders"], shop["fct_refunds"]
    )


def channel_return_on_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each channel's monthly margin with its marketing spend."""
    shop = open_shop(spark, folder)
    return spend.channel_return_on_spend(
        shop["stg_sessions"], shop["stg_orders"], shop.spend()
    )


def acquisition_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Compute customer acquisition cost and payback period by channel and month."""
    shop = open_shop(spark, folder)
    return spend.acquisition_payback(
        shop["stg_sessions"], shop["stg_orders"], shop.spend()
    )


def multi_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute revenue to sources using first-touch, last-touch and linear models with a 30-day lookback."""
    shop = open_shop(spark, folder)
    return attribution.multi_touch_attribution(shop["stg_sessions"], shop["stg_orders"])


def markov_channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute conversions to sources by their Markov chain removal effect."""
    return attribution.markov_channel_attribution(
        open_shop(spark, folder).session_outcomes()
    )


def conversion_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily conversion rate and its trailing seven-day moving average."""
    return conversion.conversion_moving_average(open_shop(spark, folder).conversions())


def conversion_trend_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the smoothed conversion rate with its value 30, 60 and 90 days earlier."""
    return conversion.conversion_trend_change(conversion_moving_average(spark, folder))


def conversion_mix_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose monthly conversion changes into source mix and within-source rate effects."""
    return conversion.conversion_mix_shift(open_shop(spark, folder).session_outcomes())


def classify_funnel_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Label each pageview with its funnel step."""
    shop = open_shop(spark, folder)
    return funnel.classify_funnel_steps(shop["stg_pageviews"], shop["funnel_steps"])


def session_funnel_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest funnel step reached by each session."""
    shop = open_shop(spark, folder)
    return funnel.session_funnel_depth(shop["stg_pageviews"], shop["funnel_steps"])


def funnel_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of sessions reaching each funnel step and the retention from the previous step."""
    shop = open_shop(spark, folder)
    return funnel.funnel_dropoff(shop["stg_pageviews"], shop["funnel_steps"])


def funnel_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the extra orders and revenue from raising the lowest step retention to 45%."""
    return funnel.funnel_uplift(
        funnel_dropoff(spark, folder), open_shop(spark, folder)["stg_orders"]
    )


def funnel_by_landing_page(spark: SparkSession, folder: str) -> DataFrame:
    """Compute funnel drop-off per landing page."""
    shop = open_shop(spark, folder)
    return funnel.funnel_by_landing_page(shop["stg_pageviews"], shop["funnel_steps"])


def ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sessions that complete each funnel step in order, with the average time between steps."""
    shop = open_shop(spark, folder)
    return funnel.ordered_funnel(shop["stg_pageviews"], shop["funnel_steps"])


def abandoned_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions that abandoned a basket, with the user's next order if placed within a week."""
    shop = open_shop(spark, folder)
    return funnel.abandoned_baskets(
        shop["stg_sessions"],
        shop["stg_pageviews"],
        shop["funnel_steps"],
        shop["stg_orders"],
    )


def landing_page_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate bounces, conversions and revenue by month, landing page and device."""
    return landing_pages.landing_page_performance(
        open_shop(spark, folder).session_landings()
    )


def landing_page_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each landing page's conversion lift over other pages in the same traffic segments."""
    return landing_pages.landing_page_lift(open_shop(spark, folder).session_landings())


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, share and average dwell time of each page transition."""
    return navigation.page_transitions(open_shop(spark, folder)["stg_pageviews"])


def top_page_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 three-page sequences by session count."""
    shop = open_shop(spark, folder)
    return navigation.top_page_sequences(shop["stg_pageviews"], shop["stg_orders"])


def page_conversion_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability of eventually ordering from each page."""
    shop = open_shop(spark, folder)
    return navigation.page_conversion_probability(
        shop["stg_pageviews"], shop["stg_orders"]
    )


def page_click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each URL."""
    return navigation.page_click_depth(open_shop(spark, folder)["stg_pageviews"])


def flag_automated_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Flag likely bot sessions based on pageview rate and session length."""
    return automation.flag_automated_sessions(open_shop(spark, folder)["stg_pageviews"])


def refund_risk_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's refund rate with the average across products."""
    shop = open_shop(spark, folder)
    return refunds.refund_risk_by_product(
        shop["fct_order_items"], shop["fct_refunds"], shop["dim_products"]
    )


def excess_refund_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the annual cost of refunds in excess of the average rate."""
    return refunds.excess_refund_cost(refund_risk_by_product(spark, folder))


def product_net_margin_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's monthly margin net of refunds."""
    shop = open_shop(spark, folder)
    return refunds.product_net_margin_by_month(
        shop["fct_order_items"], shop["fct_refunds"], shop["dim_products"]
    )


def refund_rate_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return months in which a product's refund rate is significantly above its historical rate."""
    shop = open_shop(spark, folder)
    return refunds.refund_rate_spikes(shop["fct_order_items"], shop["fct_refunds"])


def cross_sell_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of products purchased together, with attach rate and lift."""
    return products.cross_sell_pairs(open_shop(spark, folder)["fct_order_items"])


def product_price_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's price periods, with average items sold per day."""
    return products.product_price_periods(open_shop(spark, folder)["fct_order_items"])


def customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's first order and lifetime totals."""
    return customers.customer_ltv(open_shop(spark, folder)["sequenced_orders"])


def ltv_by_first_product(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lifetime value and time to repurchase by first product purchased."""
    shop = open_shop(spark, folder)
    return customers.ltv_by_first_product(
        shop["sequenced_orders"], shop["dim_products"]
    )


def repurchase_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time-to-second-order survival curve for each first-product cohort."""
    shop = open_shop(spark, folder)
    return customers.repurchase_survival(shop["sequenced_orders"], shop["dim_products"])


def ltv_reallocation_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the revenue gain if the lowest-LTV cohort had started with the highest-LTV product."""
    return customers.ltv_reallocation_gain(ltv_by_first_product(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and revenue for each monthly customer cohort."""
    return customers.cohort_retention(open_shop(spark, folder)["stg_orders"])


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value."""
    return customers.customer_rfm_scores(open_shop(spark, folder)["stg_orders"])


def stitch_user_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Group user ids into households."""
    shop = open_shop(spark, folder)
    return customers.stitch_user_identities(shop["stg_sessions"], shop["stg_orders"])


def household_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lifetime value per household instead of per user id."""
    return customers.household_ltv(
        stitch_user_identities(spark, folder), open_shop(spark, folder)["stg_orders"]
    )


def approx_channel_visitors(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimate monthly and total distinct visitors per source from summaries materialized in `target`."""
    summaries = estimates.build_monthly_visitor_summaries(
        open_shop(spark, folder)["stg_sessions"]
    )
    materialized = materialize_table(
        summaries,
        target or create_scratch_folder(spark, "visitors"),
        "visitor_summaries",
    )
    return estimates.approx_channel_visitors(materialized)


def approx_rolling_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active visitors."""
    return estimates.approx_rolling_visitors(open_shop(spark, folder)["stg_sessions"])


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the visitor overlap between each pair of sources."""
    return estimates.approx_audience_overlap(open_shop(spark, folder)["stg_sessions"])


def approx_session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of session duration by device and conversion status."""
    shop = open_shop(spark, folder)
    return estimates.approx_session_duration_quantiles(
        shop.session_outcomes(), shop["stg_pageviews"]
    )


def approx_frequent_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter URLs by their share of all pageviews."""
    return estimates.approx_frequent_urls(open_shop(spark, folder)["stg_pageviews"])
