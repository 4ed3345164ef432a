"""Test reports and their options on a dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import shops
from tests.shops import at, usd
from tests.support import assert_same_rows, get_physical_plan, rows
from tillwise import open_shop
from tillwise.models.funnel import Funnel
from tillwise.reports import channels, conversion, customers, funnel, queries, refunds
from tillwise.sources.literals import create_literal_table

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_channel_roi_ranks_within_month_and_excludes_untagged_traffic(spark, tidy_shop):
    assert rows(queries.channel_roi_by_month(spark, tidy_shop)) == [
        (JANUARY, "search", "brand", 1, 1, usd(80), 100.0, 80.0, 1, 2),
        (JANUARY, "search", "generic", 2, 0, None, 0.0, None, 2, 1),
        (JANUARY, "social", None, 1, 0, None, 0.0, None, 2, 2),
        (FEBRUARY, "search", "generic", 1, 1, usd(30), 100.0, 30.0, 1, 1),
    ]


def test_channel_columns_are_configurable(spark, tidy_shop):
    by_device = channels.channel_roi_by_month(
        open_shop(spark, tidy_shop).conversions(), channel=["device_type"]
    )
    assert rows(by_device.select("device_type", "sessions", "orders")) == [
        ("desktop", 5, 2),
        ("desktop", 1, 1),
    ]


def test_skipped_funnel_steps_count_as_reached(spark, tidy_shop):
    assert rows(queries.funnel_dropoff(spark, tidy_shop)) == [
        (1, "home_or_lander", 5, None, None),
        (2, "product_page", 4, 5, 80.0),
        (3, "cart", 3, 4, 75.0),
        (4, "shipping", 3, 3, 100.0),
        (5, "billing", 3, 3, 100.0),
        (6, "thank_you", 3, 3, 100.0),
    ]


def test_unreached_funnel_steps_are_omitted(spark, tidy_shop):
    shop = open_shop(spark, tidy_shop)
    dropoff = funnel.funnel_dropoff(
        shop["stg_pageviews"].where("pageview_url != '/thank-you'"),
        shop["funnel_steps"],
    )
    assert [row.sessions_reaching_step for row in dropoff.collect()] == [5, 4, 2, 1, 1]


def test_funnel_lookup_join_fallback_matches_inlined_lookup(spark, awkward_shop):
    shop = open_shop(spark, awkward_shop)
    inlined, joined = (Funnel(shop["funnel_steps"], limit) for limit in (100, 2))
    actual, expected = (
        model.label(shop["stg_pageviews"]).select("website_pageview_id", "funnel_step")
        for model in (joined, inlined)
    )
    assert "Join" in get_physical_plan(actual) and "Join" not in get_physical_plan(
        expected
    )
    assert joined.steps == inlined.steps
    assert_same_rows(actual, rows(expected))


def test_uplift_applies_downstream_conversion_rate_to_recovered_sessions(spark):
    dropoff = create_literal_table(
        spark,
        [(1, 1000, None, None), (2, 300, 1000, 30.0), (3, 90, 300, 30.0)],
        "step_number int, sessions_reaching_step long, sessions_prior_step long, pct_retained_from_prior_step double",
    )
    orders = create_literal_table(
        spark, [(usd(10),), (usd(30),)], "price_usd decimal(10,2)"
    )
    assert_same_rows(
        funnel.funnel_uplift(dropoff, orders, target_pct=50, years=2),
        [(2, 1000, 300, 30.0, 60.0, 20.0, 600.0)],
    )
    assert (
        funnel.funnel_uplift(dropoff, orders, target_pct=10).first().extra_orders == 0
    )


def test_moving_average_uses_row_based_window_and_rounds_half_up(spark, tidy_shop):
    assert rows(queries.conversion_moving_average(spark, tidy_shop)) == [
        (JANUARY, 3, 1, 33.33, 33.33),
        (date(2024, 1, 2), 1, 1, 100.0, 66.67),
        (date(2024, 1, 10), 1, 0, 0.0, 44.44),
        (FEBRUARY, 1, 1, 100.0, 58.33),
    ]


def test_trend_change_offsets_use_calendar_days(spark, tidy_shop):
    smoothed = conversion.conversion_moving_average(
        open_shop(spark, tidy_shop).conversions(), window_rows=2
    )
    trend = conversion.conversion_trend_change(smoothed, offsets=[8]).orderBy(
        "session_date"
    )
    actual = rows(trend.select("conversion_rate_2d_moving_avg", "change_8d"))
    assert actual == [(33.33, None), (66.67, None), (50.0, -16.67), (50.0, None)]


def test_refund_rates_are_compared_with_unweighted_mean_of_sold_products(
    spark, tidy_shop
):
    assert rows(queries.refund_risk_by_product(spark, tidy_shop)) == [
        (2, "Beta", 3, 1, 33.33, usd(30), usd(60), 16.67, 16.67),
        (1, "Alpha", 1, 0, 0.0, usd(0), usd(30), 16.67, -16.67),
    ]


def test_item_refunded_twice_counts_twice_in_refund_risk_but_once_in_net_margin(
    spark, tmp_path
):
    tables = shops.make_clean_tables()
    tables["order_item_refunds"].append((2, at("01-06"), 2, 1, usd(5)))
    folder = shops.write(tmp_path, tables)
    risk = queries.refund_risk_by_product(spark, folder).first()
    assert (risk.items_sold, risk.items_refunded, risk.total_margin_usd) == (
        4,
        2,
        usd(80),
    )
    margins = queries.product_net_margin_by_month(spark, folder).where(
        "items_refunded > 0"
    )
    assert rows(margins) == [
        (2, JANUARY, "Beta", 2, 1, usd(60), usd(40), usd(35), usd(5), 4.0)
    ]


def test_excess_refund_cost_scales_with_sales_growth(spark, tidy_shop):
    cost = refunds.excess_refund_cost(
        queries.refund_risk_by_product(spark, tidy_shop), years=2, growth=1
    )
    assert_same_rows(cost, [(2, "Beta", 3, 16.67, 1.0002, 30.0, 15.003)])


@pytest.mark.parametrize("refunded, spikes", [(27, []), (28, [(FEBRUARY,)])])
def test_refund_spike_must_exceed_three_standard_deviations(
    spark, tmp_path, refunded, spikes
):
    items = [
        (key, at("01-05" if key < 0 else "02-05"), 1, 1, 1, usd(1), usd(1))
        for key in range(-2, 36)
    ]
    item_refunds = [(key, at("03-01"), key, 1, usd(1)) for key in range(-1, refunded)]
    folder = shops.write(
        tmp_path, {"order_items": items, "order_item_refunds": item_refunds}
    )
    assert (
        rows(queries.refund_rate_spikes(spark, folder).select("sale_month")) == spikes
    )


def test_days_to_second_order_uses_calendar_days(spark, tidy_shop):
    assert rows(queries.ltv_by_first_product(spark, tidy_shop)) == [
        ("Alpha", 1, 110.0, 70.0, 2.0, 1.0),
        ("Beta", 1, 30.0, 20.0, 1.0, None),
    ]


def test_products_with_same_name_share_cohort_but_not_refund_rate(spark, tmp_path):
    folder = shops.write(
        tmp_path,
        shops.update_row(
            shops.make_clean_tables(), "products", 2, product_name="Alpha"
        ),
    )
    assert queries.ltv_by_first_product(spark, folder).count() == 1
    assert queries.refund_risk_by_product(spark, folder).count() == 2


def test_reallocated_customer_count_is_configurable(spark, tidy_shop):
    gain = customers.ltv_reallocation_gain(
        queries.ltv_by_first_product(spark, tidy_shop), movable_customers=10
    )
    assert rows(gain) == [("Alpha", 110.0, "Beta", 30.0, 80.0, 10, 800.0)]


def test_burst_window_excludes_pageview_exactly_one_minute_old(spark, awkward_shop):
    flagged = queries.flag_automated_sessions(spark, awkward_shop).where(
        F.col("website_session_id").isin(8, 9)
    )
    assert rows(flagged) == [(8, 21, 60.0, 20, True, False)]


def test_burst_window_repartitions_by_minute_after_shuffle_join(
    spark, scattered, awkward_shop
):
    plan = get_physical_plan(queries.flag_automated_sessions(spark, awkward_shop))
    between_join_and_window = plan[plan.index("Window") : plan.index("LeftSemi")]
    assert "Exchange" in between_join_and_window


def test_funnel_scans_two_columns_once_without_joins(spark, tidy_shop):
    plan = get_physical_plan(queries.funnel_dropoff(spark, tidy_shop))
    assert (
        plan.count("FileScan") == 1
        and "Join" not in plan
        and "SortAggregate" not in plan
    )
    assert "ReadSchema: struct<website_session_id:bigint,pageview_url:string>" in plan


def test_channel_and_conversion_reports_do_not_read_pageviews(spark, tidy_shop):
    for report in (queries.channel_roi_by_month, queries.conversion_moving_average):
        assert "pageview" not in get_physical_plan(report(spark, tidy_shop))


def test_session_fact_scans_each_source_once_without_window(spark, tidy_shop):
    plan = get_physical_plan(open_shop(spark, tidy_shop)["fct_sessions"])
    assert plan.count("FileScan") == 3 and "Window" not in plan


def test_funnel_lookup_supports_large_step_counts(spark):
    steps = [(step, f"step {step}", f"/{step}/") for step in range(1, 1_002)]
    long_funnel = Funnel(
        create_literal_table(
            spark, steps, "step_number int, step_name string, url_pattern string"
        )
    )
    pageviews = create_literal_table(
        spark, zip(["/1001/x", "/7/", "/none"]), "pageview_url string"
    )
    assert dict(rows(long_funnel.label(pageviews))) == {
        "/1001/x": 1_001,
        "/7/": 7,
        "/none": None,
    }


def test_acquisition_payback_includes_cohort_orders_from_any_channel(spark, tidy_shop):
    assert_same_rows(
        queries.acquisition_payback(spark, tidy_shop),
        [
            (JANUARY, "search", "brand", 70, 1, 70.0, 70, 0),
            (JANUARY, "radio", None, 5, 0, None, 0, None),
        ],
    )


def test_repurchase_survival_censors_customers_without_follow_up_time(spark, tidy_shop):
    expected = [("Alpha", 1, 1, 1, 0, 1.0), ("Beta", 0, 1, 0, 1, 0.0)]
    assert_same_rows(queries.repurchase_survival(spark, tidy_shop), expected)
