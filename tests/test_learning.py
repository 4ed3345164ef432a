"""Test models for holdout performance, data leakage and robustness to very small datasets."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import shops
from tests.brute_force import roc_auc
from tests.shops import at, usd
from tests.support import assert_same_rows, run_duckdb, rows, written_plans
from tillwise import open_shop
from tillwise.learning import budgets, forecasts, propensities, queries, recommendations
from tillwise.learning.conversion_shifts import find_change_points
from tillwise.learning.rate_model import RateModel

CUSTOMER_OUTCOMES_SQL = """
    SELECT user_id, bool_or(o.created_at::DATE - f.created_at::DATE BETWEEN 1 AND 90) AS did_repeat,
        sum(if(o.order_id <> f.order_id AND o.created_at::DATE - f.created_at::DATE <= 180, o.price_usd, 0)) AS later
    FROM (SELECT DISTINCT ON (user_id) * FROM shop_orders ORDER BY created_at, order_id) f
    JOIN shop_orders o USING (user_id)
    WHERE f.created_at >= '2024-01-01'
    GROUP BY user_id
"""
GROUND_TRUTH_SQL = {
    queries.predict_session_conversion: """
        SELECT website_session_id, website_session_id IN (SELECT website_session_id FROM shop_orders)
        FROM website_sessions WHERE created_at >= '2024-07-01'
    """,
    queries.predict_item_refund: """
        SELECT order_item_id, order_item_id IN (SELECT order_item_id FROM order_item_refunds)
        FROM order_items WHERE created_at >= '2024-07-01'
    """,
    queries.predict_repeat_purchase: f"SELECT user_id, did_repeat FROM ({CUSTOMER_OUTCOMES_SQL})",
    queries.predict_customer_value: f"SELECT user_id, later FROM ({CUSTOMER_OUTCOMES_SQL})",
}


@pytest.mark.parametrize(
    "query, least_area, lowest_mean, highest_mean",
    [
        (queries.predict_session_conversion, 0.65, 0.75, 1.25),
        (queries.predict_item_refund, 0.62, 0.6, 1.5),
        (queries.predict_repeat_purchase, 0.55, 0.6, 1.5),
    ],
)
def test_holdout_auc_and_calibration_are_within_bounds(
    spark, large_shop, query, least_area, lowest_mean, highest_mean
):
    scored = query(spark, large_shop).toPandas()
    labels = scored.iloc[:, 1]
    probabilities = scored.iloc[:, 2]
    assert roc_auc(labels, probabilities) >= least_area
    assert lowest_mean <= probabilities.mean() / labels.mean() <= highest_mean


def test_top_quintile_by_predicted_value_spends_above_average(spark, large_shop):
    predictions = queries.predict_customer_value(spark, large_shop)
    scored = predictions.orderBy(F.desc("predicted_revenue_usd"), "user_id").toPandas()
    actual_revenue = scored.later_revenue_usd.astype(float)
    assert (
        actual_revenue[: len(actual_revenue) // 5].mean()
        >= 1.15 * actual_revenue.mean()
    )
    assert 0.5 <= scored.predicted_revenue_usd.mean() / actual_revenue.mean() <= 1.6


def test_predicted_value_is_accurate_for_small_high_spend_cohort(spark, tmp_path):
    def make_order(
        order_id: int, user: int, year: int, product: int, price: int
    ) -> tuple:
        return (
            order_id,
            at("01-01").replace(year=year),
            order_id,
            user,
            product,
            1,
            usd(price),
            usd(1),
        )

    orders = [make_order(-product, -product, 2024, product, 20) for product in (1, 99)]
    for user in range(2_000):
        product, price = (99, 5_000) if user < 16 else (1 + user % 9, 20)
        orders += [
            make_order(2 * user, user, 2023, product, 20),
            make_order(2 * user + 1, user, 2023, product, price),
        ]
    predictions = queries.predict_customer_value(
        spark, shops.write(tmp_path, {"shop_orders": orders})
    )
    assert dict(rows(predictions.drop("later_revenue_usd"))) == pytest.approx(
        {-1: 20, -99: 5_000}, rel=0.1
    )


@pytest.mark.parametrize("shop", ["awkward_shop", "tidy_shop"])
@pytest.mark.parametrize("query", GROUND_TRUTH_SQL)
def test_every_holdout_row_has_correct_label_and_prediction_in_range(
    spark, sliced, request, query, shop
):
    folder = request.getfixturevalue(shop)
    scored = rows(query(spark, folder))
    assert_same_rows(
        [row[:2] for row in scored],
        run_duckdb(folder, GROUND_TRUTH_SQL[query]).fetchall(),
    )
    upper_bound = 1e12 if query is queries.predict_customer_value else 1
    assert all(0 <= prediction <= upper_bound for _, _, prediction in scored)


def test_conversion_model_has_no_label_leakage_and_can_be_reloaded(
    spark, sample_shop, tmp_path
):
    shop = open_shop(spark, sample_shop)
    cutoff = queries.LAST_HALF_YEAR
    expected = rows(
        queries.predict_session_conversion(spark, sample_shop).drop("is_converted")
    )

    is_training = F.col("created_at") < cutoff
    landings = shop.session_landings()
    masked_landings = landings.withColumn(
        "is_converted", F.col("is_converted") & is_training
    )
    propensities.predict_session_conversion(masked_landings, cutoff, str(tmp_path))
    holdout = propensities.build_session_examples(
        landings.where(~is_training).drop("is_converted"), cutoff
    )
    scored = (
        RateModel.load(spark, str(tmp_path))
        .predict(holdout, "chance")
        .select("website_session_id", "chance")
    )
    assert dict(rows(scored)) == pytest.approx(dict(expected), abs=1e-12)


def standardized_points(customers) -> np.ndarray:
    points = np.column_stack(
        [
            customers.recency_days,
            np.log(customers.orders),
            np.log1p(customers.revenue_usd.astype(float).clip(0)),
        ]
    )
    return (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0), 1
    )


@pytest.mark.parametrize("shop", ["large_shop", "awkward_shop"])
def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, request, shop
):
    customers = queries.segment_customers(
        spark, request.getfixturevalue(shop)
    ).toPandas()
    points = standardized_points(customers)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [points[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), customers.segment].sum()
        <= 0.4 * (points**2).sum()
    )


@pytest.mark.parametrize(
    "prices, used",
    [
        ([], 0),
        ([5] * 9, 1),
        ([-1, 0, 5], 2),
        ([10] * 500 + [10.01, 10.02, 10.03, 9e7], 5),
    ],
)
def test_uses_as_many_segments_as_distinct_points_allow(spark, tmp_path, prices, used):
    orders = [
        (key, at("01-01"), key, key, 1, 1, usd(price), usd(0))
        for key, price in enumerate(prices)
    ]
    segments = queries.segment_customers(
        spark, shops.write(tmp_path, {"shop_orders": orders})
    ).collect()
    assert len(segments) == len(prices) and {row.segment for row in segments} == set(
        range(used)
    )


def get_purchases_by_user(folder: str, comparison: str) -> dict[int, set[int]]:
    purchases_sql = f"""
        SELECT user_id, list(product_id)
        FROM shop_orders o JOIN order_items USING (order_id) JOIN products USING (product_id)
        WHERE o.created_at {comparison} '2024-07-01' GROUP BY user_id
    """
    return {
        user: set(products)
        for user, products in run_duckdb(folder, purchases_sql).fetchall()
    }


@pytest.mark.parametrize(
    "shop", ["sample_shop", "awkward_shop", "tidy_shop", "empty_shop"]
)
def test_recommends_top_scoring_unpurchased_products(spark, request, shop):
    folder = request.getfixturevalue(shop)
    histories = get_purchases_by_user(folder, "<")
    catalog = {
        product
        for (product,) in run_duckdb(
            folder, "SELECT product_id FROM products"
        ).fetchall()
    }
    pair_counts = Counter(
        (first, second)
        for owned in histories.values()
        for first in owned
        for second in owned
    )

    def score(owned: set[int], product: int) -> float:
        confidences = [
            pair_counts[p, product]
            / (pair_counts[p, p] + recommendations.SHRINKAGE_BUYERS)
            for p in owned
        ]
        popularity = pair_counts[product, product] / len(histories)
        return (
            sum(confidences) / len(owned)
            + recommendations.POPULARITY_WEIGHT * popularity
        )

    recs = queries.recommend_products(spark, folder).orderBy("offer_rank").toPandas()
    assert set(recs.user_id) <= set(histories)
    for user, owned in histories.items():
        user_recs = recs[recs.user_id == user]
        top_scores = sorted(
            (score(owned, product) for product in catalog - owned), reverse=True
        )[:5]
        assert len(set(user_recs.product_id) & (catalog - owned)) == len(top_scores)
        assert [
            score(owned, product) for product in user_recs.product_id
        ] == pytest.approx(top_scores, abs=1e-6)
        by_score = user_recs.sort_values(
            ["score", "product_id"], ascending=[False, True]
        )
        assert list(by_score.offer_rank) == list(range(1, len(top_scores) + 1))


def test_skew_handling_preserves_recommendations_and_prunes_baskets_before_explode(
    spark, awkward_shop, request
):
    expected = rows(queries.recommend_products(spark, awkward_shop))
    request.getfixturevalue("sliced")
    request.getfixturevalue("scattered")
    with written_plans() as plans:
        assert_same_rows(queries.recommend_products(spark, awkward_shop), expected)
    generate_node = next(
        line for line in plans[-1].splitlines() if "Generate inline(suggestions" in line
    )
    assert "basket" not in generate_node and "BroadcastHashJoin [clue" in plans[-1]


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, large_shop):
    train = get_purchases_by_user(large_shop, "<")
    holdout = get_purchases_by_user(large_shop, ">=")
    buyer_counts = Counter(product for owned in train.values() for product in owned)
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    best_sellers = [
        (user, product)
        for user in holdout.keys() & train
        for product in [p for p in ranked_products if p not in train[user]][:5]
    ]
    recs = rows(
        queries.recommend_products(spark, large_shop).select("user_id", "product_id")
    )

    def count_users_with_hit(recommended: list[tuple]) -> int:
        return len(
            {user for user, product in recommended if product in holdout.get(user, ())}
        )

    assert count_users_with_hit(recs) > count_users_with_hit(best_sellers)


def test_forecast_beats_trailing_mean_baseline(spark, large_shop):
    forecast = queries.forecast_daily_sessions(spark, large_shop).collect()
    baseline_sql = """
        SELECT lower(trim(utm_source)), count(*) / 28 FROM website_sessions
        WHERE created_at::DATE BETWEEN '2024-09-03' AND '2024-09-30' GROUP BY 1
    """
    means = dict(run_duckdb(large_shop, baseline_sql).fetchall())
    error = sum(abs(row.forecast_sessions - row.actual_sessions) for row in forecast)
    assert error <= 0.9 * sum(
        abs(means.get(row.utm_source, 0) - row.actual_sessions) for row in forecast
    )


@pytest.mark.parametrize(
    "shop", ["sample_shop", "awkward_shop", "tidy_shop", "empty_shop"]
)
def test_forecast_covers_every_known_source_without_data_leakage(spark, request, shop):
    folder = request.getfixturevalue(shop)
    forecast = queries.forecast_daily_sessions(spark, folder)
    actuals_sql = """
        SELECT lower(trim(utm_source)), day, count(*) FILTER (created_at::DATE = day)
        FROM website_sessions, (SELECT DATE '2024-10-01' + range::INTEGER AS day FROM range(28))
        GROUP BY 1, 2 HAVING min(created_at) < '2024-10-01'
    """
    assert_same_rows(
        forecast.drop("forecast_sessions"), run_duckdb(folder, actuals_sql).fetchall()
    )
    assert all(0 <= row.forecast_sessions < 1e6 for row in forecast.collect())

    train_sessions = open_shop(spark, folder)["stg_sessions"].where(
        "created_at < '2024-10-01'"
    )
    train_only_forecast = forecasts.forecast_daily_sessions(
        train_sessions, queries.LAST_QUARTER
    )
    assert_same_rows(
        train_only_forecast.drop("actual_sessions"),
        rows(forecast.drop("actual_sessions")),
    )


CHANNEL_TOTALS_SQL = """
    SELECT (lower(trim(utm_source)), lower(trim(utm_campaign))), sum(margin) / sum(spent), sum(spent)
    FROM (
        SELECT utm_source, utm_campaign, spend_date AS day, amount_usd AS spent, 0 AS margin FROM marketing_spend
        UNION ALL SELECT utm_source, utm_campaign, s.created_at::DATE, 0, price_usd - cogs_usd
        FROM website_sessions s JOIN shop_orders USING (website_session_id)
    )
    WHERE date_trunc('quarter', day) = '{}' GROUP BY 1 HAVING sum(spent) > 0
"""


def test_planned_budget_increases_next_quarter_margin(spark, large_shop):
    actuals = run_duckdb(large_shop, CHANNEL_TOTALS_SQL.format("2024-10-01")).fetchall()
    channel_roi = {channel: margin_per_usd for channel, margin_per_usd, _ in actuals}
    plan = rows(queries.plan_marketing_budget(spark, large_shop))
    current, planned = (
        sum(float(row[column]) * channel_roi.get(row[:2], 0) for row in plan)
        for column in (2, 3)
    )
    assert planned >= 1.15 * current
    assert 0.6 <= sum(row[4] for row in plan) / planned <= 1.5


@pytest.mark.parametrize("shop", ["sample_shop", "awkward_shop", "empty_shop"])
def test_budget_respects_total_and_channel_bounds_without_data_leakage(
    spark, request, shop
):
    folder = request.getfixturevalue(shop)
    plan = rows(queries.plan_marketing_budget(spark, folder))
    channel_totals = run_duckdb(
        folder, CHANNEL_TOTALS_SQL.format("2024-07-01")
    ).fetchall()
    assert_same_rows(
        [row[:3] for row in plan],
        [(*channel, amount) for channel, _, amount in channel_totals],
    )
    for *_, current, planned, margin in plan:
        assert current / 2 - usd(0.01) <= planned <= 2 * current and np.isfinite(margin)
    assert abs(sum(row[3] - row[2] for row in plan)) <= usd(0.01) * len(plan)

    source = open_shop(spark, folder)
    train_tables = [
        source[name].where("created_at < '2024-10-01'")
        for name in ("stg_sessions", "stg_orders")
    ]
    train_tables.append(source.spend().where("spend_date < '2024-10-01'"))
    train_only_plan = budgets.plan_marketing_budget(*train_tables, queries.LAST_QUARTER)
    assert_same_rows(train_only_plan, plan)


def test_change_points_locate_level_shifts_and_ignore_noise_and_spikes():
    sessions = np.full(400, 5000.0)
    baseline = np.random.default_rng(0).binomial(5000, 0.05, 400).astype(float)
    day = np.arange(400)
    assert find_change_points(sessions, baseline, 28, 0.05) == []
    assert find_change_points(sessions, baseline + 300 * (day == 200), 28, 0.05) == []
    assert find_change_points(
        sessions, baseline + 100 * (day >= 120) - 60 * (day >= 300), 28, 0.05
    ) == [120, 300]


@pytest.mark.parametrize(
    "cause, factor, change",
    [
        ("landing_page", "/new", {"page": "/new"}),
        ("channel", "mail", {"source": "mail"}),
        ("price", "1", {"price": 10}),
    ],
)
def test_conversion_shift_is_attributed_to_injected_cause(
    spark, tmp_path, cause, factor, change
):
    rng = random.Random(0)
    tables = {
        name: []
        for name in (
            "website_sessions",
            "website_pageviews",
            "shop_orders",
            "order_items",
        )
    }
    for key in range(120 * 300):
        time = at("01-01") + timedelta(days=key // 300)
        is_affected = time >= at("03-01") and (cause == "price" or key % 2 == 0)
        attributes = {"page": "/", "source": "search", "price": 20} | (
            change if is_affected else {}
        )
        tables["website_sessions"].append(
            (key, time, key, 0, attributes["source"], None, None, None, None)
        )
        tables["website_pageviews"].append((key, time, key, attributes["page"]))
        if rng.random() < (0.3 if is_affected else 0.1):
            tables["shop_orders"].append(
                (key, time, key, key, 1, 1, usd(attributes["price"]), usd(1))
            )
            tables["order_items"].append(
                (key, time, key, 1, 1, usd(attributes["price"]), usd(1))
            )

    causes = queries.conversion_change_causes(
        spark, shops.write(tmp_path, tables)
    ).collect()
    primary = causes[0]
    shift = causes[0].rate_after - causes[0].rate_before
    assert (len(causes), primary.shift_date, primary.cause, primary.main_factor) == (
        5,
        date(2024, 3, 1),
        cause,
        factor,
    )
    assert primary.effect == pytest.approx(shift, rel=0.15)
    assert sum(row.effect for row in causes) == pytest.approx(shift)
    assert sum(row.share_of_shift for row in causes) == pytest.approx(1)


def test_separates_concurrent_causes_and_trend_without_global_window(
    spark, scattered, tmp_path
):
    rng = random.Random(0)
    tables = {
        name: [] for name in ("website_sessions", "website_pageviews", "shop_orders")
    }
    for key in range(240 * 600):
        time = at("01-01") + timedelta(days=key // 600)
        is_mail, is_new_page = (
            time >= at("05-01") and rng.random() < 0.5 for _ in range(2)
        )
        tables["website_sessions"].append(
            (key, time, key, 0, "mail" if is_mail else "search", None, None, None, None)
        )
        tables["website_pageviews"].append(
            (key, time, key, "/new" if is_new_page else "/")
        )
        if (
            rng.random()
            < 0.1 + 0.05 * key / (240 * 600) + 0.16 * is_mail + 0.08 * is_new_page
        ):
            tables["shop_orders"].append((key, time, key, key, 1, 1, usd(20), usd(1)))

    with written_plans() as plans:
        causes = queries.conversion_change_causes(
            spark, shops.write(tmp_path, tables)
        ).collect()
    assert [row.shift_date for row in causes] == [date(2024, 5, 1)] * 5
    assert [row.main_factor for row in causes[:2]] == ["mail", "/new"]
    expected_effects = {
        "channel": 0.08,
        "landing_page": 0.04,
        "trend": 0.025,
        "price": 0,
        "other": 0,
    }
    assert {row.cause: row.effect for row in causes} == pytest.approx(
        expected_effects, abs=0.009
    )
    assert not any("Window" in plan for plan in plans if "landing_page" in plan)


def test_unexplained_shift_is_attributed_to_newly_launched_page(spark, large_shop):
    primary = queries.conversion_change_causes(spark, large_shop).first()
    assert (primary.shift_date, primary.cause, primary.main_factor) == (
        date(2023, 4, 26),
        "other",
        "/payment-v2",
    )


def test_linear_trend_is_not_a_change_point():
    conversions = (
        np.random.default_rng(0)
        .binomial(5000, np.linspace(0.03, 0.09, 400))
        .astype(float)
    )
    assert find_change_points(np.full(400, 5000.0), conversions, 28, 0.05) == []
    assert find_change_points(
        np.full(400, 5000.0), conversions - 80 * (np.arange(400) >= 90), 28, 0.05
    ) == [90]


@pytest.mark.parametrize("shop", ["awkward_shop", "empty_shop"])
def test_short_history_has_no_change_points(spark, request, shop):
    assert queries.conversion_change_causes(
        spark, request.getfixturevalue(shop)
    ).isEmpty()
