"""Check graph and Markov chain reports against Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests import brute_force, shops
from tests.support import assert_same_rows, run_duckdb, rows
from tillwise.reports import queries


@pytest.fixture(params=["sample_shop", "awkward_shop", "tidy_shop", "empty_shop"])
def folder(request, sliced) -> str:
    return request.getfixturevalue(request.param)


def get_session_paths(folder: str, pattern: str) -> list[tuple[list[str], bool]]:
    """Return each session's ordered URLs, reduced to the part matching `pattern`, and whether it converted."""
    return run_duckdb(
        folder,
        f"""
        SELECT list(regexp_extract(lower(trim(pageview_url)), '{pattern}') ORDER BY created_at, website_pageview_id),
            website_session_id IN (SELECT website_session_id FROM shop_orders)
        FROM website_pageviews GROUP BY website_session_id
        """,
    ).fetchall()


def expected_households(folder: str) -> set[frozenset]:
    edges = run_duckdb(
        folder,
        """
        SELECT o.user_id, s.user_id FROM shop_orders o JOIN website_sessions s USING (website_session_id)
        UNION SELECT user_id, user_id FROM shop_orders UNION SELECT user_id, user_id FROM website_sessions
        """,
    ).fetchall()
    return brute_force.components(edges)


def test_households(spark, folder):
    expected = [
        (user, min(household), len(household))
        for household in expected_households(folder)
        for user in household
    ]
    assert_same_rows(queries.stitch_user_identities(spark, folder), expected)


def test_household_ltv(spark, folder):
    household_by_user = {
        user: household
        for household in expected_households(folder)
        for user in household
    }
    orders_by_household = defaultdict(list)
    for user, *order in run_duckdb(
        folder, "SELECT user_id, created_at, price_usd, cogs_usd FROM shop_orders"
    ).fetchall():
        orders_by_household[household_by_user[user]].append((user, *order))
    expected = []
    for household, orders in orders_by_household.items():
        buyers, timestamps, prices, costs = zip(*orders)
        totals = len(orders), sum(prices), sum(prices) - sum(costs)
        expected.append(
            (min(household), len(household), len(set(buyers)), min(timestamps), *totals)
        )
    assert_same_rows(queries.household_ltv(spark, folder), expected)


def test_click_depth(spark, folder):
    paths = [path for path, _ in get_session_paths(folder, "(?s).*")]
    depth_by_url = brute_force.hop_counts(
        [edge for path in paths for edge in pairwise(path)], "/"
    )
    views = Counter(url for path in paths for url in path)
    assert_same_rows(
        queries.page_click_depth(spark, folder),
        [(url, count, depth_by_url.get(url)) for url, count in views.items()],
    )


def test_page_conversion_probability(spark, folder):
    sessions = get_session_paths(folder, "^[^?#]*")
    transitions = Counter(
        transition
        for pages, has_order in sessions
        for transition in pairwise([*pages, has_order])
    )
    probabilities = brute_force.absorption_probabilities(transitions, True)
    views = Counter(page for pages, _ in sessions for page in pages)
    expected = [(page, count, probabilities[page]) for page, count in views.items()]
    assert_same_rows(queries.page_conversion_probability(spark, folder), expected)


def expected_removal_effects(folder: str) -> list[tuple]:
    """Compute removal effects by re-solving the Markov chain with each source as a non-converting absorbing state."""
    start, converted, lost = range(3)
    transitions: Counter = Counter()
    histories_sql = """
        SELECT list((lower(trim(utm_source)), website_session_id IN (SELECT website_session_id FROM shop_orders))
            ORDER BY created_at, website_session_id)
        FROM website_sessions GROUP BY user_id
    """
    for (history,) in run_duckdb(folder, histories_sql).fetchall():
        journey = [start]
        for source, has_order in history:
            journey.append(source)
            if has_order:
                transitions.update(pairwise([*journey, converted]))
                journey = [start]
        if journey != [start]:
            transitions.update(pairwise([*journey, lost]))

    def conversion_probability(*removed_sources) -> float:
        return brute_force.absorption_probabilities(
            transitions, converted, removed_sources
        )[start]

    effects = {
        source: 1 - conversion_probability(source) / conversion_probability()
        for source in {state for state, _ in transitions} - {start}
    }
    conversions = sum(
        count for (_, state), count in transitions.items() if state == converted
    )
    return [
        (source, effect, conversions * effect / sum(effects.values()))
        for source, effect in effects.items()
    ]


def test_markov_attribution(spark, folder):
    assert_same_rows(
        queries.markov_channel_attribution(spark, folder),
        expected_removal_effects(folder),
    )


def test_markov_attribution_with_thousands_of_sources_matches_dense_inverse(
    spark, scattered, passes, tmp_path
):
    rng, num_sources = random.Random(0), 2_500
    start, converted, lost = range(num_sources, num_sources + 3)
    transitions = np.zeros((num_sources + 3, num_sources + 3))
    sessions = []
    orders = []
    for user in range(10, num_sources):
        journey = [rng.randrange(10), user, *rng.choices([user, *range(10)], k=3)]
        final_state = rng.choice([converted, lost])
        np.add.at(transitions, ([start, *journey], [*journey, final_state]), 1)
        for source in journey:
            sessions.append(
                (
                    len(sessions),
                    shops.at("01-01"),
                    user,
                    0,
                    str(source),
                    None,
                    None,
                    None,
                    None,
                )
            )
        if final_state == converted:
            orders.append(
                (
                    user,
                    shops.at("01-01"),
                    len(sessions) - 1,
                    user,
                    1,
                    1,
                    shops.usd(1),
                    shops.usd(1),
                )
            )
    visits = np.linalg.inv(
        np.eye(len(transitions))
        - transitions / np.maximum(transitions.sum(axis=1, keepdims=True), 1)
    )
    effects = (
        visits[start]
        / visits.diagonal()
        * visits[:, converted]
        / visits[start, converted]
    )

    folder = shops.write(
        tmp_path, {"website_sessions": sessions, "shop_orders": orders}
    )
    result_df = queries.markov_channel_attribution(spark, folder).selectExpr(
        "int(utm_source)", "removal_effect"
    )
    assert_same_rows(result_df, enumerate(effects[:num_sources]))
    assert passes() < 10


def test_markov_attribution_without_conversions_is_zero(spark, tmp_path):
    result_df = queries.markov_channel_attribution(
        spark, shops.write(tmp_path, shops.make_clean_tables() | {"shop_orders": []})
    )
    assert set(rows(result_df)) == {("search", 0, 0), ("social", 0, 0), (None, 0, 0)}
