"""Incremental tables converge to the same state regardless of batch boundaries, replays or interruptions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests import shops
from tests.shops import at, usd
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    statement,
    stopping_at_commit,
)
from tillwise import open_shop
from tillwise.plans import queries
from tillwise.plans.incremental_sessions import IncrementalSessionFact
from tillwise.plans.order_changes import CurrentOrders, get_orders_as_of
from tillwise.schemas import ORDER_CHANGES
from tillwise.sources.literals import create_literal_table


def test_order_merge_is_unaffected_by_batching_replays_or_failed_commits(
    spark, awkward_shop, tmp_path
):
    changes = shops.make_edge_case_tables()["order_changes"]
    random.Random(0).shuffle(changes)
    batches = [
        create_literal_table(spark, changes[offset::3], ORDER_CHANGES.schema)
        for offset in range(3)
    ]
    snapshot = open_shop(spark, awkward_shop)["shop_orders"]
    orders = CurrentOrders(spark, str(tmp_path))
    orders.start_from(snapshot)

    with stopping_at_commit(orders.table.folder):
        orders.merge(batches[0])
    assert_same_rows(orders.read(), rows(snapshot))

    for batch in [*batches, batches[0]]:
        orders.start_from(snapshot)
        orders.merge(batch)
    assert_matches_sql(orders.read(), statement("merge_order_changes"), awkward_shop)


def test_order_history_is_idempotent_and_supports_point_in_time_queries(
    spark, tmp_path
):
    tables = shops.make_clean_tables()
    updated_order = shops.update_row(tables, "shop_orders", 1, price_usd=usd(70))[
        "shop_orders"
    ][0]
    tables["order_changes"] = [
        (2, at("03-01"), "update", *updated_order),
        (1, at("03-02"), "delete", 1, *[None] * 7),
    ]
    folder = shops.write(tmp_path, tables)
    for _ in range(2):
        history = queries.order_version_history(
            spark, folder, str(tmp_path / "history")
        )
    assert history.count() == 4
    for day, prices in {
        "02-29": [(usd(80),)],
        "03-01": [(usd(70),)],
        "03-02": [],
    }.items():
        snapshot = get_orders_as_of(history, F.lit(f"2024-{day}").cast("timestamp_ntz"))
        assert rows(snapshot.where("order_id = 1").select("price_usd")) == prices


def test_session_fact_defers_early_child_rows_and_upserts_late_orders(
    spark, tidy_shop, tmp_path
):
    shop = open_shop(spark, tidy_shop)
    fact = IncrementalSessionFact(spark, str(tmp_path))
    columns = ("website_session_id", "pageview_count", "order_id")

    fact.advance(shop, {"stg_sessions": 1, "stg_pageviews": 4})
    assert rows(fact.read().select(*columns)) == [(1, 3, None)]

    fact.advance(shop, {"stg_sessions": 2, "stg_orders": 3})
    assert_same_rows(fact.read().select(*columns), [(1, 3, 1), (2, 1, None)])
    assert fact.progress() == {"stg_sessions": 2, "stg_pageviews": 4, "stg_orders": 3}

    fact.catch_up(shop)
    assert_same_rows(fact.read(), rows(shop["fct_sessions"]))


def test_failed_batch_can_be_retried_with_different_bounds_and_replay_is_noop(
    spark, tidy_shop, tmp_path
):
    shop = open_shop(spark, tidy_shop)
    fact = IncrementalSessionFact(spark, str(tmp_path))
    fact.advance(shop, {"stg_sessions": 6, "stg_pageviews": 2})
    with stopping_at_commit(fact.fact.folder):
        fact.advance(shop, {"stg_pageviews": 7, "stg_orders": 1})

    fact.catch_up(shop)
    fact.advance(shop, {"stg_pageviews": 7, "stg_orders": 1})
    fact.catch_up(shop)
    assert fact.fact.next_version() == 2
    assert_same_rows(fact.read(), rows(shop["fct_sessions"]))
