"""Maintaining the session fact from newly inserted source rows instead of rebuilding it.

New rows are found by rising primary key, not by time, since late rows carry old times. Pageviews (summed
up per session) and orders are kept in side tables, so it does not matter whether they or their session
arrive first.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.models.marts import assemble_session_fact
from tillwise.models.sequences import PAGEVIEW_SORT_COLUMNS
from tillwise.operators.batches import compute_batch_boundaries, filter_after_key
from tillwise.schemas import ORDERS, PAGEVIEWS, SESSIONS
from tillwise.session import run_concurrently
from tillwise.shop import Shop
from tillwise.sources.keyed_table import AppendOnlyTable, KeyedTable
from tillwise.sources.scratch import checkpoint

SESSION_KEY = SESSIONS.key
SOURCE_KEYS = {
    "stg_sessions": SESSIONS.key,
    "stg_pageviews": PAGEVIEWS.key,
    "stg_orders": ORDERS.key,
}

PAGEVIEW_TYPE = (
    "struct<created_at: timestamp_ntz, website_pageview_id: long, pageview_url: string>"
)
PAGES_SCHEMA = f"website_session_id long, first_view {PAGEVIEW_TYPE}, last_view {PAGEVIEW_TYPE}, pageview_count long"
ORDERS_SCHEMA = "order_id long, website_session_id long, price_usd decimal(10,2)"
FACT_SCHEMA = """
    website_session_id long, session_started_at timestamp_ntz, user_id long, is_repeat_session boolean,
    utm_source string, utm_campaign string, utm_content string, device_type string, http_referer string,
    landing_page string, exit_page string, pageview_count long, order_id long, revenue_usd decimal(10,2),
    is_converted_session boolean
"""


class IncrementalSessionFact:
    """The persisted session fact table and its state tables.

    Each batch writes the same version of all three tables. The fact table is committed last, together with
    each source's high-water mark. A batch that fails before that commit is simply rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.fact = KeyedTable(
            spark,
            f"{folder}/fct_sessions",
            FACT_SCHEMA,
            [SESSION_KEY, ORDERS.key],
            nullable=[ORDERS.key],
        )
        self.pages = KeyedTable(
            spark, f"{folder}/session_pages", PAGES_SCHEMA, [SESSION_KEY]
        )
        self.orders = AppendOnlyTable(
            spark, f"{folder}/session_orders", ORDERS_SCHEMA, [ORDERS.key]
        )

    def read(self) -> DataFrame:
        return self.fact.read()

    def progress(self) -> dict[str, int]:
        """Return the high-water mark (highest processed key) of each source that has been read."""
        return self.fact.note() or {}

    def catch_up(self, shop: Shop, num_batches: int = 1) -> None:
        """Process all new source rows in `num_batches` batches."""
        watermarks = self.progress()
        boundaries = run_concurrently(
            self.spark,
            lambda name: compute_batch_boundaries(
                _get_unprocessed_rows(shop, name, watermarks),
                SOURCE_KEYS[name],
                num_batches,
            ),
            SOURCE_KEYS,
        )
        for batch in range(num_batches):
            self.advance(
                shop,
                {
                    name: keys[batch]
                    for name, keys in zip(SOURCE_KEYS, boundaries)
                    if keys
                },
            )

    def advance(self, shop: Shop, end_keys: Mapping[str, int]) -> None:
        """Process one batch: the new rows of each source in `end_keys`, up to and including its end key."""
        watermarks = self.progress()
        end_keys = {
            name: end
            for name, end in end_keys.items()
            if name not in watermarks or end > watermarks[name]
        }
        if not end_keys:
            return
        sessions, pageviews, orders = batch_dfs = [
            _get_unprocessed_rows(shop, name, watermarks).where(
                F.col(key) <= end_keys[name] if name in end_keys else F.lit(False)
            )
            for name, key in SOURCE_KEYS.items()
        ]
        version = self.fact.next_version()
        affected_keys = checkpoint(
            reduce(
                DataFrame.union, [df.select(SESSION_KEY) for df in batch_dfs]
            ).distinct()
        )
        state_updates = {
            self.pages: _merge_pageviews(
                self.pages.lookup(affected_keys, before=version), pageviews
            ),
            self.orders: orders,
        }
        pages, _ = run_concurrently(
            self.spark,
            lambda table: table.write(version, state_updates[table]),
            state_updates,
        )

        # Rewrite every affected session's rows. If a session gained an order, delete its row with a null order_id.
        upserts = _build_fact_rows(
            self.fact.lookup(affected_keys),
            sessions,
            pages,
            self.orders.lookup(affected_keys),
        )
        changes = upserts.unionByName(
            orders.select(SESSION_KEY).distinct(), allowMissingColumns=True
        )
        self.fact.write(
            version,
            changes,
            deleted=F.col("is_converted_session").isNull(),
            note=watermarks | end_keys,
        )


def _get_unprocessed_rows(
    shop: Shop, source_name: str, watermarks: Mapping[str, int]
) -> DataFrame:
    return filter_after_key(
        shop[source_name], SOURCE_KEYS[source_name], watermarks.get(source_name)
    )


def _merge_pageviews(pages: DataFrame, pageviews: DataFrame) -> DataFrame:
    view = F.struct(*PAGEVIEW_SORT_COLUMNS, "pageview_url")
    partial_aggregates = pageviews.select(
        SESSION_KEY,
        view.alias("first_view"),
        view.alias("last_view"),
        F.lit(1).alias("pageview_count"),
    )
    return (
        pages.unionByName(partial_aggregates)
        .groupBy(SESSION_KEY)
        .agg(
            F.min("first_view").alias("first_view"),
            F.max("last_view").alias("last_view"),
            F.sum("pageview_count").alias("pageview_count"),
        )
    )


def _build_fact_rows(
    existing_rows: DataFrame,
    new_sessions: DataFrame,
    pages: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    existing_sessions = existing_rows.withColumnRenamed(
        "session_started_at", "created_at"
    ).select(*SESSIONS.columns)
    sessions = existing_sessions.unionByName(new_sessions).dropDuplicates([SESSION_KEY])
    url_cols = {
        "landing_page": F.col("first_view.pageview_url"),
        "exit_page": F.col("last_view.pageview_url"),
    }
    return assemble_session_fact(sessions, pages.withColumns(url_cols), orders)
