"""Streaming tables built from raw order and refund streams."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.numbers import CENT, or_zero, percent
from tillwise.functions.times import day_of, hour_of
from tillwise.models.marts import fct_refunds
from tillwise.models.rollups import aggregate_item_refunds
from tillwise.models.staging import stage_refunds, stage_sessions
from tillwise.sources.ranges import build_range_filter
from tillwise.sources.scratch import cached
from tillwise.streaming.runtime import StreamingTable, SessionTotals

SESSION_KEY = "website_session_id"


class DailyConversion(SessionTotals):
    """Conversion rate by session date. Unmatched orders are retained until their session arrives, with no timeout."""

    schema = "session_date date, sessions long, orders long, revenue_usd decimal(20,2)"
    key = ("session_date",)
    session_schema = "website_session_id long, session_date date, orders long, revenue_usd decimal(20,2)"

    def start(
        self, sessions: DataFrame, orders: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        session_events = sessions.select(
            SESSION_KEY, day_of("created_at").alias("session_date")
        )
        order_events = orders.select(
            SESSION_KEY,
            F.lit(1).alias("orders"),
            F.col("price_usd").alias("revenue_usd"),
        )
        return self._start(
            session_events.unionByName(order_events, allowMissingColumns=True),
            self._store,
            every,
        )

    def read(self) -> DataFrame:
        revenue = F.when(F.col("orders") > 0, F.col("revenue_usd"))
        conversion_rate = percent("orders", "sessions")
        return (
            super()
            .read()
            .withColumns(
                {"revenue_usd": revenue, "conversion_rate_pct": conversion_rate}
            )
        )

    def _summaries(self) -> list[Column]:
        return [
            F.max("session_date").alias("session_date"),
            or_zero(F.sum("orders")).alias("orders"),
            or_zero(F.sum("revenue_usd")).alias("revenue_usd"),
        ]

    def _contributions(self, sessions: DataFrame) -> DataFrame:
        sign = F.col("sign")
        return sessions.where(F.col("session_date").isNotNull()).select(
            "session_date",
            (sign * F.greatest("orders", F.lit(1))).alias("sessions"),
            (sign * F.col("orders")).alias("orders"),
            (sign * F.col("revenue_usd")).alias("revenue_usd"),
        )


class ChannelRevenue(StreamingTable):
    """Orders, revenue and margin per hour and channel. Orders with no matching session have a null channel."""

    schema = """
        order_hour timestamp_ntz, utm_source string, utm_campaign string,
        orders long, revenue_usd decimal(20,2), margin_usd decimal(20,2)
    """
    key = ("order_hour", "utm_source", "utm_campaign")
    nullable = ("utm_source", "utm_campaign")

    def start(
        self, orders: DataFrame, sessions: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query, joining the `orders` stream to the static `sessions` DataFrame."""
        channels = stage_sessions(sessions).select(
            SESSION_KEY, "utm_source", "utm_campaign"
        )

        def write_batch(batch: DataFrame, version: int) -> None:
            sales = batch.groupBy(
                SESSION_KEY, hour_of("created_at").alias("order_hour")
            ).agg(
                F.count("*").alias("orders"),
                F.sum("price_usd").alias("revenue_usd"),
                F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin_usd"),
            )
            # A small batch's session IDs can be broadcast to filter the session table without shuffling it.
            session_ids = batch.select(SESSION_KEY)
            matched_sessions = channels.where(
                build_range_filter(session_ids, SESSION_KEY)
            ).join(session_ids.distinct(), SESSION_KEY, "left_semi")
            self._add(matched_sessions.join(sales, SESSION_KEY, "right"), version)

        return self._start(orders, write_batch, every)


class RefundAlerts(StreamingTable):
    """Alerts for order items whose total refunds exceed their price. A correction clears the alert."""

    schema = """
        order_item_id long, order_id long, price_usd decimal(10,2),
        refunds long, refunded_usd decimal(20,2), last_refund_at timestamp_ntz
    """
    key = ("order_item_id",)

    def start(
        self,
        refunds: DataFrame,
        items: DataFrame,
        every: str | None = None,
        tolerance: Decimal = CENT,
    ) -> StreamingQuery:
        """Start the query. `items` is a static DataFrame; refunds with no matching item raise no alert."""
        prices = items.select("order_item_id", "order_id", "price_usd")
        is_over_refunded = F.col("refunded_usd") - F.col("price_usd") > tolerance

        def write_batch(updated_refunds: DataFrame, version: int) -> None:
            with cached(updated_refunds):
                # Computing the ID ranges also consumes the entire batch, which is required to commit its state.
                pruned_prices = prices.where(
                    build_range_filter(updated_refunds, "order_item_id")
                )
                existing_alerts = self.table.read(before=version).select(
                    "order_item_id", F.lit(True).alias("was_raised")
                )
                totals = pruned_prices.join(updated_refunds, "order_item_id").join(
                    existing_alerts, "order_item_id", "left"
                )
                self.table.write(
                    version,
                    totals.where(is_over_refunded | F.col("was_raised")),
                    deleted=~is_over_refunded,
                )

        return self._start(
            aggregate_item_refunds(fct_refunds(stage_refunds(refunds))),
            write_batch,
            every,
        )
