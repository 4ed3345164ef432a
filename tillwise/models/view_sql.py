"""Spark SQL definitions of the staging and sequencing models, for use as catalog views.

A catalog stores a view as SQL text, and creating one must not scan any table. The sequencing queries therefore
take the hot keys stored with the snapshot and split those keys into hourly buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from tillwise import schemas
from tillwise.functions.text import SPACES
from tillwise.models.sequences import ORDER_SORT_COLUMNS, PAGEVIEW_SORT_COLUMNS
from tillwise.models.staging import SESSION_TAGS

# Window partition key used to sequence each source table.
SEQUENCE_KEYS = {
    schemas.PAGEVIEWS.name: "website_session_id",
    schemas.ORDERS.name: "user_id",
}

CLEANING_EXPRESSIONS = {
    **{
        column: f"lower(btrim({column}, '{SPACES}'))"
        for column in (*SESSION_TAGS, "pageview_url")
    },
    **{column: f"{column} != 0" for column in ("is_repeat_session", "is_primary_item")},
    "product_name": f"btrim(product_name, '{SPACES}')",
}


def build_staging_sql(source: str, table: schemas.TableSpec) -> str:
    """Build the SQL equivalent of `staging.stage_*` for `table`, reading from the `source` relation."""
    columns = ", ".join(
        f"{CLEANING_EXPRESSIONS.get(column, column)} AS {column}"
        for column in table.columns
    )
    return f"SELECT {columns} FROM {source}"


def sequenced_pageviews(pageviews: str, hot_keys: Sequence[int]) -> str:
    return f"""
        SELECT website_pageview_id, website_session_id, created_at, pageview_url,
            place AS pageview_number, length AS session_pageview_count, next_value AS next_pageview_url,
            place = 1 AS is_landing_page, place = length AS is_exit_page
        FROM ({_build_sequence_sql(pageviews, "website_session_id", PAGEVIEW_SORT_COLUMNS, "pageview_url", hot_keys)})
    """


def sequenced_orders(orders: str, hot_keys: Sequence[int]) -> str:
    return f"""
        SELECT order_id, user_id, created_at AS ordered_at, primary_product_id, price_usd, cogs_usd,
            place AS user_order_sequence, next_value AS next_order_at
        FROM ({_build_sequence_sql(orders, "user_id", ORDER_SORT_COLUMNS, "created_at", hot_keys)})
    """


def _build_sequence_sql(
    relation: str,
    key: str,
    order: Sequence[str],
    value_col: str,
    hot_keys: Sequence[int],
) -> str:
    """Build SQL adding the per-key row number (`place`), row count (`length`) and next non-null value (`next_value`)."""
    is_hot = f"{key} IN ({', '.join(map(str, hot_keys))})" if hot_keys else "false"
    hour_bucket = (
        "coalesce(unix_date(date(created_at)) * 24 + hour(created_at), -2147483648)"
    )
    order_by = ", ".join(order)
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    slice_window = f"PARTITION BY {key}, slice ORDER BY {order_by}"
    key_window = f"PARTITION BY {key} ORDER BY slice"
    return f"""
        SELECT own.*, bigint(number) + coalesce(rows_before, 0) AS place, coalesce(all_rows, own_rows) AS length,
            coalesce(next_inside, next_outside) AS next_value
        FROM (
            SELECT *, row_number() OVER ({slice_window}) AS number, count(*) OVER ({slice_window} {full_frame}) AS own_rows,
                lead({value_col}) IGNORE NULLS OVER ({slice_window}) AS next_inside
            FROM (SELECT *, if({is_hot}, {hour_bucket}, 0) AS slice FROM {relation})
        ) own
        LEFT JOIN (
            SELECT {key}, slice, sum(held) OVER ({key_window}) - held AS rows_before,
                sum(held) OVER ({key_window} {full_frame}) AS all_rows,
                lead(opening) IGNORE NULLS OVER ({key_window}) AS next_outside
            FROM (
                SELECT {key}, {hour_bucket} AS slice, count(*) AS held,
                    min_by({value_col}, struct({order_by})) FILTER (WHERE {value_col} IS NOT NULL) AS opening
                FROM {relation} WHERE {is_hot} GROUP BY ALL
            )
        ) carried ON own.{key} = carried.{key} AND own.slice = carried.slice
    """
