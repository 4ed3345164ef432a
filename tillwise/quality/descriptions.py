"""Column descriptions for the warehouse data catalog."""

from __future__ import annotations

COLUMN_DESCRIPTIONS = {
    "website_session_id": "The visit to the site.",
    "website_pageview_id": "The showing of one page.",
    "user_id": "The visitor or buyer; one person may have several.",
    "product_id": "The product.",
    "order_id": "The order.",
    "order_item_id": "The unit sold.",
    "order_item_refund_id": "The payment back to a buyer.",
    "created_at": "When it happened, on the shop's clock.",
    "session_started_at": "When the visit began.",
    "ordered_at": "When the order was placed.",
    "refunded_at": "When the refund was paid.",
    "product_created_at": "When the product was launched.",
    "is_repeat_session": "Whether the tracker took the visitor for a returning one.",
    "utm_source": "Where the visit came from, trimmed and in lower case; null if untagged.",
    "utm_campaign": "The campaign that brought the visit, trimmed and in lower case.",
    "utm_content": "The advertisement that was clicked, trimmed and in lower case.",
    "device_type": "The kind of device used for the visit, trimmed and in lower case.",
    "http_referer": "The referring address, as it was sent.",
    "pageview_url": "The address shown, trimmed and in lower case, with its query and fragment.",
    "pageview_number": "The view's position in its session by time and then id, from 1.",
    "session_pageview_count": "The number of views in the view's session.",
    "next_pageview_url": "The address shown next in the session; null for the last view.",
    "is_landing_page": "Whether this is the session's first view.",
    "is_exit_page": "Whether this is the session's last view.",
    "landing_page": "The session's first address; null without views.",
    "exit_page": "The session's last address; null without views.",
    "pageview_count": "The number of the session's views.",
    "revenue_usd": "The price of the row's order, before refunds; null without one.",
    "is_converted_session": "Whether an order was placed in the session.",
    "product_name": "The product's name, trimmed. Names may repeat.",
    "primary_product_id": "The product that the order was mainly for.",
    "primary_product_name": "The name of the primary product; null if it is unknown.",
    "items_purchased": "The number of units that the order states.",
    "is_primary_item": "Whether the unit is its order's main one rather than an add-on.",
    "price_usd": "What the buyer paid, in US dollars.",
    "cogs_usd": "What the goods cost the shop, in US dollars.",
    "margin_usd": "The price less the cost of goods, before refunds.",
    "refund_amount_usd": "The amount paid back, in US dollars.",
    "user_order_sequence": "The order's position in its buyer's history by time and then id, from 1.",
    "next_order_at": "When the buyer ordered next; null for their latest order.",
}

# Overrides for columns that have a different meaning in a specific relation.
DESCRIPTION_OVERRIDES = {
    ("stg_products", "created_at"): COLUMN_DESCRIPTIONS["product_created_at"],
    (
        "fct_sessions",
        "order_id",
    ): "An order placed in the session, which has a row for each; null without any.",
    (
        "fct_order_items",
        "ordered_at",
    ): "When the unit was added, which may be after its order was placed.",
}


def get_column_description(relation: str, column: str) -> str | None:
    return DESCRIPTION_OVERRIDES.get(
        (relation, column), COLUMN_DESCRIPTIONS.get(column)
    )
