-- The item fact.
SELECT * REPLACE (is_primary_item <> 0 AS is_primary_item) RENAME (created_at AS ordered_at),
    price_usd - cogs_usd AS margin_usd
FROM order_items
