-- Each mart's row count and control amount.
SELECT 'dim_products' AS relation, count(*) AS row_count, NULL::DECIMAL(20, 2) AS amount_usd FROM products
UNION ALL SELECT 'fct_sessions', count(*), sum(price_usd)
FROM website_sessions LEFT JOIN shop_orders USING (website_session_id)
UNION ALL SELECT 'fct_orders', count(*), sum(price_usd - cogs_usd) FROM shop_orders
UNION ALL SELECT 'fct_order_items', count(*), sum(price_usd - cogs_usd) FROM order_items
UNION ALL SELECT 'fct_refunds', count(*), sum(refund_amount_usd) FROM order_item_refunds
