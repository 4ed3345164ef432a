-- Each mart's row count, and which of two runs builds it.
SELECT 'dim_products' AS relation, 1 AS built_in_run, count(*) AS row_count FROM products
UNION ALL SELECT 'fct_sessions', 1, count(*) FROM website_sessions LEFT JOIN shop_orders USING (website_session_id)
UNION ALL SELECT 'fct_orders', 2, count(*) FROM shop_orders
UNION ALL SELECT 'fct_order_items', 2, count(*) FROM order_items
UNION ALL SELECT 'fct_refunds', 2, count(*) FROM order_item_refunds
