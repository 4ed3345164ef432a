-- The row count that each snapshot must have.
SELECT 'website_sessions' AS table_name, count(*) AS row_count FROM website_sessions
UNION ALL SELECT 'website_pageviews', count(*) FROM website_pageviews
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'order_item_refunds', count(*) FROM order_item_refunds
