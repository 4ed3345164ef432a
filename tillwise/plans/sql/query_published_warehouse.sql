-- The twenty published relations with their layer, kind and size.
WITH sizes AS (
    SELECT 'sessions' AS source, count(*) AS row_count FROM website_sessions
    UNION ALL SELECT 'pageviews', count(*) FROM website_pageviews
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'orders', count(*) FROM shop_orders
    UNION ALL SELECT 'items', count(*) FROM order_items
    UNION ALL SELECT 'refunds', count(*) FROM order_item_refunds
    UNION ALL SELECT 'steps', count(*) FROM funnel_steps
    UNION ALL SELECT 'session_orders', count(*) FROM website_sessions LEFT JOIN shop_orders USING (website_session_id)
)
SELECT relation, layer, if(layer IN ('staging', 'intermediate'), 'view', 'table') AS kind, row_count, column_count
FROM (VALUES
    ('website_sessions', 'raw', 'sessions', 9), ('stg_sessions', 'staging', 'sessions', 9),
    ('website_pageviews', 'raw', 'pageviews', 4), ('stg_pageviews', 'staging', 'pageviews', 4),
    ('products', 'raw', 'products', 3), ('stg_products', 'staging', 'products', 3),
    ('shop_orders', 'raw', 'orders', 8), ('stg_orders', 'staging', 'orders', 8),
    ('order_items', 'raw', 'items', 7), ('stg_order_items', 'staging', 'items', 7),
    ('order_item_refunds', 'raw', 'refunds', 5), ('stg_refunds', 'staging', 'refunds', 5),
    ('funnel_steps', 'seeds', 'steps', 3),
    ('sequenced_pageviews', 'intermediate', 'pageviews', 9), ('sequenced_orders', 'intermediate', 'orders', 8),
    ('dim_products', 'marts', 'products', 3), ('fct_sessions', 'marts', 'session_orders', 15),
    ('fct_orders', 'marts', 'orders', 14), ('fct_order_items', 'marts', 'items', 8),
    ('fct_refunds', 'marts', 'refunds', 5)
) published (relation, layer, source, column_count)
JOIN sizes USING (source)
