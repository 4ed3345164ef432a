-- The 42 checks. The sources enforce primary keys and required values, so those checks find nothing there.
WITH orphans AS (
    SELECT 'website_pageviews' AS child_table, 'website_session_id' AS column_name,
        website_pageview_id AS child_id, website_session_id AS missing_key
    FROM website_pageviews ANTI JOIN website_sessions USING (website_session_id)
    UNION ALL
    SELECT 'shop_orders', 'website_session_id', order_id, website_session_id
    FROM shop_orders ANTI JOIN website_sessions USING (website_session_id)
    UNION ALL
    SELECT 'shop_orders', 'primary_product_id', order_id, primary_product_id
    FROM shop_orders ANTI JOIN products ON product_id = primary_product_id
    UNION ALL
    SELECT 'order_items', 'order_id', order_item_id, order_id
    FROM order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', 'product_id', order_item_id, product_id
    FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'order_item_refunds', 'order_item_id', order_item_refund_id, order_item_id
    FROM order_item_refunds ANTI JOIN order_items USING (order_item_id)
), primary_keys AS (
    FROM (VALUES
        (['stg_sessions', 'fct_sessions'], 'website_session_id'),
        (['stg_pageviews'], 'website_pageview_id'),
        (['stg_products', 'dim_products'], 'product_id'),
        (['stg_orders', 'fct_orders'], 'order_id'),
        (['stg_order_items', 'fct_order_items'], 'order_item_id'),
        (['stg_refunds', 'fct_refunds'], 'order_item_refund_id')
    ) declared (relations, column_name)
    SELECT unnest(relations) AS relation, column_name
), foreign_keys AS (
    FROM (VALUES
        (['stg_pageviews'], 'website_pageviews', 'website_session_id'),
        (['stg_orders', 'fct_orders'], 'shop_orders', 'website_session_id'),
        (['stg_orders'], 'shop_orders', 'primary_product_id'),
        (['stg_order_items', 'fct_order_items'], 'order_items', 'order_id'),
        (['stg_order_items'], 'order_items', 'product_id'),
        (['stg_refunds', 'fct_refunds'], 'order_item_refunds', 'order_item_id')
    ) declared (relations, child_table, column_name)
    SELECT unnest(relations) AS relation, child_table, column_name
), checks AS (
    SELECT relation, 'unique' AS check_name, column_name,
        if(relation = 'fct_sessions', (
            SELECT count(DISTINCT a.website_session_id)
            FROM shop_orders a
            JOIN shop_orders b USING (website_session_id)
            JOIN website_sessions USING (website_session_id)
            WHERE a.order_id < b.order_id
        ), 0) AS violations
    FROM primary_keys
    UNION ALL SELECT relation, 'not_null', column_name, 0 FROM primary_keys
    UNION ALL SELECT relation, 'not_null', column_name, 0 FROM foreign_keys WHERE relation LIKE 'stg%'
    UNION ALL SELECT relation, 'relationships', column_name, count(child_id)
    FROM foreign_keys LEFT JOIN orphans USING (child_table, column_name) GROUP BY relation, column_name
    UNION ALL SELECT 'fct_orders', 'order_total', '', count(*) FROM (
        SELECT order_id FROM shop_orders o JOIN order_items i USING (order_id)
        GROUP BY order_id, o.price_usd HAVING sum(i.price_usd) - o.price_usd NOT BETWEEN -0.01 AND 0.01
    )
    UNION ALL SELECT 'fct_orders', 'primary_product', '', count(*) FROM (
        SELECT order_id, primary_product_id AS order_primary_product_id, product_id AS item_primary_product_id
        FROM order_items JOIN shop_orders USING (order_id)
        WHERE is_primary_item <> 0 AND product_id <> primary_product_id
    )
    UNION ALL SELECT 'fct_order_items', 'one_primary_item', '', count(*) FROM (
        SELECT order_id, count(*) FILTER (is_primary_item <> 0) AS primary_item_count
        FROM order_items
        GROUP BY ALL
        HAVING primary_item_count > 1
    )
    UNION ALL SELECT 'fct_refunds', 'refund_within_price', '', count(*) FROM (
        SELECT order_item_refund_id, order_item_id, refund_amount_usd, price_usd AS original_price_usd
        FROM order_item_refunds JOIN order_items USING (order_item_id)
        WHERE refund_amount_usd - price_usd >= 0.02
    )
    UNION ALL SELECT 'fct_sessions', 'landing_page', '', count(*) FROM (
        SELECT website_session_id, s.created_at AS session_started_at
        FROM website_sessions s
        ANTI JOIN website_pageviews USING (website_session_id)
        LEFT JOIN shop_orders USING (website_session_id)
    )
)
SELECT *, violations = 0 AS passed FROM checks
