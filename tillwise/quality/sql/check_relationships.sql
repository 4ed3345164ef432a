-- Source rows whose foreign key has no parent.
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
