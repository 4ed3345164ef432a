-- The order fact.
SELECT order_id, o.created_at AS ordered_at, website_session_id, o.user_id, primary_product_id,
    (SELECT trim(product_name) FROM products WHERE product_id = primary_product_id) AS primary_product_name,
    items_purchased, price_usd, cogs_usd, price_usd - cogs_usd AS margin_usd,
    lower(trim(utm_source)) AS utm_source, lower(trim(utm_campaign)) AS utm_campaign,
    lower(trim(utm_content)) AS utm_content, lower(trim(device_type)) AS device_type
FROM shop_orders o LEFT JOIN website_sessions USING (website_session_id)
