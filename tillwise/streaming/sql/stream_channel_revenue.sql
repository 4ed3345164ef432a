-- Orders, revenue and margin per hour and channel.
SELECT date_trunc('hour', o.created_at) AS order_hour,
    lower(trim(utm_source)) AS utm_source, lower(trim(utm_campaign)) AS utm_campaign,
    count(*) AS orders, sum(price_usd) AS revenue_usd, sum(price_usd - cogs_usd) AS margin_usd
FROM shop_orders o LEFT JOIN website_sessions USING (website_session_id)
GROUP BY ALL
