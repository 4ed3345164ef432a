-- Lifetime margin after refunds, by the channel of each visitor's first session.
SELECT lower(trim(utm_source)) AS utm_source, lower(trim(utm_campaign)) AS utm_campaign,
    count(DISTINCT v.user_id) AS visitors, count(DISTINCT o.user_id) AS customers, count(order_id) AS orders,
    ifnull(sum(price_usd), 0) AS revenue_usd, ifnull(sum(refunded), 0) AS refunded_usd,
    revenue_usd - ifnull(sum(cogs_usd), 0) - refunded_usd AS net_margin_usd,
    net_margin_usd / visitors AS net_margin_per_visitor_usd
FROM (SELECT DISTINCT ON (user_id) * FROM website_sessions ORDER BY created_at, website_session_id) v
LEFT JOIN shop_orders o ON o.user_id = v.user_id
LEFT JOIN (SELECT order_id, sum(refund_amount_usd) AS refunded FROM order_item_refunds GROUP BY ALL) USING (order_id)
GROUP BY 1, 2
