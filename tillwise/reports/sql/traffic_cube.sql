-- Traffic and sales by month, source and device, with all subtotals.
WITH outcomes AS (
    SELECT website_session_id, date_trunc('month', s.created_at)::DATE AS session_month, s.user_id, is_repeat_session,
        lower(trim(utm_source)) AS utm_source, lower(trim(utm_campaign)) AS utm_campaign,
        lower(trim(device_type)) AS device_type, sign(count(order_id)) AS converted,
        ifnull(sum(price_usd), 0) AS revenue
    FROM website_sessions s LEFT JOIN shop_orders USING (website_session_id)
    GROUP BY ALL
)
SELECT grouping(session_month, utm_source, device_type)::INTEGER AS total_level,
    session_month, utm_source, device_type, count(*) AS sessions, count(DISTINCT user_id) AS visitors,
    count(*) FILTER (is_repeat_session <> 0) AS repeat_sessions,
    sum(converted)::BIGINT AS converted_sessions, sum(revenue) AS revenue_usd
FROM outcomes
GROUP BY CUBE (session_month, utm_source, device_type)
HAVING sessions > 0
