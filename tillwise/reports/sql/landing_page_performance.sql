-- Bounces, conversions and revenue per month, landing page and device.
WITH outcomes AS (
    SELECT website_session_id, date_trunc('month', s.created_at)::DATE AS session_month, s.user_id, is_repeat_session,
        lower(trim(utm_source)) AS utm_source, lower(trim(utm_campaign)) AS utm_campaign,
        lower(trim(device_type)) AS device_type, sign(count(order_id)) AS converted,
        ifnull(sum(price_usd), 0) AS revenue
    FROM website_sessions s LEFT JOIN shop_orders USING (website_session_id)
    GROUP BY ALL
), visited AS (
    SELECT *, regexp_extract(lower(trim(pageview_url)), '^[^?#]*') AS page FROM website_pageviews
), landings AS (
    SELECT website_session_id, first(page ORDER BY created_at, website_pageview_id) AS landing_page, count(*) AS views
    FROM visited
    GROUP BY ALL
)
SELECT session_month, landing_page, device_type, count(*) AS sessions, count(*) FILTER (views = 1) AS bounces,
    sum(converted)::BIGINT AS converted_sessions, sum(revenue) AS revenue_usd,
    avg((views = 1)::INTEGER) AS bounce_rate, avg(converted) AS conversion_rate
FROM outcomes JOIN landings USING (website_session_id)
GROUP BY ALL
