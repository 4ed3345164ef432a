-- The session fact.
WITH trails AS (
    SELECT website_session_id, list(lower(trim(pageview_url)) ORDER BY created_at, website_pageview_id) AS urls
    FROM website_pageviews
    GROUP BY ALL
)
SELECT s.website_session_id, s.created_at AS session_started_at, s.user_id,
    is_repeat_session <> 0 AS is_repeat_session,
    lower(trim(utm_source)) AS utm_source, lower(trim(utm_campaign)) AS utm_campaign,
    lower(trim(utm_content)) AS utm_content, lower(trim(device_type)) AS device_type, http_referer,
    urls[1] AS landing_page, urls[-1] AS exit_page, ifnull(len(urls), 0) AS pageview_count,
    order_id, price_usd AS revenue_usd, order_id NOTNULL AS is_converted_session
FROM website_sessions s
LEFT JOIN trails USING (website_session_id)
LEFT JOIN shop_orders USING (website_session_id)
