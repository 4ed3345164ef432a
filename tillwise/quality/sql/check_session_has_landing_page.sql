-- Sessions without pageviews, once per order or once.
SELECT website_session_id, s.created_at AS session_started_at
FROM website_sessions s
ANTI JOIN website_pageviews USING (website_session_id)
LEFT JOIN shop_orders USING (website_session_id)
