-- The daily conversion rate with its revenue.
WITH days AS (
    SELECT s.created_at::DATE AS session_date, count(*) AS sessions, count(order_id) AS orders,
        sum(price_usd) AS revenue_usd, (20000 * orders + sessions) // (2 * sessions) AS basis_points
    FROM website_sessions s LEFT JOIN shop_orders USING (website_session_id)
    GROUP BY session_date
)
SELECT * EXCLUDE (basis_points), basis_points / 100 AS conversion_rate_pct FROM days
