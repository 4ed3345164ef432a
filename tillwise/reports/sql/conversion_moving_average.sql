-- The daily conversion rate and its mean over seven rows, rounded in whole basis points.
WITH days AS (
    SELECT s.created_at::DATE AS session_date, count(*) AS sessions, count(order_id) AS orders,
        sum(price_usd) AS revenue_usd, (20000 * orders + sessions) // (2 * sessions) AS basis_points
    FROM website_sessions s LEFT JOIN shop_orders USING (website_session_id)
    GROUP BY session_date
), smoothed AS (
    SELECT *, (2 * list_sum(week) + len(week)) // (2 * len(week)) AS mean_points
    FROM (SELECT *, list(basis_points) OVER (ORDER BY session_date ROWS 6 PRECEDING) AS week FROM days)
)
SELECT session_date, sessions, orders, basis_points / 100 AS conversion_rate_pct,
    mean_points / 100 AS conversion_rate_7d_moving_avg
FROM smoothed
