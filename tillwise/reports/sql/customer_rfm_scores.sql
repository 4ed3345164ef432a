-- Customers scored by the share of customers who are strictly worse.
WITH activity AS (
    SELECT user_id, (SELECT max(created_at) FROM shop_orders)::DATE - max(created_at)::DATE AS recency_days,
        count(*) AS orders, sum(price_usd) AS revenue_usd
    FROM shop_orders
    GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue_usd) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM activity
