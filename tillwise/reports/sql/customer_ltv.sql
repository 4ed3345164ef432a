-- Each customer's first order and lifetime totals.
WITH buyers AS (
    SELECT user_id, first(primary_product_id ORDER BY created_at, order_id) AS product_id,
        list(created_at ORDER BY created_at) AS times, times[2]::DATE - times[1]::DATE AS gap,
        sum(price_usd) AS revenue, sum(cogs_usd) AS cogs
    FROM shop_orders
    GROUP BY user_id
)
SELECT user_id, product_id AS first_product_id, times[1] AS first_order_at, times[2] AS second_order_at,
    gap AS days_to_second_order, revenue AS lifetime_revenue_usd, cogs AS lifetime_cogs_usd,
    len(times) AS lifetime_orders
FROM buyers
