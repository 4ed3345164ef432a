-- Mean lifetime value by the product bought first. Rounding is done in integers.
WITH buyers AS (
    SELECT user_id, first(primary_product_id ORDER BY created_at, order_id) AS product_id,
        list(created_at ORDER BY created_at) AS times, times[2]::DATE - times[1]::DATE AS gap,
        sum(price_usd) AS revenue, sum(cogs_usd) AS cogs
    FROM shop_orders
    GROUP BY user_id
), cohorts AS (
    SELECT trim(product_name) AS name, count(*) AS n, sum(revenue) AS spent, sum(revenue - cogs) AS earned,
        sum(len(times)) AS orders, sum(gap) AS gaps, count(gap) AS returned,
        sign(spent) * ((200 * abs(spent) + n)::HUGEINT // (2 * n)) AS ltv_cents
    FROM buyers JOIN products USING (product_id)
    GROUP BY name
)
SELECT name AS first_product_purchased, n AS customers, ltv_cents / 100 AS avg_ltv_revenue_usd,
    sign(earned) * ((200 * abs(earned) + n)::HUGEINT // (2 * n) / 100) AS avg_ltv_margin_usd,
    (200 * orders + n)::HUGEINT // (2 * n) / 100 AS avg_orders_per_customer,
    (20 * gaps + returned)::HUGEINT // (2 * returned) / 10 AS avg_days_to_second_order
FROM cohorts
