-- The revenue gained if the worst cohort had the best cohort's lifetime value.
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
SELECT first(name ORDER BY ltv_cents DESC, name) AS best_product, max(ltv_cents) / 100 AS best_ltv_usd,
    first(name ORDER BY ltv_cents, name) AS worst_product, min(ltv_cents) / 100 AS worst_ltv_usd,
    (max(ltv_cents) - min(ltv_cents)) / 100 AS ltv_gap_usd, first(n ORDER BY ltv_cents, name) AS movable_customers,
    (max(ltv_cents) - min(ltv_cents)) * movable_customers / 100 AS gain_usd
FROM cohorts
HAVING count(*) > 0
