-- The Kaplan-Meier share of each first-product cohort that has ordered again.
WITH customers AS (
    SELECT primary_product_id AS product_id, lead(created_at) OVER history AS second_at,
        coalesce(second_at, max(created_at) OVER ())::DATE - created_at::DATE AS days
    FROM shop_orders
    WINDOW history AS (PARTITION BY user_id ORDER BY created_at, order_id)
    QUALIFY row_number() OVER history = 1
), durations AS (
    SELECT trim(product_name) AS first_product_purchased, days AS days_since_first_order,
        sum(count(*)) OVER (PARTITION BY first_product_purchased ORDER BY days DESC) AS at_risk,
        count(second_at) AS reordered, count(*) - count(second_at) AS censored
    FROM customers JOIN products USING (product_id)
    GROUP BY 1, 2
)
SELECT *, 1 - product(1 - reordered / at_risk) OVER so_far AS reordered_share
FROM durations
WINDOW so_far AS (PARTITION BY first_product_purchased ORDER BY days_since_first_order)
