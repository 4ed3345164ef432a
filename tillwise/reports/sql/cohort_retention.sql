-- Each monthly cohort of customers through every later month.
WITH dated AS (
    SELECT *, date_trunc('month', min(created_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM shop_orders
), calendar AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, (SELECT max(created_at) FROM dated)) + 1)) AS age
    FROM (SELECT cohort_month, count(DISTINCT user_id) AS size FROM dated GROUP BY ALL)
)
SELECT c.cohort_month, c.age::INTEGER AS months_since, size AS cohort_customers,
    count(DISTINCT user_id) AS active_customers, active_customers / size AS retention,
    ifnull(sum(price_usd), 0) AS revenue_usd,
    sum(sum(price_usd)) OVER (PARTITION BY c.cohort_month ORDER BY c.age) / size
        AS cumulative_revenue_per_customer_usd
FROM calendar c LEFT JOIN dated d
    ON d.cohort_month = c.cohort_month AND date_diff('month', d.cohort_month, created_at) = c.age
GROUP BY c.cohort_month, c.age, size
