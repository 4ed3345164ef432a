-- Each product's runs of selling days at one list price.
WITH days AS (
    SELECT product_id, created_at::DATE AS day, max(price_usd) AS price, count(*) AS sold, sum(price_usd) AS revenue
    FROM order_items
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
        - row_number() OVER (PARTITION BY product_id, price ORDER BY day) AS run
    FROM days
)
SELECT product_id, min(day) AS first_date, max(day) AS last_date, price AS list_price_usd,
    sum(sold)::BIGINT AS items_sold, sum(revenue) AS revenue_usd,
    items_sold / (last_date - first_date + 1) AS items_per_day
FROM runs
GROUP BY product_id, price, run
