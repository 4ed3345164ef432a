-- Revenue per source, from every order paired with each of its touches.
WITH touched AS (
    SELECT lower(trim(utm_source)) AS source, price_usd, count(*) OVER (PARTITION BY order_id) AS touches,
        row_number() OVER (PARTITION BY order_id ORDER BY s.created_at, s.website_session_id) AS place
    FROM shop_orders o JOIN website_sessions s
        ON s.user_id = o.user_id AND s.created_at BETWEEN o.created_at - INTERVAL 720 HOUR AND o.created_at
)
SELECT source AS utm_source,
    count(*) FILTER (place = 1) AS first_touch_orders,
    ifnull(sum(price_usd) FILTER (place = 1), 0) AS first_touch_revenue_usd,
    count(*) FILTER (place = touches) AS last_touch_orders,
    ifnull(sum(price_usd) FILTER (place = touches), 0) AS last_touch_revenue_usd,
    sum(price_usd / touches) AS linear_revenue_usd
FROM touched
GROUP BY ALL
