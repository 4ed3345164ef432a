-- Baskets left without an order, with the user's first order of the following week.
WITH stepped AS (
    SELECT *, (
        SELECT max(step_number) FROM funnel_steps WHERE lower(trim(pageview_url)) LIKE concat(url_pattern, '%')
    ) AS step
    FROM website_pageviews
), baskets AS (
    SELECT website_session_id, user_id, max(step) AS max_funnel_step, max(stepped.created_at) AS abandoned_at
    FROM website_sessions JOIN stepped USING (website_session_id) ANTI JOIN shop_orders USING (website_session_id)
    GROUP BY ALL
    HAVING max_funnel_step >= 3
)
SELECT b.*, first(order_id ORDER BY o.created_at, order_id) AS recovered_order_id,
    first(price_usd ORDER BY o.created_at, order_id) AS recovered_revenue_usd
FROM baskets b LEFT JOIN shop_orders o
    ON o.user_id = b.user_id AND o.created_at > abandoned_at AND o.created_at <= abandoned_at + INTERVAL 168 HOUR
GROUP BY ALL
