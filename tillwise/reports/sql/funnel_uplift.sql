-- What raising the leakiest step's retention to 45% would bring.
WITH stepped AS (
    SELECT *, (
        SELECT max(step_number) FROM funnel_steps WHERE lower(trim(pageview_url)) LIKE concat(url_pattern, '%')
    ) AS step
    FROM website_pageviews
), reached AS (
    SELECT step_number, min(step_name) AS step_name, count(DISTINCT website_session_id) AS here,
        lag(here) OVER (ORDER BY step_number) AS earlier
    FROM funnel_steps JOIN stepped ON step >= step_number
    GROUP BY step_number
)
SELECT step_number, earlier AS sessions_prior_step, here AS sessions_reaching_step,
    (20000 * here + earlier) // (2 * earlier) / 100 AS pct_retained,
    greatest(0, 0.45 * earlier - here) * finishing / here AS extra_orders,
    avg_order_value_usd, extra_orders * avg_order_value_usd / 3 AS yearly_revenue_usd
FROM (
    SELECT *, min(here) OVER () AS finishing, (SELECT avg(price_usd) FROM shop_orders) AS avg_order_value_usd
    FROM reached
)
WHERE earlier NOTNULL
QUALIFY row_number() OVER (ORDER BY pct_retained, step_number) = 1
