-- Each channel's conversion rank beside that of the month before.
WITH counted AS (
    SELECT make_date(year(s.created_at), month(s.created_at), 1) AS session_month,
        lower(trim(utm_source)) AS utm_source, lower(trim(utm_campaign)) AS utm_campaign,
        count(*) AS sessions, count(order_id) AS orders, sum(price_usd) AS revenue_usd
    FROM website_sessions s LEFT JOIN shop_orders USING (website_session_id)
    WHERE s.utm_source NOTNULL
    GROUP BY ALL
), rated AS (
    SELECT *, (20000 * orders + sessions) // (2 * sessions) / 100 AS conversion_rate_pct,
        sign(revenue_usd) * ((200 * abs(revenue_usd) + sessions)::HUGEINT // (2 * sessions) / 100)
            AS revenue_per_session_usd
    FROM counted
), ranked AS (
    SELECT own.*, 1 + count(*) FILTER (rival.conversion_rate_pct > own.conversion_rate_pct) AS conversion_rank_in_month,
        1 + count(*) FILTER (rival.sessions > own.sessions) AS volume_rank_in_month
    FROM rated own JOIN rated rival USING (session_month)
    GROUP BY ALL
)
SELECT r.* EXCLUDE (orders, revenue_usd, revenue_per_session_usd, volume_rank_in_month),
    p.conversion_rank_in_month AS prior_month_rank, prior_month_rank - r.conversion_rank_in_month AS places_gained
FROM ranked r LEFT JOIN ranked p
    ON p.session_month + INTERVAL 1 MONTH = r.session_month
    AND p.utm_source = r.utm_source AND p.utm_campaign IS NOT DISTINCT FROM r.utm_campaign
