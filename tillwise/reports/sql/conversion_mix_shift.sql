-- Each month's change in conversion, split into source mix and rates within sources.
WITH outcomes AS (
    SELECT website_session_id, date_trunc('month', s.created_at)::DATE AS session_month, s.user_id, is_repeat_session,
        lower(trim(utm_source)) AS utm_source, lower(trim(utm_campaign)) AS utm_campaign,
        lower(trim(device_type)) AS device_type, sign(count(order_id)) AS converted,
        ifnull(sum(price_usd), 0) AS revenue
    FROM website_sessions s LEFT JOIN shop_orders USING (website_session_id)
    GROUP BY ALL
), shares AS (
    SELECT session_month, utm_source, count(*) / sum(count(*)) OVER (PARTITION BY session_month) AS w,
        avg(converted) AS r
    FROM outcomes
    GROUP BY session_month, utm_source
), paired AS (
    SELECT ifnull(a.session_month, (b.session_month + INTERVAL 1 MONTH)::DATE) AS session_month,
        ifnull(a.w, 0) AS w, ifnull(b.w, 0) AS w0, ifnull(a.r, b.r) AS r, ifnull(b.r, a.r) AS r0
    FROM shares a FULL JOIN shares b
        ON a.session_month = b.session_month + INTERVAL 1 MONTH AND a.utm_source IS NOT DISTINCT FROM b.utm_source
)
SELECT session_month, sum(w * r) AS conversion_rate, sum(w0 * r0) AS prior_conversion_rate,
    sum((w - w0) * r0) AS mix_effect, sum(w * (r - r0)) AS rate_effect
FROM paired
GROUP BY ALL
HAVING sum(w) > 0 AND sum(w0) > 0
