-- Each landing page against the other pages that got the same kind of traffic.
WITH outcomes AS (
    SELECT website_session_id, date_trunc('month', s.created_at)::DATE AS session_month, s.user_id, is_repeat_session,
        lower(trim(utm_source)) AS utm_source, lower(trim(utm_campaign)) AS utm_campaign,
        lower(trim(device_type)) AS device_type, sign(count(order_id)) AS converted,
        ifnull(sum(price_usd), 0) AS revenue
    FROM website_sessions s LEFT JOIN shop_orders USING (website_session_id)
    GROUP BY ALL
), visited AS (
    SELECT *, regexp_extract(lower(trim(pageview_url)), '^[^?#]*') AS page FROM website_pageviews
), landings AS (
    SELECT website_session_id, first(page ORDER BY created_at, website_pageview_id) AS landing_page, count(*) AS views
    FROM visited
    GROUP BY ALL
), cells AS (
    SELECT dense_rank() OVER (ORDER BY session_month, utm_source, utm_campaign, device_type) AS stratum,
        landing_page, count(*) AS n, sum(converted) AS k
    FROM outcomes JOIN landings USING (website_session_id)
    GROUP BY session_month, utm_source, utm_campaign, device_type, landing_page
), compared AS (
    SELECT own.*, sum(peer.k) / sum(peer.n) AS peer_rate
    FROM cells own JOIN cells peer ON peer.stratum = own.stratum AND peer.landing_page <> own.landing_page
    GROUP BY ALL
)
SELECT landing_page, sum(n)::BIGINT AS sessions, sum(k)::BIGINT AS converted_sessions,
    sum(n * peer_rate) AS expected_conversions, converted_sessions / nullif(expected_conversions, 0) AS lift
FROM compared
GROUP BY landing_page
