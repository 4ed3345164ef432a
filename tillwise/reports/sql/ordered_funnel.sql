-- The sessions that pass the steps in order, followed one step at a time.
WITH RECURSIVE stepped AS (
    SELECT *, (
        SELECT max(step_number) FROM funnel_steps WHERE lower(trim(pageview_url)) LIKE concat(url_pattern, '%')
    ) AS step
    FROM website_pageviews
), places AS (
    SELECT DISTINCT step_number, dense_rank() OVER (ORDER BY step_number) AS place FROM funnel_steps
), placed AS (
    SELECT *, {'at': created_at, 'id': website_pageview_id} AS moment FROM stepped JOIN places ON step = step_number
), passes (session_id, place, moment, waited) AS (
    SELECT website_session_id, place, min(moment), NULL::BIGINT FROM placed WHERE place = 1 GROUP BY 1, 2
    UNION ALL
    SELECT session_id, v.place, min(v.moment), min(epoch_us(created_at) - epoch_us(p.moment['at']))
    FROM passes p JOIN placed v ON website_session_id = session_id AND v.place = p.place + 1 AND v.moment > p.moment
    GROUP BY 1, 2
)
SELECT step_number, count(session_id) AS sessions_passing, avg(waited) / 1e6 AS avg_seconds_from_prior_step
FROM places LEFT JOIN passes USING (place)
GROUP BY ALL
