-- Sessions split into visits at pauses of over 30 minutes.
WITH paused AS (
    SELECT *, created_at > INTERVAL 30 MINUTE
        + lag(created_at) OVER (PARTITION BY website_session_id ORDER BY created_at) AS follows_pause
    FROM website_pageviews
)
SELECT website_session_id, min(created_at) AS visit_start, max(created_at) AS visit_end, count(*) AS pageviews
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY website_session_id ORDER BY created_at) AS visit
    FROM paused)
GROUP BY website_session_id, visit
