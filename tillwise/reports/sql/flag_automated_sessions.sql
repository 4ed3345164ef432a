-- Sessions with 20 views within a minute, or lasting over a day.
WITH timed AS (
    SELECT website_session_id, epoch_us(created_at) AS micros,
        count(*) OVER (PARTITION BY website_session_id ORDER BY micros RANGE 59999999 PRECEDING) AS recent
    FROM website_pageviews
)
SELECT website_session_id, count(*) AS pageviews, (max(micros) - min(micros)) / 1e6 AS span_seconds,
    max(recent) AS peak_views_per_minute, max(recent) >= 20 AS is_burst, span_seconds > 86400 AS is_endless
FROM timed
GROUP BY website_session_id
HAVING is_burst OR is_endless
