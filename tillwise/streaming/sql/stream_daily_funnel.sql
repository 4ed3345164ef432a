-- Each day's sessions that reach each step.
WITH stepped AS (
    SELECT *, (
        SELECT max(step_number) FROM funnel_steps WHERE lower(trim(pageview_url)) LIKE concat(url_pattern, '%')
    ) AS step
    FROM website_pageviews
), depths AS (
    SELECT website_session_id, min(created_at)::DATE AS session_date, max(step) AS depth
    FROM stepped WHERE step NOTNULL GROUP BY ALL
)
SELECT session_date, step_number, count(DISTINCT website_session_id) AS sessions_reaching_step
FROM depths JOIN funnel_steps ON depth >= step_number
GROUP BY ALL
