-- The deepest funnel step of each session.
WITH stepped AS (
    SELECT *, (
        SELECT max(step_number) FROM funnel_steps WHERE lower(trim(pageview_url)) LIKE concat(url_pattern, '%')
    ) AS step
    FROM website_pageviews
)
SELECT website_session_id, max(step) AS max_funnel_step FROM stepped WHERE step NOTNULL GROUP BY ALL
