-- The funnel step of each pageview that has one.
WITH stepped AS (
    SELECT *, (
        SELECT max(step_number) FROM funnel_steps WHERE lower(trim(pageview_url)) LIKE concat(url_pattern, '%')
    ) AS step
    FROM website_pageviews
)
SELECT website_pageview_id, website_session_id, step AS funnel_step FROM stepped WHERE step NOTNULL
