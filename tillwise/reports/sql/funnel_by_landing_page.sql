-- The sessions of each landing page that reach each step.
WITH stepped AS (
    SELECT *, (
        SELECT max(step_number) FROM funnel_steps WHERE lower(trim(pageview_url)) LIKE concat(url_pattern, '%')
    ) AS step
    FROM website_pageviews
), depths AS (
    SELECT website_session_id, max(step) AS depth,
        first(regexp_extract(lower(trim(pageview_url)), '^[^?#]*') ORDER BY created_at, website_pageview_id)
            AS landing_page
    FROM stepped
    GROUP BY ALL
), reached AS (
    SELECT landing_page, step_number, count(DISTINCT website_session_id) AS here,
        lag(here) OVER (PARTITION BY landing_page ORDER BY step_number) AS earlier
    FROM depths JOIN funnel_steps ON depth >= step_number
    GROUP BY landing_page, step_number
)
SELECT landing_page, step_number, here AS sessions_reaching_step, earlier AS sessions_prior_step,
    (20000 * here + earlier) // (2 * earlier) / 100 AS pct_retained_from_prior_step
FROM reached
