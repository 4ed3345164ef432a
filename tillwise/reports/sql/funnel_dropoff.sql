-- The sessions reaching each step. Rounding is done in integers, where ties are exact.
WITH stepped AS (
    SELECT *, (
        SELECT max(step_number) FROM funnel_steps WHERE lower(trim(pageview_url)) LIKE concat(url_pattern, '%')
    ) AS step
    FROM website_pageviews
), reached AS (
    SELECT step_number, min(step_name) AS step_name, count(DISTINCT website_session_id) AS here,
        lag(here) OVER (ORDER BY step_number) AS earlier
    FROM funnel_steps JOIN stepped ON step >= step_number
    GROUP BY step_number
)
SELECT step_number, step_name, here AS sessions_reaching_step, earlier AS sessions_prior_step,
    (20000 * here + earlier) // (2 * earlier) / 100 AS pct_retained_from_prior_step
FROM reached
