-- Where visitors go from each page, and how soon.
WITH visited AS (
    SELECT *, regexp_extract(lower(trim(pageview_url)), '^[^?#]*') AS page FROM website_pageviews
), steps AS (
    SELECT page, lead(page) OVER trail AS next_page,
        epoch_us(lead(created_at) OVER trail) - epoch_us(created_at) AS stay
    FROM visited
    WINDOW trail AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id)
)
SELECT page, next_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share,
    avg(stay) / 1e6 AS avg_seconds
FROM steps
GROUP BY page, next_page
