-- The 100 three-page routes that most sessions took.
WITH visited AS (
    SELECT *, regexp_extract(lower(trim(pageview_url)), '^[^?#]*') AS page FROM website_pageviews
), arrivals AS (
    SELECT * FROM visited
    QUALIFY page IS DISTINCT FROM
        lag(page) OVER (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id)
), routes AS (
    SELECT DISTINCT website_session_id, page AS page_1, lead(page) OVER trail AS page_2,
        lead(page, 2) OVER trail AS page_3
    FROM arrivals
    WINDOW trail AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id)
), counted AS (
    SELECT page_1, page_2, page_3, count(*) AS sessions,
        count(*) FILTER (website_session_id IN (SELECT website_session_id FROM shop_orders)) AS converted_sessions
    FROM routes
    WHERE page_3 NOTNULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY sessions DESC, page_1, page_2, page_3) AS route_rank, *
FROM counted
QUALIFY route_rank <= 100
