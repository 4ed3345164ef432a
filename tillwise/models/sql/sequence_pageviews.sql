-- Each pageview's place in its session.
SELECT website_pageview_id, website_session_id, created_at, url AS pageview_url,
    count(*) OVER so_far AS pageview_number,
    count(*) OVER whole_session AS session_pageview_count,
    lead(url) OVER so_far AS next_pageview_url,
    lag(url) OVER so_far IS NULL AS is_landing_page,
    lead(url) OVER so_far IS NULL AS is_exit_page
FROM (SELECT *, lower(trim(pageview_url)) AS url FROM website_pageviews)
WINDOW whole_session AS (PARTITION BY website_session_id),
    so_far AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id)
