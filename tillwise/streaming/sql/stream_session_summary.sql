-- Each session's first and last view and its number of views.
SELECT website_session_id, min(created_at) AS first_view_at, max(created_at) AS last_view_at,
    lower(trim(first(pageview_url ORDER BY created_at, website_pageview_id))) AS landing_page,
    lower(trim(last(pageview_url ORDER BY created_at, website_pageview_id))) AS exit_page,
    count(*) AS pageview_count
FROM website_pageviews
GROUP BY ALL
