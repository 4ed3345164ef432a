-- Pageviews with normalized URLs.
SELECT * REPLACE (lower(trim(pageview_url)) AS pageview_url) FROM website_pageviews
