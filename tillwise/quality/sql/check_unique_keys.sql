-- Repeated keys. The sources enforce theirs, so only a session with several orders can repeat.
SELECT 'fct_sessions' AS relation, 'website_session_id' AS column_name,
    website_session_id AS key_value, count(*) AS occurrences
FROM shop_orders SEMI JOIN website_sessions USING (website_session_id)
GROUP BY website_session_id
HAVING occurrences > 1
