-- Every version of each order with its period of validity.
WITH entries AS (
    SELECT DISTINCT *, change_type = 'delete' AS is_delete FROM order_changes
    UNION ALL BY NAME
    SELECT *, false AS is_delete FROM shop_orders
)
SELECT order_id, count(*) FILTER (NOT is_delete) OVER history AS version_number, change_id,
    changed_at AS valid_from, lead(changed_at) OVER history AS valid_to, valid_to IS NULL AS is_current,
    created_at, website_session_id, user_id, primary_product_id, items_purchased, price_usd, cogs_usd
FROM entries
WINDOW history AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY NOT is_delete
