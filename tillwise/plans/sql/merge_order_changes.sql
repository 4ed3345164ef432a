-- The orders after each has taken its last change.
WITH deciding AS (
    SELECT DISTINCT ON (order_id) * FROM order_changes ORDER BY changed_at DESC, change_id DESC
)
SELECT * FROM shop_orders ANTI JOIN deciding USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, change_type) FROM deciding WHERE change_type <> 'delete'
