-- Order ids with several primary items.
SELECT order_id, count(*) FILTER (is_primary_item <> 0) AS primary_item_count
FROM order_items
GROUP BY ALL
HAVING primary_item_count > 1
