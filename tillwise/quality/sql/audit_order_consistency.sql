-- Each order with each kind of fault that it has.
WITH refunded AS (
    SELECT i.*, refund_amount_usd, r.created_at AS refunded_at, r.order_id AS named_order
    FROM order_items i JOIN order_item_refunds r USING (order_item_id)
    WHERE i.order_id IN (SELECT order_id FROM shop_orders)
)
SELECT order_id, 'no_items' AS problem FROM shop_orders ANTI JOIN order_items USING (order_id)
UNION
SELECT order_id, 'no_primary_item' FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM order_items WHERE is_primary_item <> 0)
UNION
SELECT order_id, 'item_count' FROM shop_orders o
WHERE items_purchased <> (SELECT count(*) FROM order_items i WHERE i.order_id = o.order_id)
UNION
SELECT order_id, 'over_refunded' FROM refunded
GROUP BY order_id, order_item_id, price_usd HAVING sum(refund_amount_usd) > price_usd + 0.01
UNION
SELECT order_id, 'refund_before_sale' FROM refunded WHERE refunded_at < created_at
UNION
SELECT order_id, 'refund_other_order' FROM refunded WHERE named_order <> order_id
