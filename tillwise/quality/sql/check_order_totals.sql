-- Orders more than a cent away from the sum of their items.
SELECT order_id, price_usd AS order_total, items_total, price_usd - items_total AS diff
FROM shop_orders o,
    LATERAL (SELECT sum(item.price_usd) AS items_total FROM order_items item WHERE item.order_id = o.order_id)
WHERE diff NOT BETWEEN -0.01 AND 0.01
