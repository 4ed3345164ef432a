-- Products that share an order, with attach rate and lift.
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM order_items)
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together,
    count(*) / a.baskets AS attach_rate,
    attach_rate * (SELECT count(DISTINCT order_id) FROM order_items) / b.baskets AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
