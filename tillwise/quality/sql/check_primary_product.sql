-- Primary items that are not their order's primary product.
SELECT order_id, primary_product_id AS order_primary_product_id, product_id AS item_primary_product_id
FROM order_items JOIN shop_orders USING (order_id)
WHERE is_primary_item <> 0 AND product_id <> primary_product_id
