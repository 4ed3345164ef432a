-- Orders, unchanged.
SELECT * FROM shop_orders
