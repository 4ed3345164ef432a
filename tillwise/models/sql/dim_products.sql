-- The product dimension.
SELECT product_id, trim(product_name) AS product_name, created_at AS product_created_at FROM products
