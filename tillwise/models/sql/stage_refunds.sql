-- Refunds, unchanged.
SELECT * FROM order_item_refunds
