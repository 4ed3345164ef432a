-- The refund fact.
SELECT * RENAME (created_at AS refunded_at) FROM order_item_refunds
