-- Refunds more than a cent above their item's price.
SELECT order_item_refund_id, order_item_id, refund_amount_usd, price_usd AS original_price_usd
FROM order_item_refunds JOIN order_items USING (order_item_id)
WHERE refund_amount_usd - price_usd >= 0.02
