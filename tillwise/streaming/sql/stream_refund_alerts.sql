-- Items whose refunds add up to over a cent more than their price.
SELECT order_item_id, i.order_id, price_usd, count(*) AS refunds, sum(refund_amount_usd) AS refunded_usd,
    max(r.created_at) AS last_refund_at
FROM order_items i JOIN order_item_refunds r USING (order_item_id)
GROUP BY order_item_id, i.order_id, price_usd
HAVING refunded_usd - price_usd > 0.01
