-- Each product's monthly margin after refunds.
WITH refunded AS (
    SELECT order_item_id, sum(refund_amount_usd) AS paid, min(created_at)::DATE AS first_paid_on
    FROM order_item_refunds
    GROUP BY ALL
)
SELECT product_id, date_trunc('month', i.created_at)::DATE AS sale_month, trim(product_name) AS product_name,
    count(*) AS items_sold, count(paid) AS items_refunded, sum(price_usd) AS revenue_usd,
    sum(price_usd - cogs_usd) AS margin_usd, ifnull(sum(paid), 0) AS refunded_usd,
    margin_usd - refunded_usd AS net_margin_usd, avg(first_paid_on - i.created_at::DATE) AS avg_days_to_refund
FROM order_items i LEFT JOIN refunded USING (order_item_id) LEFT JOIN products USING (product_id)
GROUP BY 1, 2, 3
