-- Monthly orders and revenue before and after the changes, where they differ.
WITH deciding AS (
    SELECT DISTINCT ON (order_id) * FROM order_changes ORDER BY changed_at DESC, change_id DESC
), both_states AS (
    SELECT created_at, price_usd AS before, NULL AS after FROM shop_orders
    UNION ALL SELECT created_at, NULL, price_usd FROM shop_orders ANTI JOIN deciding USING (order_id)
    UNION ALL SELECT created_at, NULL, price_usd FROM deciding WHERE change_type <> 'delete'
)
SELECT date_trunc('month', created_at)::DATE AS order_month,
    count(before) AS reported_orders, count(*) - count(before) AS restated_orders,
    ifnull(sum(before), 0) AS reported_revenue_usd, ifnull(sum(after), 0) AS restated_revenue_usd,
    restated_revenue_usd - reported_revenue_usd AS difference_usd
FROM both_states
GROUP BY order_month
HAVING difference_usd <> 0 OR reported_orders <> restated_orders
