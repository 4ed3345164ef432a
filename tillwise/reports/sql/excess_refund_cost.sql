-- The yearly cost of refunds beyond the mean rate, over three years of sales.
WITH sold AS (
    SELECT product_id, trim(product_name) AS product_name, count(*) AS items_sold,
        count(order_item_refund_id) AS items_refunded,
        (20000 * items_refunded + items_sold) // (2 * items_sold) AS basis_points,
        ifnull(sum(refund_amount_usd), 0) AS refunded, sum(price_usd - cogs_usd) AS margin
    FROM products JOIN order_items USING (product_id) LEFT JOIN order_item_refunds USING (order_item_id)
    GROUP BY 1, 2
), compared AS (
    SELECT *, basis_points * n - all_points AS gap, sign(gap) * ((2 * abs(gap) + n) // (2 * n)) / 100 AS above
    FROM (SELECT *, (SELECT count(*) FROM sold) AS n, (SELECT sum(basis_points) FROM sold) AS all_points FROM sold)
)
SELECT product_id, product_name, items_sold, above AS pct_points_above_avg,
    items_sold * above / 100 AS excess_refunds, refunded / items_refunded AS avg_refund_usd,
    excess_refunds * avg_refund_usd / 3 AS yearly_cost_usd
FROM compared
WHERE above > 0
