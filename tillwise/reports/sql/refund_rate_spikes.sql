-- Months with over three standard deviations more refunds than the product's history predicts.
WITH months AS (
    SELECT product_id, date_trunc('month', created_at)::DATE AS sale_month, count(*) AS n,
        count(*) FILTER (order_item_id IN (SELECT order_item_id FROM order_item_refunds)) AS k
    FROM order_items
    GROUP BY ALL
), compared AS (
    SELECT m.*, sum(earlier.n) AS n0, sum(earlier.k) AS k0
    FROM months m JOIN months earlier ON earlier.product_id = m.product_id AND earlier.sale_month < m.sale_month
    GROUP BY ALL
)
SELECT product_id, sale_month, n AS items_sold, k AS items_refunded, k0 / n0 AS prior_refund_rate,
    (k - n * prior_refund_rate) / sqrt(n * prior_refund_rate * (1 - prior_refund_rate)) AS z_score
FROM compared
WHERE k0 BETWEEN 1 AND n0 - 1 AND k * n0 > n * k0 AND (k * n0 - n * k0) * (k * n0 - n * k0) > 9 * n * k0 * (n0 - k0)
