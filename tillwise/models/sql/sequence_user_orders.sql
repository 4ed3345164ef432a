-- Each order's place among its buyer's orders, found by comparing it with all of them.
SELECT o.order_id, o.user_id, o.created_at AS ordered_at, o.primary_product_id, o.price_usd, o.cogs_usd,
    count(*) FILTER ((peer.created_at, peer.order_id) <= (o.created_at, o.order_id)) AS user_order_sequence,
    min(peer.created_at) FILTER ((peer.created_at, peer.order_id) > (o.created_at, o.order_id)) AS next_order_at
FROM shop_orders o JOIN shop_orders peer USING (user_id)
GROUP BY ALL
