-- Each channel's monthly margin beside its spend.
WITH earned AS (
    SELECT date_trunc('month', s.created_at)::DATE AS month,
        lower(trim(utm_source)) AS source, lower(trim(utm_campaign)) AS campaign,
        count(DISTINCT website_session_id) AS visits, count(order_id) AS sales,
        sum(price_usd) AS revenue, sum(price_usd - cogs_usd) AS margin
    FROM website_sessions s LEFT JOIN shop_orders USING (website_session_id)
    WHERE utm_source IS NOT NULL
    GROUP BY ALL
), paid AS (
    SELECT date_trunc('month', spend_date)::DATE AS month,
        lower(trim(utm_source)) AS source, lower(trim(utm_campaign)) AS campaign, sum(amount_usd) AS spent
    FROM marketing_spend
    GROUP BY ALL
)
SELECT coalesce(e.month, p.month) AS report_month,
    coalesce(e.source, p.source) AS utm_source, coalesce(e.campaign, p.campaign) AS utm_campaign,
    ifnull(visits, 0) AS sessions, ifnull(sales, 0) AS orders, ifnull(revenue, 0) AS revenue_usd,
    ifnull(margin, 0) AS margin_usd, ifnull(spent, 0) AS spend_usd, margin_usd - spend_usd AS profit_usd,
    if(spent > 0, revenue_usd / spent, NULL) AS revenue_per_dollar, if(spent > 0, profit_usd / spent, NULL) AS roi
FROM earned e
FULL JOIN paid p ON e.month = p.month AND e.source = p.source AND e.campaign IS NOT DISTINCT FROM p.campaign
