-- The customers that each month's spend on a channel won, and when their margin had repaid it.
WITH customers AS (
    SELECT f.user_id,
        (date_trunc('month', f.created_at)::DATE, lower(trim(utm_source)), lower(trim(utm_campaign))) AS cohort
    FROM (SELECT DISTINCT ON (user_id) * FROM shop_orders ORDER BY created_at, order_id) f
    JOIN website_sessions USING (website_session_id)
), earnings AS (
    SELECT cohort, date_trunc('month', created_at)::DATE AS month, sum(price_usd - cogs_usd) AS margin,
        sum(margin) OVER (PARTITION BY cohort ORDER BY month) AS so_far
    FROM customers JOIN shop_orders USING (user_id)
    GROUP BY cohort, month
), paid AS (
    SELECT date_trunc('month', spend_date)::DATE AS cohort_month,
        lower(trim(utm_source)) AS source, lower(trim(utm_campaign)) AS campaign, sum(amount_usd) AS spend_usd
    FROM marketing_spend
    GROUP BY ALL
)
SELECT cohort_month, source AS utm_source, campaign AS utm_campaign, spend_usd,
    ifnull(won, 0) AS new_customers, spend_usd / won AS cost_per_customer_usd,
    ifnull(sum(margin), 0) AS lifetime_margin_usd,
    min(datediff('month', cohort_month, month)) FILTER (so_far >= spend_usd) AS payback_months
FROM (SELECT *, (cohort_month, source, campaign) AS cohort FROM paid WHERE spend_usd > 0)
LEFT JOIN (SELECT cohort, count(*) AS won FROM customers GROUP BY cohort) USING (cohort)
LEFT JOIN earnings USING (cohort)
GROUP BY cohort_month, source, campaign, spend_usd, won
