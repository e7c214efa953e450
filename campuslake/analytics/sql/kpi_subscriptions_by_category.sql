SELECT category AS product_category, count(*) AS subscription_count,
    count(*) FILTER (status = 'active') AS active_subscriptions,
    active_subscriptions / count(*) AS active_rate
FROM subscriptions JOIN products USING (product_id)
WHERE category IS NOT NULL
GROUP BY category
