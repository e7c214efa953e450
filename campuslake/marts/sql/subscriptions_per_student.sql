SELECT * EXCLUDE (duration), $two_places(duration)::DOUBLE AS average_subscription_duration_days
FROM (
    SELECT student_id, count(*) AS subscription_count,
        count(*) FILTER (subscription_status = 'active') AS active_subscription_count,
        count(*) FILTER (subscription_status = 'cancelled') AS cancelled_subscription_count,
        count(*) FILTER (subscription_status = 'paused') AS paused_subscription_count,
        count(*) FILTER (invalid_end_date_flag) AS invalid_end_date_count,
        count(DISTINCT product_category) AS subscription_product_category_count,
        avg(duration_days) AS duration
    FROM $gold_subscription_portfolio
    WHERE student_id IS NOT NULL
    GROUP BY student_id
)
