SELECT count(*) AS total_subscriptions,
    count(*) FILTER (subscription_status = 'active') AS active_subscriptions,
    count(*) FILTER (subscription_status = 'paused') AS paused_subscriptions,
    count(*) FILTER (subscription_status = 'cancelled') AS cancelled_subscriptions,
    active_subscriptions / greatest(count(*), 1) AS active_subscription_rate,
    count(student_id) AS student_subscriptions,
    count(*) FILTER (invalid_end_date_flag) AS invalid_end_dates,
    avg(duration_days) AS average_valid_duration_days
FROM $gold_subscription_portfolio
