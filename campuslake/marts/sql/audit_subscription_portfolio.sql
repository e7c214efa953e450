SELECT count(*) AS actual_rows,
    (SELECT count(*) FROM subscriptions) AS expected_rows,
    count(*) - count(subscription_id) AS null_subscription_ids,
    count(*) - count(DISTINCT [subscription_id]) AS duplicated_subscription_ids,
    count(*) - count(customer_segment) AS missing_customers,
    count(*) - count(sku) AS missing_products,
    count(*) - count(subscription_status) AS missing_statuses,
    count(*) - count(start_date) AS missing_start_dates,
    count(*) FILTER (product_monthly_price < 0) AS negative_monthly_prices,
    count(*) FILTER (duration_days < 0) AS negative_durations,
    count(end_date) FILTER (invalid_end_date_flag) AS invalid_dates_still_present,
    count(*) FILTER (NOT invalid_end_date_flag AND start_date > end_date) AS invalid_valid_date_orders,
    count(*) FILTER (is_active != ((subscription_status = 'active') IS TRUE)) AS invalid_active_flags,
    count(*) FILTER (is_student_customer = (student_id IS NULL)) AS invalid_student_flags,
    count(*) FILTER (subscription_status = 'active') AS active_subscriptions,
    count(*) FILTER (subscription_status = 'paused') AS paused_subscriptions,
    count(*) FILTER (subscription_status = 'cancelled') AS cancelled_subscriptions,
    count(student_id) AS student_subscriptions,
    count(*) - count(student_id) AS non_student_subscriptions,
    count(*) FILTER (invalid_end_date_flag) AS invalid_end_dates,
    count(*) - count(end_date) AS subscriptions_without_end_date,
    count(*) FILTER (product_active IS FALSE) AS inactive_product_subscriptions,
    count(DISTINCT product_category) AS product_category_count,
    (SELECT $two_places(days)::DOUBLE FROM (SELECT avg(duration_days) AS days FROM $gold_subscription_portfolio))
        AS average_duration_days,
    actual_rows = (SELECT count(*) FROM subscriptions) AND 0 = greatest(
        null_subscription_ids, duplicated_subscription_ids, missing_customers, missing_products,
        missing_statuses, missing_start_dates, negative_monthly_prices, negative_durations,
        invalid_dates_still_present, invalid_valid_date_orders, invalid_active_flags, invalid_student_flags
    ) AS is_valid
FROM $gold_subscription_portfolio
