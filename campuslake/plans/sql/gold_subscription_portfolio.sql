SELECT s.subscription_id, s.customer_id,
    c.external_ref AS student_id, c.external_ref IS NOT NULL AS is_student_customer,
    c.segment AS customer_segment, c.country AS customer_country, c.created_at AS customer_created_at,
    s.product_id, p.sku, p.name AS product_name, p.category AS product_category,
    $two_places(p.monthly_price)::DECIMAL(18, 2) AS product_monthly_price, p.active AS product_active,
    s.status AS subscription_status, s.start_date, s.end_date,
    floor((epoch(s.end_date) - epoch(s.start_date)) / 86400)::BIGINT AS duration_days,
    (s.status = 'active') IS TRUE AS is_active,
    NOT s.end_date_quality_valid AS invalid_end_date_flag
FROM $silver_subscriptions s
LEFT JOIN products p ON p.product_id = s.product_id
LEFT JOIN $silver_customers c ON c.customer_id = s.customer_id
