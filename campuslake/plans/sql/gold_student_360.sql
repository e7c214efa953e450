WITH academic AS (
    SELECT s.student_id,
        count(enrollment_id) AS courses_enrolled,
        count(*) FILTER (enrollment_status = 'completed') AS courses_completed,
        count(*) FILTER (enrollment_status = 'active') AS courses_active,
        count(*) FILTER (enrollment_status = 'failed') AS courses_failed,
        count(*) FILTER (enrollment_status = 'dropped') AS courses_dropped,
        coalesce(sum(credits), 0)::BIGINT AS total_credits_enrolled,
        coalesce(sum(credits) FILTER (enrollment_status = 'completed'), 0)::BIGINT AS total_credits_completed,
        coalesce(sum(assessment_count), 0)::BIGINT AS assessment_count,
        count(*) FILTER (has_grades) AS enrollments_with_grades,
        count(*) FILTER (has_invalid_weight_sum) AS enrollments_with_invalid_weight_sum,
        avg(normalized_grade) AS grade
    FROM students s LEFT JOIN $gold_academic_performance USING (student_id)
    GROUP BY s.student_id
), billing AS (
    SELECT s.student_id,
        count(invoice_id) AS invoice_count,
        count(*) FILTER (invoice_status = 'paid') AS paid_invoice_count,
        count(*) FILTER (invoice_status = 'pending') AS pending_invoice_count,
        count(*) FILTER (invoice_status = 'overdue') AS overdue_invoice_count,
        count(*) FILTER (is_outstanding) AS outstanding_invoice_count,
        count(*) FILTER (is_overpaid) AS overpaid_invoice_count,
        count(*) FILTER (NOT has_invoice_items) AS invoices_without_items,
        count(*) FILTER (NOT has_payments) AS invoices_without_payments,
        count(*) FILTER (has_invoice_items AND NOT invoice_items_match_header) AS invoice_item_mismatch_count,
        count(*) FILTER (NOT payment_status_matches_balance) AS payment_status_mismatch_count,
        count(DISTINCT currency) AS invoice_currency_count
    FROM students s LEFT JOIN $gold_invoice_financial USING (student_id)
    GROUP BY s.student_id
), portfolio AS (
    SELECT s.student_id,
        count(subscription_id) AS subscription_count,
        count(*) FILTER (subscription_status = 'active') AS active_subscription_count,
        count(*) FILTER (subscription_status = 'paused') AS paused_subscription_count,
        count(*) FILTER (subscription_status = 'cancelled') AS cancelled_subscription_count,
        count(*) FILTER (invalid_end_date_flag) AS invalid_end_date_count,
        count(DISTINCT product_category) AS subscription_product_category_count,
        avg(duration_days) AS duration
    FROM students s LEFT JOIN $gold_subscription_portfolio USING (student_id)
    GROUP BY s.student_id
), first_customers AS (
    SELECT * FROM $silver_customers
    QUALIFY row_number() OVER (PARTITION BY external_ref ORDER BY customer_id) = 1
)
SELECT s.student_id, c.customer_id,
    s.first_name AS student_first_name, s.last_name AS student_last_name, s.email AS student_email,
    s.birth_date, s.enrolled_at AS student_enrolled_at, s.country AS student_country,
    c.first_name AS customer_first_name, c.last_name AS customer_last_name, c.email AS customer_email,
    c.country AS customer_country, c.created_at AS customer_created_at, c.segment AS customer_segment,
    a.* EXCLUDE (student_id, grade),
    $two_places(a.grade)::DOUBLE AS average_normalized_grade,
    courses_enrolled > 0 AS has_academic_activity,
    b.* EXCLUDE (student_id),
    invoice_count > 0 AS has_billing_activity,
    outstanding_invoice_count > 0 AS has_outstanding_invoices,
    overdue_invoice_count > 0 AS has_overdue_invoices,
    p.* EXCLUDE (student_id, duration),
    $two_places(p.duration)::DOUBLE AS average_subscription_duration_days,
    subscription_count > 0 AS has_subscription_history,
    active_subscription_count > 0 AS has_active_subscription
FROM $silver_students s
LEFT JOIN first_customers c ON c.external_ref = s.student_id
JOIN academic a ON a.student_id IS NOT DISTINCT FROM s.student_id
JOIN billing b ON b.student_id IS NOT DISTINCT FROM s.student_id
JOIN portfolio p ON p.student_id IS NOT DISTINCT FROM s.student_id
