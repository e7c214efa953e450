SELECT *,
    actual_rows = expected_rows AND academic_enrollment_total = expected_enrollments
    AND student_invoice_total = expected_student_invoices
    AND student_subscription_total = expected_student_subscriptions
    AND 0 = greatest(
        null_student_ids, duplicated_student_ids, missing_customers, duplicated_customer_ids,
        negative_metric_rows, invalid_enrollment_status_totals, invalid_average_grades,
        invalid_academic_flags, invalid_billing_flags, invalid_subscription_history_flags,
        invalid_active_subscription_flags, invalid_outstanding_invoice_flags, invalid_overdue_invoice_flags
    ) AS is_valid
FROM (
    SELECT count(*) AS actual_rows,
        (SELECT count(*) FROM students) AS expected_rows,
        count(*) - count(student_id) AS null_student_ids,
        count(*) - count(DISTINCT [student_id]) AS duplicated_student_ids,
        count(*) - count(customer_id) AS missing_customers,
        count(*) - count(DISTINCT [customer_id]) AS duplicated_customer_ids,
        count(*) FILTER (least(total_credits_enrolled, total_credits_completed) < 0) AS negative_metric_rows,
        count(*) FILTER (
            courses_enrolled != courses_completed + courses_active + courses_failed + courses_dropped
        ) AS invalid_enrollment_status_totals,
        count(*) FILTER (average_normalized_grade NOT BETWEEN 0 AND 100) AS invalid_average_grades,
        count(*) FILTER (has_academic_activity != (courses_enrolled > 0)) AS invalid_academic_flags,
        count(*) FILTER (has_billing_activity != (invoice_count > 0)) AS invalid_billing_flags,
        count(*) FILTER (has_subscription_history != (subscription_count > 0))
            AS invalid_subscription_history_flags,
        count(*) FILTER (has_active_subscription != (active_subscription_count > 0))
            AS invalid_active_subscription_flags,
        count(*) FILTER (has_outstanding_invoices != (outstanding_invoice_count > 0))
            AS invalid_outstanding_invoice_flags,
        count(*) FILTER (has_overdue_invoices != (overdue_invoice_count > 0))
            AS invalid_overdue_invoice_flags,
        coalesce(sum(courses_enrolled), 0)::BIGINT AS academic_enrollment_total,
        (SELECT count(*) FROM enrollments) AS expected_enrollments,
        coalesce(sum(invoice_count), 0)::BIGINT AS student_invoice_total,
        (SELECT count(external_ref) FROM invoices JOIN customers USING (customer_id))
            AS expected_student_invoices,
        coalesce(sum(subscription_count), 0)::BIGINT AS student_subscription_total,
        (SELECT count(external_ref) FROM subscriptions JOIN customers USING (customer_id))
            AS expected_student_subscriptions,
        count(*) FILTER (courses_enrolled = 0) AS students_without_academic_activity,
        count(*) FILTER (invoice_count = 0) AS students_without_billing_activity,
        count(*) FILTER (subscription_count = 0) AS students_without_subscription_history,
        count(*) FILTER (active_subscription_count > 0) AS students_with_active_subscription,
        count(*) FILTER (outstanding_invoice_count > 0) AS students_with_outstanding_invoices,
        count(*) FILTER (overdue_invoice_count > 0) AS students_with_overdue_invoices
    FROM $gold_student_360
)
