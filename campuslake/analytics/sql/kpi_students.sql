SELECT count(*) AS total_students,
    count(*) FILTER (courses_enrolled > 0) AS students_with_academic_activity,
    count(*) FILTER (invoice_count > 0) AS students_with_billing_activity,
    count(*) FILTER (subscription_count > 0) AS students_with_subscription_history,
    count(*) FILTER (active_subscription_count > 0) AS students_with_active_subscription,
    count(*) FILTER (outstanding_invoice_count > 0) AS students_with_outstanding_invoices,
    count(*) FILTER (overdue_invoice_count > 0) AS students_with_overdue_invoices,
    students_with_active_subscription / greatest(count(*), 1) AS student_active_subscription_rate
FROM $gold_student_360
