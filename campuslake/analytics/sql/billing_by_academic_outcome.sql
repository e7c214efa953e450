SELECT CASE
        WHEN NOT has_academic_activity THEN 'no_enrollments'
        WHEN courses_failed > 0 THEN 'failed'
        WHEN courses_dropped > 0 THEN 'dropped'
        ELSE 'good_standing'
    END AS academic_outcome,
    count(*) AS students,
    sum(s.invoice_count)::BIGINT AS invoice_count,
    sum(paid_invoice_count)::BIGINT AS paid_invoices,
    sum(pending_invoice_count)::BIGINT AS pending_invoices,
    sum(overdue_invoice_count)::BIGINT AS overdue_invoices,
    count(*) FILTER (overdue_invoice_count > 0) AS students_with_overdue_invoices,
    overdue_invoices / greatest(sum(s.invoice_count), 1) AS overdue_invoice_rate
FROM $gold_student_360 s
GROUP BY academic_outcome
