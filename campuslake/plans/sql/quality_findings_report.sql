SELECT report_name, row_count, coalesce(findings, 0)::BIGINT AS finding_count
FROM (
    SELECT 'check_date_parsing', count(*), count(*) FILTER (NOT is_valid) FROM $check_date_parsing
    UNION ALL
    SELECT 'check_primary_keys', count(*), count(*) FILTER (NOT is_valid) FROM $check_primary_keys
    UNION ALL
    SELECT 'check_foreign_keys', count(*), count(*) FILTER (NOT is_valid) FROM $check_foreign_keys
    UNION ALL
    SELECT 'profile_dataset', count(*), count(*) FILTER (has_findings) FROM $profile_dataset
    UNION ALL
    SELECT 'check_line_totals', count(*), sum(invalid_rows) FROM $check_line_totals
    UNION ALL
    SELECT 'check_grade_weights', count(*), sum(invalid_enrollments) FROM $check_grade_weights
    UNION ALL
    SELECT 'repair_audit', count(*), sum(quality_flags_false) FROM $repair_audit
    UNION ALL
    SELECT 'contact_email_collisions', count(*), count(DISTINCT email) FROM $contact_email_collisions
    UNION ALL
    SELECT 'invalid_date_rows', count(*), count(*) FROM $invalid_date_rows
    UNION ALL
    SELECT 'reconcile_header_lines', count(*), sum(mismatches_over_0_01) FROM $reconcile_header_lines
    UNION ALL
    SELECT 'reconcile_payments', count(*), sum(material_outstanding + material_overpayment)
    FROM $reconcile_payments
    UNION ALL
    SELECT 'student_customer_overlap', count(*), sum(students - students_matching_customers)
    FROM $student_customer_overlap
) AS reports (report_name, row_count, findings)
