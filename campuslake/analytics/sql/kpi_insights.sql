WITH figures (area, subject, metric_value) AS (
    SELECT 'academic', max(department), max(average_grade) FROM $kpi_department_performance WHERE ranking = 1
    UNION ALL
    SELECT 'academic_quality', NULL, invalid_weight_enrollments FROM $kpi_academic
    UNION ALL
    SELECT 'billing', NULL, invoice_item_mismatches FROM $audit_invoice_financial
    UNION ALL
    SELECT 'subscriptions', NULL, active_subscription_rate FROM $kpi_subscriptions
    UNION ALL
    SELECT 'crm', max(lead_source), max(conversion_rate) FROM $kpi_conversion_by_source WHERE ranking = 1
    UNION ALL
    SELECT 'student_360', NULL,
        max(average_grade) FILTER (has_active_subscription)
            - max(average_grade) FILTER (NOT has_active_subscription)
    FROM $kpi_grade_by_subscription
)
SELECT *, CASE
    WHEN metric_value IS NULL THEN 'There is too little data to tell.'
    WHEN area = 'academic'
        THEN format('{} is the department with the highest mean grade, at {:,.2f}.', subject, metric_value)
    WHEN area = 'academic_quality'
        THEN format('{:,} enrollments have assessment weights that do not total 1.', metric_value::BIGINT)
    WHEN area = 'billing'
        THEN format('{:,} invoices differ from the sum of their lines.', metric_value::BIGINT)
    WHEN area = 'subscriptions' THEN format('{:.2f}% of all subscriptions are active.', 100 * metric_value)
    WHEN area = 'crm' THEN format('Leads from {} convert most often, at {:.2f}%.', subject, 100 * metric_value)
    ELSE format('Mean grades with and without an active subscription differ by {:,.2f} points, ', metric_value)
        || 'which shows an association and not a cause.'
END AS insight
FROM figures
