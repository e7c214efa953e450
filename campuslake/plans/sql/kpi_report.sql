SELECT report_name, row_count, columns::BIGINT AS column_count
FROM (
    SELECT 'status_counts', count(*), 4 FROM $status_counts
    UNION ALL SELECT 'kpi_academic', count(*), 12 FROM $kpi_academic
    UNION ALL SELECT 'kpi_department_performance', count(*), 6 FROM $kpi_department_performance
    UNION ALL SELECT 'kpi_billing_by_currency', count(*), 15 FROM $kpi_billing_by_currency
    UNION ALL SELECT 'kpi_top_products', count(*), 9 FROM $kpi_top_products
    UNION ALL SELECT 'kpi_subscriptions', count(*), 8 FROM $kpi_subscriptions
    UNION ALL SELECT 'kpi_subscriptions_by_category', count(*), 4 FROM $kpi_subscriptions_by_category
    UNION ALL SELECT 'kpi_opportunities', count(*), 10 FROM $kpi_opportunities
    UNION ALL SELECT 'kpi_lead_funnel', count(*), 3 FROM $kpi_lead_funnel
    UNION ALL SELECT 'kpi_leads', count(*), 7 FROM $kpi_leads
    UNION ALL SELECT 'kpi_conversion_by_source', count(*), 6 FROM $kpi_conversion_by_source
    UNION ALL SELECT 'kpi_students', count(*), 8 FROM $kpi_students
    UNION ALL SELECT 'kpi_grade_by_subscription', count(*), 6 FROM $kpi_grade_by_subscription
    UNION ALL SELECT 'kpi_quality_indicators', count(*), 3 FROM $kpi_quality_indicators
    UNION ALL SELECT 'kpi_insights', count(*), 4 FROM $kpi_insights
) AS reports (report_name, row_count, columns)
