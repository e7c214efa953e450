SELECT (SELECT count(*) FROM students) AS total_students,
    (SELECT count(*) FROM enrollments) AS total_enrollments,
    (SELECT count(*) FROM invoices) AS total_invoices,
    (SELECT count(*) FROM subscriptions) AS total_subscriptions,
    (SELECT count(*) FROM $source_leads) AS total_leads,
    (SELECT count(*) FROM $source_opportunities) AS total_opportunities,
    (SELECT count(*) FILTER (status = 'completed') / greatest(count(*), 1) FROM enrollments) AS completion_rate,
    (SELECT count(*) FROM invoices WHERE status = 'overdue') AS overdue_invoices,
    (SELECT count(*) FROM subscriptions WHERE status = 'active') AS active_subscriptions,
    (SELECT lead_conversion_rate FROM $kpi_leads) AS lead_conversion_rate
